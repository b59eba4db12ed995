"""Jobs that ingest, export, inspect, repair, re-key and archive log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.binary import to_hex_string
from tapeworks.model import ENVELOPE_COLUMNS, POSITION, TOPICS, TRADE, RecordType
from tapeworks.operators.changelog import rekey
from tapeworks.operators.messages import (
    decode_archive,
    decode_fields,
    decode_messages,
    encode_archive,
    encode_messages,
    upgrade_messages,
)
from tapeworks.operators.placement import assign_partitions_and_offsets
from tapeworks.operators.screening import (
    filter_valid,
    fail_on_rejects,
    rejected,
    require_fields,
)
from tapeworks.plans import audits, repairs, tape
from tapeworks.plans.trades import parse_drafts
from tapeworks.sources.folders import get_or_create_folder
from tapeworks.sources.inputs import (
    read_registry,
    read_table,
    read_tables,
    stream_table,
)
from tapeworks.sources.outputs import ScreenedTable, SnapshotTable
from tapeworks.streaming import adoption

# Maps each input topic to its raw table and the record type used to decode it.
_RAW_LOGS = {
    "trades": ("trade_messages", TRADE),
    "positions": ("position_messages", POSITION),
}


def ingest_trade_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode raw trades from all compatible schema versions into one typed table.

    Downstream readers need neither Avro nor the schema registry. Every decodable row is retained,
    including duplicates, along with its writer ``schema_id``. Undecodable rows are quarantined
    with their raw bytes and a rejection reason.
    """
    trades_df = _ingest(spark, data_dir, out_dir, "trade_messages", TRADE)
    return trades_df.select(*ENVELOPE_COLUMNS, "schema_id", *TRADE.columns)


def ingest_position_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode raw position messages into a typed changelog.

    Only a null value is a tombstone, producing a row with ``deleted`` set and null fields. Empty or
    malformed values are quarantined, since treating them as deletes would drop active positions.
    """
    changelog_df = _ingest(spark, data_dir, out_dir, "position_messages", POSITION)
    return changelog_df.select(*ENVELOPE_COLUMNS, "deleted", *POSITION.columns)


def export_trade_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete trades as framed Avro messages and return them hex-encoded.

    Messages use the trades topic's wire format, so the output table can seed or backfill that
    topic. Offsets, timestamps and values are preserved. Trades with a null field are quarantined.
    """
    return _export(spark, data_dir, out_dir, "trades", TRADE, TOPICS.trades)


def export_position_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the changelog as framed Avro messages and return them hex-encoded.

    Deletes are written as null values, so loading the output into a topic reproduces the position
    table. An upsert with a null field is quarantined because it could only be encoded as a null
    value, which would delete its key.
    """
    return _export(spark, data_dir, out_dir, "positions", POSITION, TOPICS.positions)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write undecodable messages from both topics to a dead-letter table, with their raw bytes.

    ``reason`` is the first match among ``null_value`` (trades only), ``bad_header``,
    ``unknown_schema``, ``incompatible_schema`` and ``bad_body``. Messages are deduplicated, with
    the occurrence count in ``copies``.
    """
    registry = read_registry(spark, data_dir)
    dead_letters = {
        source: audits.get_dead_letters(
            decode_messages(read_table(spark, data_dir, table), registry, record_type)
        )
        for source, (table, record_type) in _RAW_LOGS.items()
    }
    output_table = SnapshotTable(get_or_create_folder(spark, out_dir)).replace(
        audits.union_with_source(dead_letters)
    )
    value_hex = to_hex_string("msg_value").alias("value_hex")
    return output_table.read().select(
        "source", "partition_no", "seq", "ts", "reason", value_hex, "copies"
    )


def repair_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair fully recoverable dead letters and return them hex-encoded.

    Corrects invalid magic bytes and casts mistyped fields where their values allow it. Repaired
    messages are written with the current schemas, ready to republish, and ``fault`` records the
    original error. Unrecoverable messages are quarantined unchanged.
    """
    registry = read_registry(spark, data_dir)
    trade_repairs_df, position_repairs_df = (
        repairs.repair_messages(
            decode_messages(read_table(spark, data_dir, table), registry, record_type),
            registry,
            record_type,
        )
        for table, record_type in _RAW_LOGS.values()
    )
    output_table = ScreenedTable(get_or_create_folder(spark, out_dir))
    output_table.replace(trade_repairs_df.unionByName(position_repairs_df), ["topic"])
    return _select_hex_messages(output_table.read(), "fault")


def decode_generic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message with its writer schema, including incompatible versions.

    Useful for finding fields added by producers and debugging schema resolution failures. Each
    distinct message yields one row per ``field_name``, with the value in ``text_value``,
    ``long_value`` (booleans as 1 or 0) or ``double_value``. Malformed messages yield no rows.
    """
    raw_logs = {
        source: read_table(spark, data_dir, table)
        for source, (table, _) in _RAW_LOGS.items()
    }
    messages_df = audits.union_with_source(raw_logs).select(
        "source", "partition_no", "seq", "msg_value"
    )
    return decode_fields(messages_df.distinct(), read_registry(spark, data_dir))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's writer schemas, when they were used and whether they are compatible.

    Shows which producers must upgrade before a version is retired. Only headers are parsed, and
    duplicate messages are counted once. The ``status`` of a ``schema_id`` is ``current``,
    ``resolvable``, ``incompatible`` or ``unknown``.
    """
    schemas_df = read_table(spark, data_dir, "writer_schemas")
    return audits.union_with_source(
        {
            source: audits.summarize_schema_usage(
                read_table(spark, data_dir, table), schemas_df, record_type
            )
            for source, (table, record_type) in _RAW_LOGS.items()
        }
    )


def upgrade_schema_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-encode both raw logs with the current schemas so older versions can be retired.

    Offsets, key bytes and tombstones are preserved. Returns the new messages hex-encoded.
    """
    registry = read_registry(spark, data_dir)
    upgraded_logs = {
        source: upgrade_messages(
            read_table(spark, data_dir, table), registry, record_type
        )
        for source, (table, record_type) in _RAW_LOGS.items()
    }
    output_table = ScreenedTable(get_or_create_folder(spark, out_dir))
    return _select_hex_messages(
        output_table.replace(audits.union_with_source(upgraded_logs), ["topic"]).read()
    )


def load_typed_logs(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream both raw logs into typed logs and return each message's processing outcome.

    A message with an unregistered schema is ``waiting``, and is ``replayed`` once a run finds that
    schema in ``writer_schemas``. Other outcomes are ``direct``, ``tombstone`` and ``rejected``
    (quarantined). The typed logs are written to ``job_dir/output``.
    """
    raw_streams = {
        source: stream_table(spark, data_dir, table)
        for source, (table, _) in _RAW_LOGS.items()
    }
    schemas_df = stream_table(spark, data_dir, "writer_schemas", at_once=True)
    folder = get_or_create_folder(spark, job_dir)
    reader_registry = read_registry(spark, data_dir)
    adoption.build_schema_evolving_reader(
        audits.union_with_source(raw_streams), schemas_df, folder, reader_registry
    ).drain()
    return adoption.get_message_outcomes(folder)


def consolidate_trade_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write typed trades (feed 1) and raw trades (feed 2) as one consolidated tape per symbol.

    Within a feed, trades that differ only by offset are deduplicated, keeping the first.
    ``tape_no`` is the 1-based row number per symbol, ordered by time, feed, partition and offset.
    ``other_price`` and ``other_ts`` come from the other feed's latest preceding trade, for
    cross-feed reconciliation. Incomplete trades and undecodable messages are quarantined with
    their ``feed_no``.
    """
    typed_df, raw_df = read_tables(spark, data_dir, "trades", "trade_messages")
    decoded_df = decode_messages(raw_df, read_registry(spark, data_dir), TRADE)
    consolidated_df = tape.consolidate_feeds(
        require_fields(typed_df, TRADE), decoded_df
    )
    return (
        ScreenedTable(get_or_create_folder(spark, out_dir))
        .replace(consolidated_df)
        .read()
    )


def rekey_trade_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 12
) -> DataFrame:
    """Re-key trades by symbol and write a new log with the given number of ``partitions``.

    Fixes the issues reported by ``key_placement_audit``: every trade is keyed by its symbol and
    assigned to the partition a Kafka producer would choose. Offsets are reassigned in event-time
    order. The ``original_`` columns preserve lineage to the source log. Incomplete trades are
    quarantined.
    """
    trades_df = require_fields(read_table(spark, data_dir, "trades"), TRADE)
    rekeyed_df = assign_partitions_and_offsets(
        rekey(filter_valid(trades_df), F.col("symbol")), partitions
    )
    output_df = rekeyed_df.unionByName(rejected(trades_df), allowMissingColumns=True)
    return ScreenedTable(get_or_create_folder(spark, out_dir)).replace(output_df).read()


def read_fingerprinted_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore an archive in Avro single-object encoding into one typed table per record type.

    Returns the union of all four types, with equivalent fields coalesced into shared columns.
    """
    archive_df = read_table(spark, data_dir, "record_archive")
    records_df = decode_archive(archive_df, read_registry(spark, data_dir))
    output_table = ScreenedTable(get_or_create_folder(spark, out_dir)).replace(
        records_df, ["record_type"]
    )
    return output_table.read().selectExpr(
        "archive_id",
        "ts",
        "msg_key",
        "record_type",
        "symbol",
        "coalesce(price, trade_price) AS price",
        "coalesce(last_trade_price, position_price) AS position_price",
        "buy_sell",
        "quantity",
        "coalesce(position_qty, position_quantity) AS position_quantity",
        "last_trade_time",
    )


def write_fingerprinted_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive trades and position upserts using Avro single-object encoding.

    Payloads identify their schema by fingerprint rather than registry ID, so the archive remains
    readable if the registry is lost or renumbered. Tombstones have no payload and are skipped;
    records with a null field are quarantined. Returns ``record_type``, the envelope columns and
    ``payload_hex``.
    """
    registry = read_registry(spark, data_dir)
    trades_df, changelog_df = read_tables(spark, data_dir, "trades", "positions")
    encoded_trades_df, encoded_positions_df = (
        encode_archive(require_fields(df, record_type), registry, record_type)
        for df, record_type in [
            (trades_df, TRADE),
            (changelog_df.filter("NOT deleted"), POSITION),
        ]
    )
    encoded_df = encoded_trades_df.unionByName(
        encoded_positions_df, allowMissingColumns=True
    )
    archive_table = ScreenedTable(get_or_create_folder(spark, out_dir)).replace(
        encoded_df, ["record_type"]
    )
    return archive_table.read().select(
        "record_type", *ENVELOPE_COLUMNS, to_hex_string("payload").alias("payload_hex")
    )


def conform_trade_drafts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse drafts into typed trades and return all rows, with ``error`` set on invalid ones.

    Price must be a finite decimal and quantity a 32-bit integer, both in ASCII and optionally
    padded with spaces. The error identifies the first invalid field, e.g. ``missing:symbol`` or
    ``invalid:price``. Invalid drafts are quarantined with their original text. If ``strict`` is
    set, any error fails the job and nothing is written.
    """
    drafts_df = parse_drafts(read_table(spark, data_dir, "trade_drafts"))
    if strict:
        drafts_df = fail_on_rejects(drafts_df, ["draft_id"])
    output_table = ScreenedTable(get_or_create_folder(spark, out_dir)).replace(
        drafts_df
    )
    return output_table.table.read().selectExpr(
        "draft_id", "ts", "msg_key", *TRADE.columns, "reason AS error"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    record_type: RecordType,
) -> DataFrame:
    messages_df = read_table(spark, data_dir, table)
    decoded_df = decode_messages(
        messages_df, read_registry(spark, data_dir), record_type
    )
    return (
        ScreenedTable(get_or_create_folder(spark, out_dir)).replace(decoded_df).read()
    )


def _export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    record_type: RecordType,
    topic: str,
) -> DataFrame:
    records_df = require_fields(read_table(spark, data_dir, table), record_type)
    messages_df = encode_messages(
        records_df, read_registry(spark, data_dir), record_type
    )
    output_table = ScreenedTable(get_or_create_folder(spark, out_dir))
    return _select_hex_messages(
        output_table.replace(messages_df.withColumn("topic", F.lit(topic))).read()
    )


def _select_hex_messages(messages_df: DataFrame, *extra_columns: str) -> DataFrame:
    key_hex = to_hex_string("msg_key").alias("key_hex")
    value_hex = to_hex_string("msg_value").alias("value_hex")
    return messages_df.select(
        "topic", "partition_no", "seq", "ts", key_hex, value_hex, *extra_columns
    )
