"""Read raw topics whose producers may use a schema before it is registered."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_schema import Registry
from tapeworks.model import ENVELOPE_COLUMNS, POSITION, TRADE
from tapeworks.operators.messages import decode_messages, extract_schema_id
from tapeworks.operators.screening import filter_valid
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import parse_registry
from tapeworks.sources.outputs import AppendTable
from tapeworks.streaming.faults import get_quarantine_table, write_to_quarantine
from tapeworks.streaming.job import (
    StreamJob,
    fan_out,
    build_foreach_batch_job,
    with_batch_cache,
)

_RECORD_TYPE_BY_SOURCE = {"trades": TRADE, "positions": POSITION}
_RAW_COLUMNS = ["source", *ENVELOPE_COLUMNS, "msg_value"]


def build_schema_evolving_reader(
    messages: DataFrame, schemas: DataFrame, home: Folder, reader_schemas: Registry
) -> StreamJob:
    """Decode raw ``messages`` into a typed log per ``source`` (``trades`` or ``positions``).

    ``schemas`` is the registry table read as a stream, so the checkpoint records which schemas were
    available to each batch, and a new schema triggers a batch even while the topics are idle. A
    message with an unknown schema is buffered unchanged, without blocking other messages, and is
    emitted as ``replayed`` in the batch that registers its schema. Other undecodable messages are
    quarantined. Rows are deduplicated within each batch. ``reader_schemas`` must contain the trade
    and position reader schemas.
    """
    output = AppendTable(home / "output", partition_by=["source"])
    schema_table = AppendTable(home / "schemas").declare(
        schemas.select("schema_id", "schema_json")
    )
    pending_table = AppendTable(home / "waiting", partition_by=["awaited_id"])
    pending_table.declare(
        messages.select(*_RAW_COLUMNS, extract_schema_id().alias("awaited_id"))
    )
    reader_schemas = {
        record_type.schema_id: reader_schemas[record_type.schema_id]
        for record_type in _RECORD_TYPE_BY_SOURCE.values()
    }

    def write_valid(decoded: DataFrame, batch_id: int) -> None:
        output.append(filter_valid(decoded), batch_id)

    def buffer_pending(decoded: DataFrame, batch_id: int) -> None:
        pending = decoded.filter("reason = 'unknown_schema'")
        pending = pending.drop("msg_key").select("*", "original.*")
        pending_table.append(
            pending.select(*_RAW_COLUMNS, extract_schema_id().alias("awaited_id")),
            batch_id,
        )

    def quarantine_invalid(decoded: DataFrame, batch_id: int) -> None:
        write_to_quarantine(
            home, decoded.filter("reason != 'unknown_schema'"), batch_id
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        known_schemas = parse_registry(schema_table.read(range(batch_id)))
        schema_rows = batch.filter("source IS NULL").select("schema_id", "schema_json")
        new_schemas = {
            schema_id: schema
            for schema_id, schema in parse_registry(schema_rows).items()
            if schema_id not in known_schemas
        }
        raw_messages = (
            batch.filter("source IS NOT NULL")
            .selectExpr(*_RAW_COLUMNS, "false AS replayed")
            .distinct()
        )
        if new_schemas:
            schema_table.append(schema_rows, batch_id)
            replayable = pending_table.read(range(batch_id)).filter(
                F.col("awaited_id").isin(list(new_schemas))
            )
            raw_messages = raw_messages.union(
                replayable.selectExpr(*_RAW_COLUMNS, "true")
            )
        with_batch_cache(fan_out(write_valid, buffer_pending, quarantine_invalid))(
            _decode(raw_messages, reader_schemas | known_schemas | new_schemas),
            batch_id,
        )

    merged_stream = messages.select(_RAW_COLUMNS).unionByName(
        schemas, allowMissingColumns=True
    )
    return build_foreach_batch_job(merged_stream, home, output, process_batch)


def get_message_outcomes(home: Folder) -> DataFrame:
    """Return the outcome of each message read by ``build_schema_evolving_reader`` in ``home``.

    The outcome is ``direct``, ``replayed``, ``tombstone``, ``waiting`` or ``rejected``. The first
    two include the writer's ``schema_id`` and the record's ``symbol``, ``price`` and ``quantity``.
    """
    offset_columns = ["source", "partition_no", "seq"]
    delivered = AppendTable(home / "output").read()
    known_schema_ids = (
        AppendTable(home / "schemas").read().selectExpr("schema_id AS awaited_id")
    )
    pending = (
        AppendTable(home / "waiting")
        .read()
        .join(known_schema_ids, "awaited_id", "left_anti")
    )
    rejected = (
        get_quarantine_table(home)
        .read()
        .selectExpr(*offset_columns, "'rejected' AS outcome")
    )
    return delivered.selectExpr(
        *offset_columns,
        "if(deleted, 'tombstone', if(replayed, 'replayed', 'direct')) AS outcome",
        "schema_id",
        "symbol",
        "coalesce(price, last_trade_price) AS price",
        "coalesce(quantity, position_qty) AS quantity",
    ).unionByName(
        rejected.union(pending.selectExpr(*offset_columns, "'waiting'")),
        allowMissingColumns=True,
    )


def _decode(messages: DataFrame, registry: Registry) -> DataFrame:
    decoded_dfs = (
        decode_messages(
            messages.filter(F.col("source") == source), registry, record_type
        )
        for source, record_type in _RECORD_TYPE_BY_SOURCE.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), decoded_dfs
    )
