"""The trade application and its component jobs, which populate the desk's output topics."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.binary import to_hex_string, utf8_text
from tapeworks.model import (
    ENVELOPE_COLUMNS,
    OPPORTUNITY,
    POSITION,
    PRICE,
    TOPICS,
    TRADE,
)
from tapeworks.operators.changelog import latest_by_key
from tapeworks.operators.messages import decode_messages
from tapeworks.operators.scan import RunningSum, scan
from tapeworks.operators.skew import KeyOrder
from tapeworks.plans import audits, backfill
from tapeworks.sources.folders import Folder, get_or_create_folder
from tapeworks.sources.inputs import (
    get_batch_limit_options,
    read_registry,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from tapeworks.sources.offsets import StartPoint
from tapeworks.sources.outputs import ScreenedTable
from tapeworks.sources.topics import StreamSource
from tapeworks.streaming import delivery, enrichment, publishing
from tapeworks.streaming.application import TradeApplication
from tapeworks.streaming.faults import (
    BadMessageError,
    Fault,
    collect_first_faults,
    build_blocked_predicate,
)
from tapeworks.streaming.job import StreamJob
from tapeworks.streaming.lookups import ArrivalTimeTracker
from tapeworks.streaming.ordered_logs import PartitionedLogSink
from tapeworks.streaming.replay import (
    split_by_key_arrival,
    split_by_partition_arrival,
    split_by_value,
    compute_time_boundaries,
    run_in_any_order,
    run_in_log_order,
    replay,
)
from tapeworks.streaming.scheduling import ScheduledRuns
from tapeworks.streaming.settings import Settings

FIRST_START = datetime(2025, 3, 18, 12, tzinfo=timezone.utc)
RUN_TIMES = (datetime(2025, 3, 11, 12, tzinfo=timezone.utc), FIRST_START)

_RAW_LOGS = ("trade_messages", "position_messages")


def trade_application(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the full application over both raw logs and return every published message.

    The position table catches up first. Each valid trade is then routed to the buy or sell topic
    and also produces an opportunity if its key has a position. Malformed messages are quarantined.
    Each row contains the ``topic``, the envelope of the source trade, and the framed Avro value as
    ``value_hex``.
    """
    output_df = _run_application(spark, data_dir, home).trades.output.read()
    return output_df.withColumn("msg_key", utf8_text("msg_key")).select(
        "topic", *ENVELOPE_COLUMNS, to_hex_string("msg_value").alias("value_hex")
    )


def audit_published_topics(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the application until it catches up, then reconcile trade message counts per partition.

    Use this to verify a deployment or restart: ``messages`` should equal
    ``buys + sells + quarantined``, with ``lost`` and ``repeated`` both 0.
    """
    job = _run_application(spark, data_dir, home).trades
    messages = read_table(spark, data_dir, "trade_messages")
    return audits.reconcile_delivery(messages, job.output.read(), job.quarantine.read())


def scheduled_catch_up_runs(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Run the application as of each of ``run_times``, then once more, and return the run ledger.

    Each run reads the messages that have arrived in each partition by its run time, applies all
    position updates, and then processes the trades. Calling the job again performs one incremental
    run over new messages. Each ``run_no`` has one row per trade partition, with the ``next_seq`` to
    read, the quarantined and published counts, and the ``position_units`` of its opportunities.
    """
    registry = read_registry(spark, data_dir)

    def split_by_source(messages: DataFrame) -> list[DataFrame]:
        return [
            messages.filter(F.col("source") == name) for name in ("trades", "positions")
        ]

    def build_scheduled_runs(messages: DataFrame, home: Folder) -> ScheduledRuns:
        trades, positions = (
            StreamSource(log.drop("source")) for log in split_by_source(messages)
        )
        settings = replace(
            _build_settings(spark, data_dir, home), trades=trades, positions=positions
        )
        return ScheduledRuns(TradeApplication(spark, settings), registry)

    def split_into_steps(messages: DataFrame, home: Folder) -> DataFrame:
        if (home / "output").exists() or not run_times:
            return split_by_value(messages, F.col("ts"), [])
        return DataFrame.union(
            *(
                split_by_partition_arrival(log, run_times)
                for log in split_by_source(messages)
            )
        )

    replay_options = {
        "merge": enrichment.merged,
        "cut": split_into_steps,
        "least_steps": len(run_times) + 1,
    }
    return replay(
        build_scheduled_runs,
        spark,
        data_dir,
        _RAW_LOGS,
        home,
        divisible=True,
        **replay_options,
    ).ledger.read()


def publish_in_key_order(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    steps: int = 2,
    partitions: int = 12,
) -> DataFrame:
    """Publish buys, sells and opportunities as partitioned logs and return the consumer's view.

    The full position table is loaded first. Each message carries its trade's envelope and is
    written at the gapless offset ``out_seq`` of the ``out_partition`` that Kafka's partitioner
    assigns to its key. Order is preserved within each input partition: ``key_place`` is the 1-based
    row number, in read order, per topic, key and input partition. Incomplete trades are quarantined.
    """
    registry = read_registry(spark, data_dir)
    changelog = read_table(spark, data_dir, "positions")

    def build_publisher(trades: DataFrame, home: Folder) -> StreamJob:
        sink = PartitionedLogSink(home / "output", partitions)
        return publishing.publish_from_snapshot(trades, home, registry, changelog, sink)

    output_df = run_in_log_order(
        build_publisher, spark, data_dir, "trades", home, steps
    ).output.read()
    consumed_df = output_df.selectExpr(
        "topic",
        "original_partition_no AS partition_no",
        "original_seq AS seq",
        *("ts", "msg_key", "partition_no AS out_partition", "seq AS out_seq"),
    ).withColumn("msg_key", utf8_text("msg_key"))
    running_count = RunningSum(F.when(F.isnotnull("msg_key"), 1))
    group_keys = ["topic", "msg_key", "partition_no"]
    read_order = KeyOrder.measure(consumed_df, group_keys, ["out_seq"], evenly=True)
    return scan(consumed_df, read_order, key_place=running_count)


def route_trade_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Route each valid trade message to the buy or sell topic and return both topics, decoded.

    This lets consumers subscribe to a single side. Keys and fields are passed through unchanged,
    and null-key, duplicate and late trades are routed like any other. Malformed messages are
    quarantined, so the two topics and the quarantine together account for all input.
    """
    registry = read_registry(spark, data_dir)
    trades = decode_messages(
        stream_table(spark, data_dir, "trade_messages"), registry, TRADE
    )
    job = publishing.router(trades, get_or_create_folder(spark, home), registry).drain()
    output_df = decode_messages(job.output.read(), registry, TRADE)
    return output_df.select("topic", *ENVELOPE_COLUMNS, *TRADE.columns)


def publish_opportunities(
    spark: SparkSession, data_dir: str, home: str | None = None, steps: int = 3
) -> DataFrame:
    """Replay both raw logs in arrival order through the live lookup and return the decoded output.

    The position table is updated as trades stream in, and each trade is joined to its key's
    position as of arrival time. A late trade therefore matches a newer position than it would in
    ``asof_opportunities``. Missing or deleted positions produce no row. The result does not depend
    on ``steps``.
    """
    registry = read_registry(spark, data_dir)
    build_enricher = partial(enrichment.in_arrival_order, registry=registry)
    job = _replay_arrivals(
        build_enricher, enrichment.key_clocks, spark, data_dir, home, steps
    )
    output_df = decode_messages(job.output.read(), registry, OPPORTUNITY)
    return output_df.select(*ENVELOPE_COLUMNS, *OPPORTUNITY.columns)


def opportunities_in_arrival_order(
    spark: SparkSession, data_dir: str, home: str | None = None, steps: int = 3
) -> DataFrame:
    """Enrich each raw trade on arrival with the latest position received for its key.

    Each partition of the two feeds advances independently: a valid message's arrival time is the
    running maximum of ``ts`` in its partition. A trade never matches a position that arrived after
    it, and the result does not depend on ``steps`` or the batch size.

    Returns the opportunities, each with the log location and timestamp of its position record.
    """
    build_tracker = enrichment.partition_clocks
    job = _replay_arrivals(
        enrichment.as_delivered, build_tracker, spark, data_dir, home, steps
    )
    return job.output.read()


def publish_prices(
    spark: SparkSession, data_dir: str, home: str | None = None, steps: int = 3
) -> DataFrame:
    """Stream raw trades through the price job and return the latest published message per key.

    The job maintains the ``latest_prices`` table in ``home`` for downstream jobs and publishes its
    changes to the prices topic. A key's last trade in log order sets its price. The topic may skip
    prices superseded within a batch, but never regresses to an older price or misses the final one.
    """
    registry = read_registry(spark, data_dir)

    def build_price_job(messages, home):
        return publishing.pricer(
            decode_messages(messages, registry, TRADE), home, registry
        )

    job = run_in_any_order(
        build_price_job, spark, data_dir, "trade_messages", home, steps
    )
    latest_df = latest_by_key(job.output.read()).withColumn(
        "value_hex", to_hex_string("msg_value")
    )
    return decode_messages(latest_df, registry, PRICE).select(
        "msg_key", "partition_no", "seq", *PRICE.columns, "value_hex"
    )


def first_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    steps: int = 3,
    started_at: datetime = FIRST_START,
) -> DataFrame:
    """Replay an initial startup that skips historical trades but loads all positions.

    A new deployment must not flood its consumers with history, so each partition is read from its
    first trade with a timestamp at or after ``started_at``. Each trade is joined to the position as
    of its event time, or as of the start time if the trade is older.

    Returns each routed trade, with the position of its opportunity if it ``matched`` one.
    """
    trades = read_table(spark, data_dir, "trades")
    start = _load_start_point(spark, home) or StartPoint.at_time(trades, started_at)

    def merge_from_start(trades: DataFrame, changelog: DataFrame) -> DataFrame:
        return enrichment.merged(trades.filter(start.reached()), changelog)

    def split_into_steps(feeds: DataFrame, _: Folder) -> DataFrame:
        new_trades = feeds.filter("source = 'trades'")
        changelog = feeds.filter("source != 'trades'")
        boundaries = [
            boundary
            for boundary in compute_time_boundaries(new_trades, steps)
            if boundary > start.time
        ]
        return split_by_partition_arrival(new_trades, boundaries).unionByName(
            split_by_key_arrival(changelog, boundaries)
        )

    build_enricher = partial(enrichment.at_trade_time, start=start)
    tables = ["trades", "positions"]
    output_df = replay(
        build_enricher,
        spark,
        data_dir,
        tables,
        home,
        merge=merge_from_start,
        cut=split_into_steps,
    ).output.read()

    is_opportunity = F.col("topic") == TOPICS.opportunities
    routed_df = output_df.filter(~is_opportunity).select(
        "partition_no", "seq", "msg_key", "topic"
    )
    matched_df = output_df.filter(is_opportunity).selectExpr(
        "partition_no", "seq", "true AS matched", "position_price", "position_quantity"
    )
    return routed_df.join(matched_df, ["partition_no", "seq"], "left").fillna(
        {"matched": False}
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    steps: int = 2,
    app_name: str = "router",
) -> DataFrame:
    """Route trades starting at an application's last committed offsets and return the output.

    This takes over from a consumer that tracked its progress in ``offset_commits``. The latest
    commit per partition is used even if it rewinds the offset, and a partition without commits
    starts at its end offset. Later runs resume from the job's own progress instead. Incomplete
    trades are quarantined.
    """
    trades, commits = read_tables(spark, data_dir, "trades", "offset_commits")
    start = _load_start_point(spark, home) or StartPoint.from_commits(
        trades, commits, app_name
    )

    def filter_from_start(log: DataFrame) -> DataFrame:
        return log.filter(start.reached())

    build_router = partial(publishing.typed_router, start=start)
    return run_in_any_order(
        build_router, spark, data_dir, "trades", home, steps, filter_from_start
    ).output.read()


def stop_at_bad_message(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Read raw trades in strict mode and report where and why any partition is blocked.

    A strict reader never delivers past a malformed message, even after a restart. Each partition's
    row has the ``stop_seq`` and ``reason`` of that message (null if there is none), and counts the
    distinct offsets before it (``good_before``) and from it onward (``blocked``).
    """
    faults = _read_until_blocked(spark, data_dir, home)
    return audits.summarize_blocked_partitions(
        read_table(spark, data_dir, "trade_messages"), faults
    )


def resume_after_bad_message(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Unblock a strict reader by enabling quarantine, and report each trade message's outcome.

    The reader runs until it fails on malformed messages, then resumes from the same checkpoint.
    Each input row is returned once, with an ``outcome`` of ``delivered`` (before its partition's
    first malformed message), ``resumed`` (after it) or ``quarantined`` (with a ``reason``).
    """
    home = get_or_create_folder(spark, home).path
    was_blocked = build_blocked_predicate(_read_until_blocked(spark, data_dir, home))
    job = _read_trades(spark, data_dir, home, strict=False)
    outcome = (
        F.when(F.isnotnull("reason"), "quarantined")
        .when(F.expr(was_blocked), "resumed")
        .otherwise("delivered")
    )
    processed_df = job.output.read().unionByName(
        job.quarantine.read(), allowMissingColumns=True
    )
    return processed_df.select(*ENVELOPE_COLUMNS, outcome.alias("outcome"), "reason")


def backfill_output_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild buys, sells, opportunities and prices in one batch and return their daily totals.

    Use this to recover from a bug or from data loss in the topics. Each trade is joined to the
    position as of its event time, and incomplete trades are quarantined. Totals are computed from
    the written files: ``records``, ``distinct_keys`` and ``units``, which sums traded units for
    buys and sells and held units for opportunities, and does not apply to prices.
    """
    records = backfill.build_output_records(
        *read_tables(spark, data_dir, "trades", "positions")
    )
    table = ScreenedTable(get_or_create_folder(spark, out_dir)).replace(
        records, ["topic"]
    )
    return backfill.build_manifest(table.read())


def _run_application(
    spark: SparkSession, data_dir: str, home: str | None
) -> TradeApplication:
    return TradeApplication(
        spark, _build_settings(spark, data_dir, get_or_create_folder(spark, home))
    ).drain()


def _build_settings(spark: SparkSession, data_dir: str, folder: Folder) -> Settings:
    def build_source_config(table: str) -> dict:
        path = table_path(data_dir, table)
        return {
            "format": "parquet",
            "path": path,
            "options": get_batch_limit_options(spark),
        }

    settings = {
        "home": folder.path,
        "registry": table_path(data_dir, "writer_schemas"),
        "start": "earliest",
        "on_bad_message": "quarantine",
        "trades": build_source_config("trade_messages"),
        "positions": build_source_config("position_messages"),
        "output": {"format": "parquet", "path": (folder / "output").path},
        "topics": {
            "buys": TOPICS.buys,
            "sells": TOPICS.sells,
            "opportunities": TOPICS.opportunities,
        },
    }
    return Settings.from_mapping(settings)


def _load_start_point(spark: SparkSession, home: str | None) -> StartPoint | None:
    return None if home is None else StartPoint.saved(Folder(spark, home))


def _read_trades(
    spark: SparkSession, data_dir: str, home: str | None, strict: bool
) -> StreamJob:
    registry = read_registry(spark, data_dir)

    def build_reader(messages: DataFrame, home: Folder) -> StreamJob:
        return delivery.build_reader_job(
            decode_messages(messages, registry, TRADE), home, strict
        )

    return run_in_log_order(
        build_reader, spark, data_dir, "trade_messages", home, steps=None
    )


def _read_until_blocked(
    spark: SparkSession, data_dir: str, home: str | None
) -> list[Fault]:
    """Run the strict reader and return the first malformed message in each partition.

    The full log is scanned because the reader only reports faults from the batch it failed on.
    """
    try:
        _read_trades(spark, data_dir, home, strict=True)
    except StreamingQueryException as exc:
        if not BadMessageError.caused(exc):
            raise
    messages = read_table(spark, data_dir, "trade_messages")
    return collect_first_faults(
        decode_messages(messages, read_registry(spark, data_dir), TRADE)
    )


def _replay_arrivals(
    build_job: Callable[[DataFrame, Folder], StreamJob],
    build_tracker: Callable[[DataFrame, Folder], ArrivalTimeTracker],
    spark: SparkSession,
    data_dir: str,
    home: str | None,
    steps: int,
) -> StreamJob:
    """Decode both raw logs once and replay them in arrival order.

    Malformed messages are passed through but do not delay other messages.
    """
    registry = read_registry(spark, data_dir)

    def decode_and_merge(trades: DataFrame, changelog: DataFrame) -> DataFrame:
        return enrichment.merged(
            decode_messages(trades, registry, TRADE),
            decode_messages(changelog, registry, POSITION),
        )

    def split_into_steps(feeds: DataFrame, home: Folder) -> DataFrame:
        arrivals_df = build_tracker(feeds, home).stamp(feeds, counts="reason IS NULL")
        return split_by_value(
            arrivals_df, F.col("arrival"), compute_time_boundaries(feeds, steps)
        ).drop("arrival")

    return replay(
        build_job,
        spark,
        data_dir,
        _RAW_LOGS,
        home,
        merge=decode_and_merge,
        cut=split_into_steps,
    )
