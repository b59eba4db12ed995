"""Log audits covering fields, side codes, keys, timestamps, partition load and consumers."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.literals import typed_literal, bisect_right_index
from tapeworks.functions.market import is_buy, side_topic
from tapeworks.functions.timeline import HOUR, MICROS, MINUTE, micros_between, utc_day
from tapeworks.model import TOPICS, RecordType, Topics
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.components import connected_components
from tapeworks.operators.joins import lookup_join
from tapeworks.operators.messages import SCHEMA_ID_FRAMING, extract_schema_id
from tapeworks.operators.scan import RunningMax, scan_by
from tapeworks.operators.screening import rejected
from tapeworks.plans.trades import complete
from tapeworks.session import collect_bounded
from tapeworks.sources.inputs import parse_registry
from tapeworks.sources.offsets import get_latest_commits

MAX_APPLICATIONS = 10_000
MAX_COMMITS = 100_000


def union_with_source(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding a leading ``source`` column with each DataFrame's name."""
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def count_missing_fields(records: DataFrame, record_type: RecordType) -> DataFrame:
    """Count, per day and required field, the records missing it and those missing only it."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in record_type.columns)
    field_stats_sql = ", ".join(
        f"""struct('{name}' AS field_name,
                   count(*) AS checked,
                   count_if({name} IS NULL) AS missing,
                   count_if({name} IS NULL AND {null_count_sql} = 1) AS missing_alone)"""
        for name in record_type.columns
    )
    daily_counts = records.groupBy(utc_day()).agg(
        F.expr(f"array({field_stats_sql}) AS fields")
    )
    return daily_counts.select("day", F.inline("fields"))


def get_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return deduplicated rejected messages with their original bytes and number of ``copies``."""
    return (
        rejected(decoded)
        .groupBy(
            "partition_no",
            "seq",
            "ts",
            "reason",
            "original.msg_key",
            "original.msg_value",
        )
        .agg(F.count("*").alias("copies"))
    )


def summarize_schema_usage(
    messages: DataFrame, writer_schemas: DataFrame, record_type: RecordType
) -> DataFrame:
    """Summarize the usage of each header schema ID and its compatibility with ``record_type``."""
    registry = parse_registry(writer_schemas)
    compatible_ids = [
        key
        for key in registry
        if registry[key].resolves_to(registry[record_type.schema_id])
    ]
    status = (
        F.when(F.isnull("subject"), "unknown")
        .when(F.col("schema_id") == record_type.schema_id, "current")
        .when(F.col("schema_id").isin(compatible_ids), "resolvable")
        .otherwise("incompatible")
    )
    # Safe to broadcast: ``parse_registry`` has already checked the registry's size.
    versions = F.broadcast(writer_schemas.select("schema_id", "subject", "version_no"))
    return (
        messages.filter(SCHEMA_ID_FRAMING.has_header("msg_value"))
        .select("partition_no", "seq", "ts", extract_schema_id().alias("schema_id"))
        .distinct()
        .groupBy("schema_id")
        .agg(
            F.expr(
                "struct(count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts) AS use"
            )
        )
        .join(versions, "schema_id", "left")
        .select("schema_id", "subject", "version_no", status.alias("status"), "use.*")
    )


def summarize_blocked_partitions(
    messages: DataFrame, failures: Sequence[tuple[int, int, str]]
) -> DataFrame:
    """Count each partition's messages before its failure, if any, and from that offset onwards.

    Each failure is a ``(partition_no, seq, reason)`` tuple.
    """
    failure_by_partition = {
        partition: {"stop_seq": seq, "reason": reason}
        for partition, seq, reason in failures
    }
    failure_map = typed_literal(
        failure_by_partition, "map<string, struct<stop_seq: bigint, reason: string>>"
    )
    return (
        messages.select("partition_no", "seq")
        .distinct()
        .withColumn("stop", failure_map[F.col("partition_no").cast("string")])
        .select("partition_no", "seq", "stop.*")
        .groupBy("partition_no", "stop_seq", "reason")
        .agg(
            F.expr("count_if(stop_seq IS NULL OR seq < stop_seq) AS good_before"),
            F.expr("count_if(seq >= stop_seq) AS blocked"),
        )
    )


def reconcile_delivery(
    messages: DataFrame,
    published: DataFrame,
    quarantined: DataFrame,
    topics: Topics = TOPICS,
) -> DataFrame:
    """Count each partition's messages by destination, plus those ``lost`` or ``repeated``.

    Those two are counted per offset, so a duplicate at one offset can't mask a loss at another.
    """
    offset_cols = ["partition_no", "seq"]
    sources = {
        "messages": messages,
        "buys": published.filter(F.col("topic") == topics.buys),
        "sells": published.filter(F.col("topic") == topics.sells),
        "quarantined": quarantined,
    }
    return (
        union_with_source(
            {name: df.select(*offset_cols) for name, df in sources.items()}
        )
        .groupBy(*offset_cols)
        .agg(*(F.expr(f"count_if(source = '{name}') AS {name}") for name in sources))
        .withColumn("surplus", F.expr("buys + sells + quarantined - messages"))
        .groupBy("partition_no")
        .agg(
            *(F.sum(name).alias(name) for name in sources),
            F.expr("sum(greatest(-surplus, 0)) AS lost"),
            F.expr("sum(greatest(surplus, 0)) AS repeated"),
        )
    )


def summarize_side_codes(trades: DataFrame) -> DataFrame:
    """Summarize each side code's daily usage and topic, flagging buys that are routed as sells."""
    looks_like_buy = F.expr("translate(trim(buy_sell), 'buy', 'BUY') IN ('B', 'BUY')")
    return (
        complete(trades)
        .groupBy(utc_day(), "buy_sell", side_topic())
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("symbol").alias("symbols"),
            F.sum("quantity").alias("quantity"),
        )
        .withColumn("likely_misrouted", looks_like_buy & ~is_buy())
    )


def find_misplaced_keys(logs: DataFrame) -> DataFrame:
    """Find the keys in each ``source`` that span multiple partitions or differ from the symbol."""
    return (
        drop_null_keys(logs)
        .groupBy("source", "msg_key", "partition_no", "symbol")
        .agg(F.count("*").alias("records"))
        .groupBy("source", "msg_key")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("partition_no").alias("partition_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.expr("sum(if(symbol != msg_key, records, 0)) AS mismatched"),
        )
        .filter("partition_count > 1 OR mismatched > 0")
    )


def compute_lateness(logs: DataFrame) -> DataFrame:
    """Measure how far ``ts`` lags its running maximum, per ``source``, partition and day."""
    lateness = F.col("behind")
    return (
        scan_by(logs, ["source", "partition_no"], ["seq"], clock=RunningMax("ts"))
        .withColumn("behind", micros_between("ts", "clock"))
        .groupBy("source", "partition_no", utc_day())
        .agg(
            F.count("*").alias("records"),
            F.count_if(lateness > 0).alias("late"),
            F.count_if(lateness > MINUTE * MICROS).alias("over_minute"),
            F.count_if(lateness > HOUR * MICROS).alias("over_hour"),
            F.max(lateness).alias("max_late_micros"),
        )
    )


def compute_lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count, for each commit, its partition's rows that had ``arrived`` and those ``pending``.

    Commit times and offsets split a partition into segments whose rows count the same way for
    every commit. The log is pre-aggregated to those segments before it is joined to the commits.
    """
    boundaries_df = commits.selectExpr(
        "string(partition_no)", "unix_micros(committed_at) + 1", "next_seq"
    )
    rows = collect_bounded(boundaries_df, MAX_COMMITS, "commits")

    def bucketize(field_index: int, value: Column) -> Column:
        by_partition = defaultdict(list)
        for row in sorted(rows, key=itemgetter(field_index)):
            by_partition[row[0]].append(row[field_index])
        boundary_map = typed_literal(by_partition, "map<string, array<bigint>>")
        return bisect_right_index(
            boundary_map[F.col("partition_no").cast("string")], value, len(rows)
        )

    segments = (
        scan_by(log, ["partition_no"], ["seq"], arrival=RunningMax("ts"))
        .groupBy(
            "partition_no",
            bucketize(1, F.unix_micros("arrival")),
            bucketize(2, F.col("seq")),
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.min(name).alias(name) for name in ("seq", "arrival")),
        )
    )
    is_pending = "arrival <= committed_at AND seq >= next_seq"
    lags = (
        commits.join(segments, "partition_no", "left")
        .groupBy("commit_id", "app_name", "partition_no", "committed_at", "next_seq")
        .agg(
            F.expr("sum(if(arrival <= committed_at, rows, 0)) AS arrived"),
            F.expr(f"sum(if({is_pending}, rows, 0)) AS pending"),
            F.expr(f"min(if({is_pending}, arrival, NULL)) AS oldest"),
        )
    )
    consumer_window = Window.partitionBy("app_name", "partition_no").orderBy(
        "commit_id"
    )
    previous_pending = F.lag("pending").over(consumer_window)
    return lags.withColumns(
        {
            "lag_micros": micros_between("oldest", "committed_at"),
            "pending_change": F.col("pending") - previous_pending,
        }
    ).drop("oldest")


def find_rewind_offsets(log: DataFrame) -> DataFrame:
    """Find, per partition and day, the offset that replays all rows since midnight, and its cost.

    The replayed rows are exactly those where the partition's running maximum ``ts`` has reached
    that day, so a single scan counts them for all days.
    """
    unpivot_days_sql = """
        stack(2, day, first_seq, records, 0L,
                 clock_day, NULL, 0L, records) AS (day, first_seq, stamped, arrived)"""
    daily_counts = (
        scan_by(log, ["partition_no"], ["seq"], clock=RunningMax("ts"))
        .groupBy("partition_no", utc_day(), utc_day("clock").alias("clock_day"))
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("records"))
        .selectExpr("partition_no", unpivot_days_sql)
    )
    replay_window = Window.partitionBy("partition_no").orderBy(F.desc("day"))
    replayed = F.sum("arrived").over(replay_window)
    return daily_counts.select(
        "partition_no",
        "day",
        F.min("first_seq").over(replay_window).alias("rewind_seq"),
        replayed.alias("replayed"),
        (replayed - F.sum("stamped").over(replay_window)).alias("older"),
    ).distinct()


def summarize_partition_load(log: DataFrame) -> DataFrame:
    """Summarize each partition's daily row count, key count, top key and share of all rows."""
    top_key_sql = "min(struct(-records, msg_key)) FILTER (WHERE msg_key IS NOT NULL)"
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return (
        log.groupBy(utc_day(), "partition_no", "msg_key")
        .agg(F.count("*").alias("records"))
        .groupBy("day", "partition_no")
        .agg(
            F.sum("records").alias("records"),
            F.expr("sum(if(msg_key IS NULL, records, 0)) AS keyless"),
            F.count("msg_key").alias("distinct_keys"),
            F.expr(f"({top_key_sql}).msg_key AS top_key"),
            F.expr("max(if(msg_key IS NULL, 0, records)) AS top_key_records"),
        )
        .withColumn("day_share", F.col("records") / day_total)
    )


def compute_consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the rows at or after the last committed offset, per application and partition."""
    app_rows = collect_bounded(
        commits.select("app_name").distinct(), MAX_APPLICATIONS, "applications"
    )
    applications = F.lit([row.app_name for row in app_rows]).cast("array<string>")
    offsets = get_latest_commits(commits)
    pending = (
        lookup_join(log, offsets, ["partition_no"])
        .filter("seq >= next_seq")
        .groupBy("app_name", "partition_no")
        .agg(
            F.count("*").alias("pending"),
            F.count_distinct("msg_key").alias("pending_keys"),
            F.min("ts").alias("oldest_pending_ts"),
        )
    )
    return (
        log.select("partition_no")
        .distinct()
        .withColumn("app_name", F.explode(applications))
        .join(offsets, ["app_name", "partition_no"], "left")
        .join(pending, ["app_name", "partition_no"], "left")
        .fillna(0, ["pending", "pending_keys"])
    )


def find_alias_groups(trades: DataFrame) -> DataFrame:
    """Group names into connected components, where each trade links its key to its symbol."""
    edges = trades.filter("msg_key != '' AND symbol != ''")
    members = connected_components(edges, "msg_key", "symbol").toDF(
        "name", "group_name"
    )
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_name"]).select(
        "name", "group_name", "group_size"
    )
