"""Data quality and operational health reports for the message logs."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.model import POSITION, TRADE
from tapeworks.plans import audits, estimates
from tapeworks.sources.inputs import read_table, read_tables


def required_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records missing a required value, per log, day and field.

    These records can't be encoded, so the report tells producers what to fix. Only nulls count as
    ``missing``, and ``missing_alone`` counts records where this is the only missing field.
    Tombstones are excluded.
    """
    trades, changelog = read_tables(spark, data_dir, "trades", "positions")
    return audits.union_with_source(
        {
            "trades": audits.count_missing_fields(trades, TRADE),
            "positions": audits.count_missing_fields(
                changelog.filter("NOT deleted"), POSITION
            ),
        }
    )


def side_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize side codes per day and flag those that route likely buys to the sell topic.

    Routing treats only ``B`` as a buy. Any other code that matches ``B`` or ``BUY``, ignoring case
    and surrounding spaces, is ``likely_misrouted``. Each code has trade, symbol and unit counts.
    """
    return audits.summarize_side_codes(read_table(spark, data_dir, "trades"))


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the lookup assumptions: one partition per key, and key equals symbol.

    A key in either log is reported if its ``partition_count`` exceeds one, which makes its ordering
    ambiguous, or if it has ``mismatched`` records, whose symbol differs from the key.
    """
    return audits.find_misplaced_keys(_read_typed_logs(spark, data_dir))


def key_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys and symbols that refer to the same instrument through renames or misspellings.

    A trade whose key differs from its symbol links the two names, unless either is empty. Groups
    are the connected components. Each ``name`` is returned with its group's size and minimum name.
    """
    return audits.find_alias_groups(read_table(spark, data_dir, "trades"))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record lateness per partition, for choosing watermark delays.

    Lateness is how far a record's ``ts`` lags the maximum ``ts`` logged before it. Per log,
    partition and day, the report counts records late by any amount, by over a minute and by over an
    hour, and gives the maximum lateness.
    """
    return audits.compute_lateness(_read_typed_logs(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load and hottest key of each trade partition.

    A partition with a high ``day_share`` is a bottleneck for consumers. Adding partitions helps if
    the load is spread over many keys, but not if ``top_key`` accounts for most of the records.
    """
    return audits.summarize_partition_load(read_table(spark, data_dir, "trades"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag on the trade log per application and partition.

    Offsets have gaps, so ``pending`` counts the actual rows from the last committed offset onward,
    reported with their distinct key count and earliest timestamp. An application with no commit in
    a partition would start at the latest offset, so it has nothing pending.
    """
    return audits.compute_consumer_lag(
        *read_tables(spark, data_dir, "trades", "offset_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag and its trend at each offset commit.

    A trade's arrival time is its partition's running maximum ``ts``. Of the trades that had
    ``arrived`` by the commit, ``pending`` counts those at or beyond the committed offset, and
    ``lag_micros`` is the age of the oldest pending one. ``pending_change`` is the difference from
    the application's previous commit in that partition.
    """
    return audits.compute_lag_history(
        *read_tables(spark, data_dir, "trades", "offset_commits")
    )


def rewind_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets to reset a consumer to in order to replay trades from a given day.

    Timestamps are out of order in the log, so a day has no single starting offset. For each
    partition and day with trades, ``rewind_seq`` is the latest offset that skips no trade from that
    day or later. Replay from there reads ``replayed`` rows, of which ``older`` predate the day.
    """
    return audits.find_rewind_offsets(read_table(spark, data_dir, "trades"))


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct key counts, for sizing keyed tables.

    The weekly window covers the day and the six preceding days. Estimates have a standard error
    below 1%; ``records``, the daily count of rows with a key, is exact.
    """
    return estimates.estimate_active_keys(read_table(spark, data_dir, "trades"))


def _read_typed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("trades", "positions")
    return audits.union_with_source(
        {name: read_table(spark, data_dir, name) for name in names}
    )
