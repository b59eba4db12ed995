"""Position changelog processing: history, compaction, daily snapshots and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.market import signed_quantity
from tapeworks.functions.timeline import DAY, add_seconds, utc_day
from tapeworks.model import LOG_ORDER, POSITION, TIME_ORDER
from tapeworks.operators.changelog import (
    drop_null_keys,
    latest_by_key,
    get_live_intervals,
    with_effective_time,
    with_validity_interval,
)
from tapeworks.operators.joins import lookup_join
from tapeworks.operators.scan import Lead, Lag, RunningMax, scan_by
from tapeworks.plans.opportunities import with_asof_position
from tapeworks.plans.trades import (
    filter_fills,
    filter_keyed_trades,
    filter_priced_trades,
)
from tapeworks.sources.folders import reusable

_STATE_COLUMNS = ("symbol", "last_trade_price", "position_qty")
_HELD_QUANTITY_SQL = "if(deleted, NULL, bigint(position_qty))"

# A table entry consists of these string columns, a double and an int.
_ENTRY_STRING_COLUMNS = ("msg_key", "symbol", "last_trade_time")
_ENTRY_NUMERIC_BYTES = 8 + 4


def build_position_history(changelog: DataFrame) -> DataFrame:
    """Return one row per validity interval ``[valid_from, valid_to)`` of a live record."""
    intervals = get_live_intervals(changelog)
    return intervals.select(
        "msg_key", "valid_from", "valid_to", "partition_no", "seq", *_STATE_COLUMNS
    )


def compact(changelog: DataFrame, retain_seconds: int = 7 * DAY) -> DataFrame:
    """Keep each key's records since the cutoff, plus the live record in effect just before it.

    The retention cutoff is ``retain_seconds`` before the log's latest timestamp.
    """
    cutoff = changelog.agg(F.max(add_seconds("ts", -retain_seconds))).scalar()
    is_recent = F.col("valid_from") >= cutoff
    reaches_cutoff = F.isnull("valid_to") | (F.col("valid_to") >= cutoff)
    retained = with_validity_interval(changelog).filter(
        is_recent | (reaches_cutoff & ~F.col("deleted"))
    )
    return retained.select(*changelog.columns)


def build_merge_report(
    before: DataFrame, after: DataFrame, keys: DataFrame
) -> DataFrame:
    """Classify how each of ``keys`` changed between two snapshots of the position table."""
    old = before.selectExpr("msg_key", "struct(*) AS old")
    new = after.selectExpr("msg_key", "struct(*) AS new")
    outcome = """
        CASE WHEN old IS NULL AND new IS NULL THEN 'absent'
             WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN old.seq = new.seq AND old.partition_no = new.partition_no THEN 'kept'
             ELSE 'updated'
        END AS outcome"""
    position_columns = [f"new.{name}" for name in POSITION.columns]
    return (
        keys.join(old, "msg_key", "left")
        .join(new, "msg_key", "left")
        .selectExpr(
            "msg_key", outcome, "old.position_qty AS old_qty", *position_columns
        )
    )


def get_end_of_day_positions(changelog: DataFrame) -> DataFrame:
    """Return end-of-day positions with the number of updates each received that day."""
    closes = _get_daily_closes(changelog).withColumn("changed_on", F.col("day"))
    return (
        _forward_fill(closes, _get_distinct_days(changelog))
        .filter("NOT close.deleted")
        .selectExpr(
            "day",
            "msg_key",
            *(f"close.{name}" for name in _STATE_COLUMNS),
            "if(day = changed_on, updates, 0L) AS updates",
        )
    )


def compute_table_growth(changelog: DataFrame) -> DataFrame:
    """Compute insert, overwrite and delete counts and the closing table size per effective day."""
    entry_bytes = (
        F.octet_length(F.concat_ws("", *_ENTRY_STRING_COLUMNS)) + _ENTRY_NUMERIC_BYTES
    )
    sized_records = drop_null_keys(changelog).withColumn(
        "bytes", F.when(F.col("deleted"), 0).otherwise(entry_bytes)
    )
    daily_changes = (
        scan_by(
            sized_records,
            ["msg_key"],
            LOG_ORDER,
            valid_from=RunningMax("ts"),
            freed=Lag("bytes"),
        )
        .fillna({"freed": 0})
        .groupBy(utc_day("valid_from"))
        .agg(
            F.expr("count_if(bytes > 0 AND freed = 0) AS inserts"),
            F.expr("count_if(bytes > 0 AND freed > 0) AS overwrites"),
            F.expr("count_if(bytes = 0 AND freed > 0) AS deletes"),
            F.expr("sum(bytes - freed) AS added_bytes"),
        )
    )
    # An unpartitioned window is safe: the data is already aggregated to one row per day.
    running_window = Window.orderBy("day")
    return daily_changes.withColumns(
        {
            "live_keys": F.sum(F.expr("inserts - deletes")).over(running_window),
            "live_bytes": F.sum("added_bytes").over(running_window),
        }
    ).drop("added_bytes")


def compute_exposure(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compute end-of-day long and short exposure, valued at each key's last trade price."""
    days = _get_distinct_days(trades.select("ts").unionByName(changelog.select("ts")))
    return (
        _get_end_of_day_states(
            _get_closing_prices(filter_priced_trades(trades)), changelog, days
        )
        .filter("held != 0")
        .unionByName(days, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.expr("count_if(held > 0) AS long_keys"),
            F.expr("count_if(held < 0) AS short_keys"),
            F.expr("count_if(held != 0 AND price IS NULL) AS unpriced_keys"),
            F.expr(
                "coalesce(sum(held * price) FILTER (WHERE held > 0), 0D) AS long_value"
            ),
            F.expr(
                "coalesce(sum(-held * price) FILTER (WHERE held < 0), 0D) AS short_value"
            ),
        )
    )


def compute_profit_and_loss(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compute daily P&L per key, marking the opening position and fills to the closing price."""
    fills = filter_fills(filter_keyed_trades(trades))
    closes = reusable(_get_closing_prices(fills))
    marked_fills = lookup_join(
        fills.select("msg_key", utc_day(), "price", signed_quantity().alias("moved")),
        closes.withColumnRenamed("price", "close"),
        ["msg_key", "day"],
    )
    gain = F.expr("moved * (close - price)")
    trading_pnl = marked_fills.groupBy("msg_key", "day").agg(
        F.sum(F.when(gain > 0, gain).otherwise(0.0)).alias("trading_profit"),
        F.sum(F.when(gain < 0, -gain).otherwise(0.0)).alias("trading_loss"),
    )
    days = _get_distinct_days(trades.select("ts").unionByName(changelog.select("ts")))
    key_window = Window.partitionBy("msg_key").orderBy("day")
    opening_positions = _get_end_of_day_states(closes, changelog, days).select(
        "day",
        "msg_key",
        F.coalesce(F.lag("held").over(key_window), F.lit(0))
        .cast("int")
        .alias("opening_qty"),
        F.lag("price").over(key_window).alias("previous_close"),
        F.col("price").alias("close_price"),
    )
    holding_gain = F.expr(
        "if(opening_qty = 0, 0D, opening_qty * (close_price - previous_close))"
    )
    return (
        opening_positions.withColumn("holding_gain", holding_gain)
        .join(trading_pnl, ["day", "msg_key"], "left")
        .filter("opening_qty != 0 OR trading_profit IS NOT NULL")
        .fillna({"trading_profit": 0.0, "trading_loss": 0.0})
    )


def find_position_breaks(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Find updates whose quantity change differs from the net traded since the previous record."""
    versions = scan_by(
        drop_null_keys(changelog).withColumn("held", F.expr(_HELD_QUANTITY_SQL)),
        ["msg_key"],
        LOG_ORDER,
        valid_from=RunningMax("ts"),
        update=Lead(F.struct("partition_no", "seq", "ts", "held")),
    )
    # An update includes trades with the same timestamp, so shift them into the previous interval.
    shifted_ts = F.expr("timestamp_micros(unix_micros(ts) - 1)")
    signed_trades = filter_keyed_trades(trades).withColumns(
        {"ts": shifted_ts, "moved": signed_quantity()}
    )
    trade_totals = (
        with_asof_position(signed_trades, changelog, *LOG_ORDER, versions=versions)
        .groupBy("position.partition_no", "position.seq")
        .agg(F.count("*").alias("trades"), F.sum("moved").alias("traded_qty"))
    )
    return (
        versions.join(trade_totals, ["partition_no", "seq"], "left")
        .selectExpr(
            "update.partition_no",
            "update.seq",
            "msg_key",
            "valid_from AS from_ts",
            "greatest(valid_from, update.ts) AS to_ts",
            "update.held - held AS position_change",
            "coalesce(trades, 0) AS trades",
            "coalesce(traded_qty, 0) AS traded_qty",
        )
        .withColumn("break_qty", F.expr("position_change - traded_qty"))
        .filter("break_qty != 0")
    )


def _get_distinct_days(log: DataFrame) -> DataFrame:
    return log.select(utc_day()).distinct()


def _get_daily_closes(changelog: DataFrame) -> DataFrame:
    """Return the last record and the update count per key and effective day."""
    close = F.max_by(F.struct("deleted", *_STATE_COLUMNS), F.struct(*LOG_ORDER))
    return (
        with_effective_time(changelog)
        .groupBy("msg_key", utc_day("valid_from"))
        .agg(close.alias("close"), F.count("*").alias("updates"))
    )


def _get_closing_prices(trades: DataFrame) -> DataFrame:
    """Return the last ``price`` in time order for each key and day with trades."""
    ticks = trades.select("msg_key", utc_day(), "price", *TIME_ORDER)
    return latest_by_key(ticks, ["msg_key", "day"], TIME_ORDER).drop(*TIME_ORDER)


def _get_end_of_day_states(
    closes: DataFrame, changelog: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each key's end-of-day ``held`` quantity and last ``price``, from its first day on."""
    holdings = _get_daily_closes(changelog).selectExpr(
        "msg_key",
        "day",
        "if(close.deleted, 0L, coalesce(close.position_qty, 0L)) AS held",
    )
    # A key has at most two rows per day. Both get the full state; the second is forward-filled.
    running_window = Window.partitionBy("msg_key").orderBy("day")
    states = holdings.unionByName(closes, allowMissingColumns=True).withColumns(
        {
            name: F.last(name, ignorenulls=True).over(running_window)
            for name in ("held", "price")
        }
    )
    return _forward_fill(states, days)


def _forward_fill(states: DataFrame, days: DataFrame) -> DataFrame:
    """Forward-fill each key's daily state over ``days`` until the key's next state.

    Both the window and the collected list are bounded by the number of days, even for hot keys.
    """
    next_state_day = F.lead("day").over(Window.partitionBy("msg_key").orderBy("day"))
    calendar = days.agg(F.collect_list("day")).scalar()
    fill_days_sql = (
        "filter(calendar, date -> date >= day AND (until IS NULL OR date < until))"
    )
    return (
        states.withColumn("until", next_state_day)
        .withColumn("calendar", calendar)
        .withColumn("day", F.explode(F.expr(fill_days_sql)))
        .drop("until", "calendar")
    )
