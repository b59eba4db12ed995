"""Opportunities: trades joined to positions on the message key.

Every match counts as an opportunity, regardless of profitability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.market import is_valid_price, side
from tapeworks.functions.timeline import (
    MIN_TIMESTAMP,
    micros_between,
    add_seconds,
    utc_day,
)
from tapeworks.model import ENVELOPE_COLUMNS, LOG_ORDER, OPPORTUNITY
from tapeworks.operators.changelog import (
    materialize_changelog,
    get_live_intervals,
    with_effective_time,
)
from tapeworks.operators.joins import asof_join, lookup_join
from tapeworks.operators.scan import Lag, scan_by
from tapeworks.plans.estimates import quantile_columns, quantiles
from tapeworks.plans.trades import complete, filter_keyed_trades, filter_priced_trades
from tapeworks.sources.folders import reusable

# Position columns included in an opportunity.
HOLDING_COLUMNS = ("last_trade_price", "position_qty")


def with_current_position(
    trades: DataFrame,
    positions: DataFrame,
    *value_columns: str,
    how: str = "inner",
    lookup_key: Column | None = None,
) -> DataFrame:
    """Look up each trade's key in ``positions``; add ``value_columns`` as a ``position`` struct."""
    lookup = positions.select("msg_key", F.struct(*value_columns).alias("position"))
    return lookup_join(trades, lookup, how=how, lookup_key=lookup_key)


def with_asof_position(
    trades: DataFrame,
    changelog: DataFrame,
    *value_columns: str,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Add a ``position`` struct with the record in effect at each trade's time, or null if none.

    The struct contains ``deleted`` and ``value_columns``. Pass ``versions`` if the changelog's
    effective times have already been computed.
    """
    return asof_join(
        trades,
        with_effective_time(changelog) if versions is None else versions,
        ["deleted", *value_columns],
        "position",
        like=(trades, changelog.withColumnRenamed("ts", "valid_from")),
    )


def to_opportunities(matches: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project trades with a ``position`` to opportunity records, which omit the trade quantity."""
    source_columns = {
        "position_price": "position.last_trade_price",
        "trade_price": "price",
        "position_quantity": "position.position_qty",
    }
    fields = [
        F.expr(f"{source_columns.get(name, name)} AS {name}")
        for name in OPPORTUNITY.columns
    ]
    return matches.select(*ENVELOPE_COLUMNS, *fields, *extra_columns)


def match_against_table(
    trades: DataFrame, positions: DataFrame, lookup_key: Column | None = None
) -> DataFrame:
    """Match trades against a table of current positions, regardless of trade time."""
    return to_opportunities(
        with_current_position(
            complete(trades), positions, *HOLDING_COLUMNS, lookup_key=lookup_key
        )
    )


def match_at_log_end(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Match trades against the positions held at the end of the changelog."""
    return match_against_table(trades, _materialize_final_positions(changelog))


def match_at_trade_time(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Match each trade against the position in effect at its timestamp."""
    matches = with_asof_position(
        filter_keyed_trades(trades), changelog, *HOLDING_COLUMNS
    )
    return to_opportunities(matches.filter("NOT position.deleted"))


def match_with_grace_period(
    trades: DataFrame, changelog: DataFrame, seconds: int
) -> DataFrame:
    """Like ``match_at_trade_time``, but unmatched trades wait up to ``seconds`` for a position.

    Each validity interval is extended backwards by the grace period, without overlapping the
    previous interval. A single as-of join then handles both immediate and delayed matches.
    """
    intervals = reusable(
        get_live_intervals(
            changelog.select(*ENVELOPE_COLUMNS, "deleted", *HOLDING_COLUMNS)
        )
    )
    extended_intervals = scan_by(
        intervals, ["msg_key"], LOG_ORDER, vacant_from=Lag("valid_to")
    ).withColumn(
        "awaited_from", F.greatest("vacant_from", add_seconds("valid_from", -seconds))
    )
    matches = asof_join(
        filter_keyed_trades(trades),
        extended_intervals,
        ["valid_from", "valid_to", *HOLDING_COLUMNS],
        "position",
        since="awaited_from",
        like=(
            filter_keyed_trades(trades),
            intervals.withColumnRenamed("valid_from", "awaited_from"),
        ),
    ).filter(
        "position IS NOT NULL AND (position.valid_to IS NULL OR ts < position.valid_to)"
    )
    wait_micros = F.greatest(micros_between("ts", "position.valid_from"), F.lit(0))
    return to_opportunities(matches, wait_micros.alias("waited_micros"))


def find_unmatched_trades(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the complete trades that ``match_at_trade_time`` drops, each with a reason."""
    # A sentinel version at the minimum timestamp distinguishes future keys from unknown keys.
    sentinels = (
        changelog.select("msg_key")
        .distinct()
        .selectExpr(
            "*", f"{MIN_TIMESTAMP} AS valid_from", "0L AS seq", "0L AS partition_no"
        )
    )
    versions = with_effective_time(changelog).unionByName(
        sentinels, allowMissingColumns=True
    )
    reason = """
        CASE WHEN msg_key IS NULL THEN 'no_key'
             WHEN position IS NULL THEN 'unknown_key'
             WHEN position.deleted IS NULL THEN 'not_yet'
             WHEN position.deleted THEN 'deleted'
        END AS reason"""
    return (
        with_asof_position(complete(trades), changelog, versions=versions)
        .selectExpr(*ENVELOPE_COLUMNS, "symbol", reason)
        .filter("reason IS NOT NULL")
    )


def compute_match_drift(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compare each trade's as-of match with its current match and count the outcomes per day."""
    asof_matches = with_asof_position(
        filter_keyed_trades(trades), changelog, *HOLDING_COLUMNS
    ).select(
        "msg_key", utc_day(), F.expr("if(position.deleted, NULL, position) AS past")
    )
    joined = with_current_position(
        asof_matches,
        _materialize_final_positions(changelog),
        *HOLDING_COLUMNS,
        how="left",
    )
    is_unchanged = " AND ".join(
        f"past.{name} <=> position.{name}" for name in HOLDING_COLUMNS
    )
    outcomes = {
        "unchanged": f"past IS NOT NULL AND position IS NOT NULL AND {is_unchanged}",
        "changed": f"past IS NOT NULL AND position IS NOT NULL AND NOT ({is_unchanged})",
        "lost": "past IS NOT NULL AND position IS NULL",
        "gained": "past IS NULL AND position IS NOT NULL",
        "never_matched": "past IS NULL AND position IS NULL",
    }
    return joined.groupBy("day").agg(
        F.count("*").alias("trades"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in outcomes.items()
        ),
    )


def compute_daily_price_gaps(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Summarize deviations of trade prices from the position price per key, day and side."""
    gap = F.expr("abs(trade_price - position_price) / position_price")
    return (
        _get_priced_opportunities(trades, changelog)
        .groupBy("msg_key", utc_day(), side())
        .agg(
            F.count("*").alias("opportunities"),
            F.expr("count_if(trade_price > position_price) AS above"),
            F.expr("count_if(trade_price < position_price) AS below"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def rank_daily_opportunities(
    trades: DataFrame, changelog: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` keys per day by the revaluation impact of their best opportunity."""
    detail_columns = [
        "partition_no",
        "seq",
        "trade_price",
        "position_price",
        "position_quantity",
    ]
    impact = F.expr(
        "abs(trade_price - position_price) * abs(double(position_quantity))"
    )
    best_per_key = (
        _get_priced_opportunities(trades, changelog)
        .filter("position_quantity IS NOT NULL")
        .groupBy(utc_day(), "msg_key")
        .agg(
            F.min(F.struct(-impact, *detail_columns, impact.alias("impact"))).alias(
                "best"
            )
        )
    )
    # Spark applies the limit in each task first, so no single task receives all of a day's keys.
    rank = F.row_number().over(Window.partitionBy("day").orderBy("best"))
    return best_per_key.select(
        "day",
        rank.alias("place"),
        "msg_key",
        *(f"best.{name}" for name in [*detail_columns, "impact"]),
    ).filter(F.col("place") <= top_n)


def estimate_daily_staleness(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the age of matched positions, in microseconds."""
    age = micros_between("position.valid_from", "ts")
    return (
        with_asof_position(filter_keyed_trades(trades), changelog, "valid_from")
        .filter("NOT position.deleted")
        .groupBy(utc_day())
        .agg(
            F.count("*").alias("opportunities"),
            quantiles(age),
            F.max(age).alias("max_age"),
        )
        .select("day", "opportunities", *quantile_columns("_age"), "max_age")
    )


def _materialize_final_positions(changelog: DataFrame) -> DataFrame:
    """Materialize the final positions once, as a lookup join sizes its table before joining it."""
    return reusable(materialize_changelog(changelog, HOLDING_COLUMNS))


def _get_priced_opportunities(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return opportunities with both prices valid. Invalid positions still supersede older ones."""
    return match_at_trade_time(filter_priced_trades(trades), changelog).filter(
        is_valid_price("position_price")
    )
