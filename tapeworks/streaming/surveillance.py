"""Streaming surveillance jobs that detect offsetting trades (crosses) and unbooked trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.market import is_buy
from tapeworks.functions.timeline import HOUR, interval_no, micros_between, add_seconds
from tapeworks.model import ENVELOPE_COLUMNS, TIME_ORDER
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.joins import grid_salted_join, lookup_join, prefilter_by_keys
from tapeworks.plans.trades import filter_fills, filter_keyed_trades
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import AppendTable, KeyedTable, collect_days
from tapeworks.streaming.job import (
    StreamJob,
    fan_out,
    build_append_job,
    build_foreach_batch_job,
    waiting,
)

# Time bucket width as a multiple of the match tolerance; wide enough that few buys need a second bucket.
_TOLERANCES_PER_BUCKET = 8

_MATCH_KEYS = ("msg_key", "price", "quantity")
_BUCKETED_MATCH_KEYS = (*_MATCH_KEYS, "cell")
_KEY_AND_PERIOD = ("msg_key", "period")
_IS_BOOKED_SQL = "coalesce(last_update >= ts OR next_update <= due_ts, false)"


def crosses(
    trades: DataFrame,
    home: Folder,
    within_seconds: int = 2,
    max_delay: str | None = None,
    lanes: int = 1,
) -> StreamJob:
    """Report buy/sell pairs with the same key, price and quantity at most ``within_seconds`` apart.

    The join key includes a short time bucket, which limits comparisons to nearby trades and spreads
    a hot key across tasks. If many trades still share a join key, ``lanes`` sets the number of salt
    values per side, at the cost of storing each trade that many times. Join state is retained
    indefinitely unless the watermark delay ``max_delay`` is set.
    """
    buys, sells = _split_by_side(
        waiting(filter_fills(filter_keyed_trades(trades)), max_delay), within_seconds
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(hash({side}_partition_no, {side}_seq), {lanes}) AS {side}_lane",
            f"explode(sequence(0, {lanes - 1})) AS {other_side}_lane",
        )

    candidates = add_salt(buys, "buy", "sell").join(
        add_salt(sells, "sell", "buy"), [*_BUCKETED_MATCH_KEYS, "buy_lane", "sell_lane"]
    )
    return build_append_job(
        _filter_pairs_within_tolerance(candidates, within_seconds), home
    )


def crosses_over_history(
    trades: DataFrame, home: Folder, within_seconds: int = 2
) -> StreamJob:
    """Report the same pairs as ``crosses`` without ever dropping late trades.

    The full log is too large for a state store, so earlier trades are kept in a Parquet table.
    Each batch reads only the days it could match.
    """
    fills = filter_fills(filter_keyed_trades(trades)).select(
        *_MATCH_KEYS, *TIME_ORDER, "buy_sell"
    )
    history = AppendTable(home / "trades", dated_by="ts").declare(fills)
    output = AppendTable(home / "output")

    def match_trades(batch: DataFrame, batch_id: int) -> None:
        pruned_history = history.read(
            range(batch_id), collect_days(batch, reach=within_seconds)
        )
        prior_trades = prefilter_by_keys(
            _explode_time_buckets(pruned_history, within_seconds, reach=0),
            _explode_time_buckets(batch, within_seconds, reach=within_seconds),
            _BUCKETED_MATCH_KEYS,
        )
        combined = batch.selectExpr("*", "true AS fresh").unionByName(
            prior_trades.selectExpr(*batch.columns, "false AS fresh")
        )
        candidates = grid_salted_join(
            *_split_by_side(combined, within_seconds, "fresh"), _BUCKETED_MATCH_KEYS
        )
        pairs = _filter_pairs_within_tolerance(
            candidates.filter("buy_fresh OR sell_fresh"), within_seconds
        )
        output.append(pairs, batch_id)

    return build_foreach_batch_job(
        fills, home, output, fan_out(match_trades, history.append)
    )


def unbooked_trades(
    trades: DataFrame, changelog: DataFrame, home: Folder, within_seconds: int = HOUR
) -> StreamJob:
    """Maintain a table of trades with no position record in the following ``within_seconds``.

    A trade is inserted on arrival and deleted once a matching record arrives, however late. Trades
    past their ``due_ts`` are overdue. Either stream may run arbitrarily far ahead of the other.
    """
    alerts = filter_keyed_trades(trades).select(
        *ENVELOPE_COLUMNS, "quantity", add_seconds("ts", within_seconds).alias("due_ts")
    )
    schema_df = alerts.withColumn("deleted", F.lit(False))
    table = KeyedTable(home / "output").declare(
        schema_df, ["partition_no", "seq"], dated_by="ts"
    )
    period_start = f"timestamp_seconds(period * {within_seconds})"
    bookings = AppendTable(home / "bookings", dated_by=period_start)
    period = interval_no("ts", within_seconds)

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.withColumn("period", period)
        new_trades = incoming.filter("due_ts IS NOT NULL")
        bookings.append(
            _summarize_bookings(incoming.filter("due_ts IS NULL")), batch_id
        )
        new_bookings = bookings.read(range(batch_id, batch_id + 1))

        def filter_affected(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                df.withColumn("period", period), new_bookings, _KEY_AND_PERIOD
            )

        pruned_bookings = bookings.read(
            range(batch_id + 1), collect_days(new_trades, period_start)
        )
        known_bookings = _merge_bookings(
            prefilter_by_keys(pruned_bookings, new_trades, _KEY_AND_PERIOD)
        )
        new_alerts = lookup_join(
            new_trades, known_bookings, _KEY_AND_PERIOD, "left"
        ).filter(f"NOT {_IS_BOOKED_SQL}")
        booked_days = collect_days(new_bookings, period_start, reach=within_seconds)
        open_alerts = table.read(batch_id, only=filter_affected, days=booked_days)
        resolved_alerts = lookup_join(
            open_alerts, new_bookings, _KEY_AND_PERIOD
        ).filter(_IS_BOOKED_SQL)
        table.merge(
            new_alerts.unionByName(resolved_alerts).withColumn(
                "deleted", F.expr(_IS_BOOKED_SQL)
            ),
            batch_id,
        )

    updates = drop_null_keys(changelog).select("msg_key", "ts")
    return build_foreach_batch_job(
        alerts.unionByName(updates, allowMissingColumns=True),
        home,
        table,
        update_alerts,
    )


def _split_by_side(
    trades: DataFrame, within_seconds: int, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return buys, replicated to each time bucket they could match in, and sells in their own bucket."""

    def prepare_side(df: DataFrame, side: str, reach: int) -> DataFrame:
        prefixed_columns = [
            f"{column} AS {side}_{column}" for column in (*TIME_ORDER, *extra_columns)
        ]
        return _explode_time_buckets(df, within_seconds, reach).selectExpr(
            *_BUCKETED_MATCH_KEYS, *prefixed_columns
        )

    buys = trades.filter(is_buy())
    sells = trades.filter(~is_buy())
    return prepare_side(buys, "buy", reach=within_seconds), prepare_side(
        sells, "sell", reach=0
    )


def _explode_time_buckets(
    trades: DataFrame, within_seconds: int, reach: int
) -> DataFrame:
    """Explode each trade into one row per time bucket (``cell``) within ``reach`` seconds of it."""
    first, last = (
        interval_no(bound, _TOLERANCES_PER_BUCKET * within_seconds)
        for bound in ("early", "late")
    )
    return (
        trades.withColumns(
            {"early": add_seconds("ts", -reach), "late": add_seconds("ts", reach)}
        )
        .withColumn("cell", F.explode(F.sequence(first, last)) if reach else first)
        .drop("early", "late")
    )


def _filter_pairs_within_tolerance(
    candidates: DataFrame, within_seconds: int
) -> DataFrame:
    tolerance = f"INTERVAL {within_seconds} SECONDS"
    matched = candidates.filter(
        f"sell_ts >= buy_ts - {tolerance} AND sell_ts <= buy_ts + {tolerance}"
    )
    offset_columns = [
        f"{side}_{name}" for side in ("buy", "sell") for name in ("partition_no", "seq")
    ]
    return matched.select(
        *_MATCH_KEYS,
        *offset_columns,
        micros_between("buy_ts", "sell_ts").alias("gap_micros"),
    )


def _summarize_bookings(updates: DataFrame) -> DataFrame:
    """Return the last update time per key and period, and the first update time of the next period.

    The period length equals the booking deadline, so these two timestamps are enough to determine
    whether each trade in the period was booked.
    """
    return _merge_bookings(
        updates.selectExpr(
            "msg_key",
            "stack(2, period, ts, NULL, period - 1, NULL, ts) (period, last_update, next_update)",
        )
    )


def _merge_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(*_KEY_AND_PERIOD).agg(
        F.max("last_update").alias("last_update"),
        F.min("next_update").alias("next_update"),
    )
