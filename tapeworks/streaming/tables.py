"""Tables that are maintained by streaming jobs and can be read concurrently by other jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.model import ENVELOPE_COLUMNS, LOG_ORDER, POSITION, TIME_ORDER
from tapeworks.operators.changelog import drop_null_keys, latest_by_key, rekey
from tapeworks.plans.trades import complete, filter_priced_trades
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import KeyedTable
from tapeworks.streaming.faults import with_error_policy
from tapeworks.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    with_batch_cache,
    with_batch_transform,
    build_upsert_job,
)


def declare_position_table(folder: Folder, changelog: DataFrame) -> KeyedTable:
    """Declare a table of current positions that keeps the latest record per key in log order."""
    schema_df = changelog.select(*ENVELOPE_COLUMNS, "deleted", *POSITION.columns)
    return KeyedTable(folder).declare(schema_df, ["msg_key"], LOG_ORDER)


def position_table(
    changelog: DataFrame,
    home: Folder,
    strict: bool = False,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Apply a changelog's upserts and deletes, regardless of arrival order.

    If given, ``decode`` is applied to each batch; otherwise the changelog must already be decoded.
    """
    table = declare_position_table(
        home / "output", decode(changelog) if decode else changelog
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(drop_null_keys(batch), batch_id)

    return build_foreach_batch_job(
        changelog,
        home,
        table,
        with_batch_transform(
            decode, with_batch_cache(with_error_policy(home, merge_batch, strict))
        ),
    )


def advance(table: KeyedTable, updates: DataFrame, batch_id: int) -> DataFrame:
    """Merge upserts into a table versioned by log order and return those that were applied.

    The result is the table's change feed: each key appears at most once per batch and never
    reverts to an older record.
    """
    existing = table.read_for(updates, before=batch_id)
    candidates = updates.withColumn("stored", F.lit(False)).unionByName(
        existing.withColumn("stored", F.lit(True))
    )
    table.merge(
        latest_by_key(candidates, order=[*LOG_ORDER, "stored"]).filter("NOT stored"),
        batch_id,
    )
    return table.changes(batch_id)


def maintain_prices_by_symbol(trades: DataFrame, home: Folder) -> StreamJob:
    """Maintain the latest price per symbol by event time, since a symbol's trades span partitions."""
    prices = rekey(complete(trades), F.col("symbol")).selectExpr(
        "msg_key AS symbol", "price", *TIME_ORDER, "original_key"
    )
    table = KeyedTable(home / "output").declare(prices, ["symbol"], TIME_ORDER)
    return build_foreach_batch_job(prices, home, table, table.merge)


def maintain_position_values(
    trades: DataFrame, changelog: DataFrame, home: Folder
) -> StreamJob:
    """Mark each position to market at its key's latest price, updating when either changes."""
    order_columns_sql = ", ".join(LOG_ORDER)
    marks = filter_priced_trades(trades).selectExpr(
        "msg_key", f"struct({order_columns_sql}, price) AS mark"
    )
    holdings = drop_null_keys(changelog).selectExpr(
        "msg_key",
        f"struct({order_columns_sql}, deleted, position_qty, last_trade_price) AS held",
    )
    valuations = (
        marks.unionByName(holdings, allowMissingColumns=True)
        .groupBy("msg_key")
        .agg(F.max("mark").alias("mark"), F.max("held").alias("held"))
        .selectExpr(
            "msg_key",
            "held.position_qty AS position_qty",
            "held.last_trade_price AS position_price",
            "mark.price AS market_price",
            "position_qty * market_price AS market_value",
            """if(abs(position_price) < double('Infinity'),
                  position_qty * (market_price - position_price), NULL) AS revaluation""",
            "coalesce(held.deleted, true) AS deleted",
        )
    )
    return build_upsert_job(valuations, home, ["msg_key"])
