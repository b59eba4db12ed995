"""Build a consolidated trade tape per symbol from two feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.model import ENVELOPE_COLUMNS, TRADE
from tapeworks.operators.scan import LastNonNull, RunningSum, scan
from tapeworks.operators.screening import filter_valid, rejected
from tapeworks.operators.skew import KeyOrder, is_sampled
from tapeworks.sources.folders import reusable

_TRADE_COLUMNS = ("feed_no", *ENVELOPE_COLUMNS, *TRADE.columns)
_TAPE_ORDER = ("ts", "feed_no", "partition_no", "seq")


def consolidate_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two validated feeds into one tape, deduplicating resends and keeping rejected rows.

    Each trade gets a per-symbol ``tape_no``, plus the ``other_price`` and ``other_ts`` of the
    preceding trade from the other feed. A rejected row's ``original`` is nested under its feed
    name. ``first`` is read in place; ``second``, which may need decoding, is materialized.
    """

    def tag_feed(feed: DataFrame, feed_no: int) -> DataFrame:
        original = (
            f"if(reason IS NULL, NULL, struct(original AS feed_{feed_no})) AS original"
        )
        return feed.selectExpr(
            f"{feed_no} AS feed_no", *_TRADE_COLUMNS[1:], "reason", original
        )

    feeds = tag_feed(first, 1).unionByName(
        reusable(tag_feed(second, 2)), allowMissingColumns=True
    )
    # Select the rejected rows and the sample used to detect hot symbols in a single pass.
    rejects_and_sample = reusable(
        feeds.filter(
            F.isnotnull("reason") | is_sampled(feeds.sparkSession, _TAPE_ORDER)
        )
    )
    dedup_columns = [name for name in _TRADE_COLUMNS if name != "seq"]
    # Grouping normalizes a price of -0.0 to 0.0, so take the first occurrence's price separately.
    grouped = filter_valid(feeds).groupBy(dedup_columns)
    deduplicated = grouped.agg(
        F.min("seq").alias("seq"), F.min_by("price", "seq").alias("own_price")
    )

    def last_from_feed(feed_no: int) -> LastNonNull:
        return LastNonNull(F.when(F.col("feed_no") == feed_no, F.struct("price", "ts")))

    order = KeyOrder.measure(
        filter_valid(feeds),
        ["symbol"],
        _TAPE_ORDER,
        drawn=filter_valid(rejects_and_sample),
    )
    window_functions = {
        "tape_no": RunningSum(F.lit(1)),
        "last_1": last_from_feed(1),
        "last_2": last_from_feed(2),
    }
    tape = (
        scan(
            deduplicated.withColumn("price", F.col("own_price")),
            order,
            **window_functions,
        )
        .withColumn("other", F.expr("if(feed_no = 1, last_2, last_1)"))
        .selectExpr(
            *_TRADE_COLUMNS,
            "tape_no",
            "other.price AS other_price",
            "other.ts AS other_ts",
        )
    )
    return tape.unionByName(rejected(rejects_and_sample), allowMissingColumns=True)
