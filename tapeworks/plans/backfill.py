"""Backfill all output topics at once from the stored logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.market import side_topic
from tapeworks.functions.timeline import utc_day
from tapeworks.model import PRICE, TOPICS, TRADE, Topics
from tapeworks.operators.screening import require_fields
from tapeworks.plans.opportunities import match_at_trade_time


def build_output_records(
    trades: DataFrame, changelog: DataFrame, topics: Topics = TOPICS
) -> DataFrame:
    """Build the records of all four topics as one validated DataFrame.

    Columns that belong to other topics are null. Incomplete trades are marked as rejected and
    keep the name of their source topic.
    """
    topic = F.when(F.isnull("reason"), side_topic(topics)).otherwise(topics.trades)
    # A valid keyed trade also produces a price record; explode to emit both in one scan.
    price_flags_sql = (
        "if(reason IS NULL AND msg_key IS NOT NULL, array(false, true), array(false))"
    )
    is_price = F.col("is_price")
    trade_only_cols = [name for name in TRADE.columns if name not in PRICE.columns]
    sides_and_prices = (
        require_fields(trades, TRADE)
        .withColumn("is_price", F.explode(F.expr(price_flags_sql)))
        .withColumn("topic", F.when(is_price, topics.prices).otherwise(topic))
        .withColumns({name: F.when(~is_price, F.col(name)) for name in trade_only_cols})
        .drop("is_price")
    )
    matched = match_at_trade_time(trades, changelog)
    opportunities = matched.withColumn("topic", F.lit(topics.opportunities))
    return sides_and_prices.unionByName(opportunities, allowMissingColumns=True)


def build_manifest(records: DataFrame) -> DataFrame:
    """Compute control totals per topic and day, so consumers can reconcile what they loaded."""
    return records.groupBy("topic", utc_day()).agg(
        F.count("*").alias("records"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.expr("sum(coalesce(quantity, position_quantity, 0)) AS units"),
    )
