"""Business rules for trade sides and prices, as expressions over typed trade rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks.model import TOPICS, Topics


def is_buy() -> Column:
    """Return true only for side code ``B``; ``b``, ``BUY``, ``B `` and empty strings are sells."""
    return F.expr("buy_sell = 'B'")


def when_buy_else(
    buy_value: Column | str | int, sell_value: Column | str | int
) -> Column:
    """Return ``buy_value`` for a buy and ``sell_value`` for any other trade."""
    return F.when(is_buy(), buy_value).otherwise(sell_value)


def side() -> Column:
    return when_buy_else("buy", "sell").alias("side")


def side_topic(topics: Topics = TOPICS) -> Column:
    """Return the topic that a trade is routed to."""
    return when_buy_else(topics.buys, topics.sells).alias("topic")


def bought_quantity() -> Column:
    return when_buy_else(F.col("quantity"), 0)


def sold_quantity() -> Column:
    return when_buy_else(0, F.col("quantity"))


def signed_quantity() -> Column:
    """Return the position change as a bigint, so negating the minimum int doesn't overflow."""
    return when_buy_else(F.expr("bigint(quantity)"), F.expr("-bigint(quantity)"))


def trade_value() -> Column:
    return F.expr("price * quantity")


def is_valid_price(price_col: str = "price") -> Column:
    """Return true for a finite, positive price. Spark orders NaN above infinity, so NaN fails."""
    return F.expr(f"{price_col} > 0 AND {price_col} < double('Infinity')")
