"""Trade eligibility filters and row-level transformations.

All are filters or projections that work on both batches and streams. Resends are not deduplicated.
"""

from pyspark.sql import DataFrame

from tapeworks.functions.market import is_valid_price, side_topic
from tapeworks.functions.numbers import parse_double, parse_int
from tapeworks.model import ENVELOPE_COLUMNS, PRICE, TOPICS, TRADE, Topics
from tapeworks.operators.changelog import drop_null_keys, map_values
from tapeworks.operators.screening import parse_and_validate


def complete(trades: DataFrame) -> DataFrame:
    """Keep trades with all four fields non-null. NaN and empty strings count as present."""
    return trades.filter(" AND ".join(f"{name} IS NOT NULL" for name in TRADE.columns))


def filter_keyed_trades(trades: DataFrame) -> DataFrame:
    """Keep complete trades with a non-null key."""
    return drop_null_keys(complete(trades))


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep complete, keyed trades with a valid price."""
    return filter_keyed_trades(trades).filter(is_valid_price())


def filter_fills(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a positive quantity and a valid price. The key may be null."""
    return trades.filter("symbol IS NOT NULL AND quantity > 0").filter(is_valid_price())


def route_by_side(trades: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Assign each complete trade to the buy or sell ``topic``, leaving its fields unchanged."""
    return complete(trades).select(
        side_topic(topics), *ENVELOPE_COLUMNS, *TRADE.columns
    )


def to_price_records(trades: DataFrame) -> DataFrame:
    """Convert each keyed trade to a price update for its key."""
    return map_values(filter_keyed_trades(trades), *PRICE.columns)


def parse_drafts(drafts: DataFrame) -> DataFrame:
    """Parse and validate trades entered as loosely formatted text."""
    return parse_and_validate(
        drafts, TRADE, {"price": parse_double, "quantity": parse_int}
    )
