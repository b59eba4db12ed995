"""Definitions shared across the library: sort orders, record types and topics."""

from collections.abc import Mapping
from dataclasses import dataclass

# Message metadata columns: log position, timestamp and key.
ENVELOPE_COLUMNS = ("partition_no", "seq", "ts", "msg_key")

# Arrival order within a key. Tables use this order because producer clocks can go backwards.
LOG_ORDER = ("seq", "partition_no")

# Event-time order, for rows that come from multiple partitions.
TIME_ORDER = ("ts", "partition_no", "seq")


@dataclass(frozen=True)
class RecordType:
    """A message value type in which all fields are required.

    ``schema_id`` identifies the registered schema used for reading and writing, and
    ``column_of`` maps each field of that schema to its column name in decoded rows.
    If ``has_tombstones`` is set, a message with a null value deletes its key.
    """

    name: str
    schema_id: int
    column_of: Mapping[str, str]
    has_tombstones: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.column_of.values())


TRADE = RecordType(
    "Trade",
    1,
    {
        "symbol": "symbol",
        "price": "price",
        "buySell": "buy_sell",
        "quantity": "quantity",
    },
)
POSITION = RecordType(
    "Position",
    2,
    {
        "symbol": "symbol",
        "lastTradePrice": "last_trade_price",
        "position": "position_qty",
        "lastTradeTime": "last_trade_time",
    },
    has_tombstones=True,
)
OPPORTUNITY = RecordType(
    "Opportunity",
    3,
    {
        "symbol": "symbol",
        "positionPrice": "position_price",
        "tradePrice": "trade_price",
        "buySell": "buy_sell",
        "positionQuantity": "position_quantity",
    },
)
PRICE = RecordType("Price", 4, {"symbol": "symbol", "price": "price"})

RECORD_TYPES = (TRADE, POSITION, OPPORTUNITY, PRICE)


@dataclass(frozen=True)
class Topics:
    """Topic names. The defaults match the trading desk's producers and consumers."""

    trades: str = "trades"
    positions: str = "positions"
    buys: str = "trades.stream.buy"
    sells: str = "trades.stream.sell"
    opportunities: str = "trades.stream.opportunities"
    prices: str = "prices"


TOPICS = Topics()
