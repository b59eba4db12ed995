"""Trade flows, positions and realised gains, derived from the trade log only."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.plans import books
from tapeworks.sources.inputs import read_table


def daily_side_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy and sell topic totals per symbol and day.

    Fill count, quantity and value are totalled by the side each fill is routed to.
    ``net_qty`` is the quantity bought minus the quantity sold.
    """
    return books.compute_daily_flow(read_table(spark, data_dir, "trades"))


def running_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its key's cumulative bought, sold and net quantities.

    Totals start at zero and accumulate in log order over all keyed trades with a positive quantity,
    so ``net_qty`` should match the position feed, excluding transfers.
    """
    return books.compute_running_net(read_table(spark, data_dir, "trades"))


def fifo_lot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each key's buys and sells in FIFO order and compute the realised gain per lot.

    The nth unit bought is matched with the nth unit sold in log order, whichever came first, so
    short sales are supported. Each row identifies one buy and one sell, with their ``matched_qty``
    and ``gain``. Units that are still open produce no row.
    """
    return books.match_fifo_lots(read_table(spark, data_dir, "trades"))


def average_cost_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's final position at average cost, and the cost and proceeds of closed units.

    Fills are applied in log order. A fill opposite to the position closes units at the average
    cost, and any remainder opens a position on the other side. The realised gain is
    ``closed_proceeds`` minus ``closed_cost``; ``avg_cost`` is null if the position is flat.
    """
    return books.compute_average_cost(read_table(spark, data_dir, "trades"))
