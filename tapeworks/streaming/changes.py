"""Change detection jobs that compare each record with the previous record for the same key.

Batches must arrive in log order; rows within a batch may be in any order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.model import ENVELOPE_COLUMNS, LOG_ORDER, POSITION
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.scan import Lag, scan
from tapeworks.operators.skew import KeyOrder
from tapeworks.plans.trades import filter_priced_trades
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import AppendTable, KeyedTable
from tapeworks.streaming.job import StreamJob, fan_out, build_foreach_batch_job


def compare_with_previous(
    records: DataFrame,
    home: Folder,
    value_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Pair each record with its key's previous record, apply ``transform`` and append the result.

    ``transform`` receives the envelope columns and two structs of ``value_columns``, ``new`` and
    ``old``. ``old`` is null for a key's first record. The state is one stored row per key.
    """
    updates = drop_null_keys(records).select(
        *ENVELOPE_COLUMNS, F.struct(*value_columns).alias("new")
    )
    state_table = KeyedTable(home / "last_seen").declare(
        updates, ["msg_key"], LOG_ORDER
    )
    output = AppendTable(home / "output")

    def compare_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read_for(batch, before=batch_id)
        new_rows = batch.withColumn("fresh", F.lit(True))
        combined = new_rows.unionByName(previous_state, allowMissingColumns=True)
        order = KeyOrder.measure(batch, ["msg_key"], LOG_ORDER)
        output.append(
            transform(scan(combined, order, old=Lag("new")).filter("fresh")), batch_id
        )

    return build_foreach_batch_job(
        updates, home, output, fan_out(compare_batch, state_table.merge)
    )


def position_changes(changelog: DataFrame, home: Folder) -> StreamJob:
    """Emit the position table's inserts, updates and deletes, with their old and new values."""

    def to_change_events(pairs: DataFrame) -> DataFrame:
        return (
            pairs.selectExpr(*ENVELOPE_COLUMNS, "old.held AS was", "new.held AS now")
            .filter("NOT was <=> now")
            .selectExpr(
                *ENVELOPE_COLUMNS,
                """CASE WHEN was IS NULL THEN 'insert'
                        WHEN now IS NULL THEN 'delete'
                        ELSE 'update'
                   END AS change_type""",
                "was.last_trade_price AS old_price",
                "was.position_qty AS old_qty",
                "now.last_trade_price AS new_price",
                "now.position_qty AS new_qty",
            )
        )

    position = F.when(~F.col("deleted"), F.struct(*POSITION.columns))
    return compare_with_previous(
        changelog.withColumn("held", position), home, ["held"], to_change_events
    )


def limit_alerts(changelog: DataFrame, home: Folder, limit: int = 10_000) -> StreamJob:
    """Alert when a long or short position exceeds ``limit`` units, and when the breach clears."""
    flagged_positions = (
        changelog.filter("deleted OR position_qty IS NOT NULL")
        .withColumn("position_qty", F.expr("if(deleted, NULL, position_qty)"))
        .withColumn(
            "in_breach",
            ~F.col("deleted") & ~F.col("position_qty").between(-limit, limit),
        )
    )

    def detect_breach_transitions(pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            "new.in_breach != coalesce(old.in_breach, false)"
        ).selectExpr(
            *ENVELOPE_COLUMNS,
            "if(new.in_breach, 'breach', 'clear') AS alert",
            "new.position_qty",
        )

    return compare_with_previous(
        flagged_positions,
        home,
        ["in_breach", "position_qty"],
        detect_breach_transitions,
    )


def price_jumps(
    trades: DataFrame,
    home: Folder,
    upper_ratio: float = 1.05,
    lower_ratio: float = 0.95,
) -> StreamJob:
    """Emit trades above ``upper_ratio`` or below ``lower_ratio`` times the key's previous price."""

    def detect_jumps(pairs: DataFrame) -> DataFrame:
        price = F.col("price")
        previous_price = F.col("previous_price")
        direction = F.when(price > upper_ratio * previous_price, "up").when(
            price < lower_ratio * previous_price, "down"
        )
        return (
            pairs.selectExpr(
                *ENVELOPE_COLUMNS, "old.price AS previous_price", "new.price"
            )
            .withColumn("direction", direction)
            .filter("direction IS NOT NULL")
        )

    return compare_with_previous(
        filter_priced_trades(trades), home, ["price"], detect_jumps
    )
