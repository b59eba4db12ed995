"""Window functions over a key's full history that don't require the key to fit in one task.

Non-skewed keys use a regular window. A hot key is split into slices (see ``skew``), and each
slice is windowed independently. The slices are also aggregated map-side to one summary row each.
A window over those few rows computes the value each slice carries over from the others.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.operators.skew import SLICE_COLUMN, KeyOrder
from tapeworks.sources.folders import materialize


class WindowFunction(ABC):
    """A window function that can be computed slice by slice."""

    descending = False

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, order: KeyOrder) -> Column:
        """Return a row's partial result, computed over its own slice only."""

    def contribution(self, order: KeyOrder) -> Column:
        """Return a row's input to the summary of its slice."""
        return self.value

    @abstractmethod
    def summary(self, contribution: Column, sort_key: Column) -> Column:
        """Aggregate one slice, using ``sort_key`` to order its rows."""

    @abstractmethod
    def inherited(self, summary: Column, slice_order: KeyOrder) -> Column:
        """Return the value a slice carries over from the summaries of the other slices."""

    def merge(self, partial: Column, carry: Column) -> Column:
        """Return a row's final result. ``carry`` is null if there is nothing to carry over."""
        return F.coalesce(partial, carry)


class RunningSum(WindowFunction):
    """The sum from the key's first row through the current row."""

    def within(self, order):
        return F.sum(self.value).over(_frame_up_to(order.window(self.descending), 0))

    def summary(self, contribution, sort_key):
        return F.sum(contribution)

    def inherited(self, summary, slice_order):
        return F.sum(summary).over(
            _frame_up_to(slice_order.window(self.descending), -1)
        )

    def merge(self, partial, carry):
        return F.coalesce(partial + carry, partial, carry)


class ReverseRunningSum(RunningSum):
    """The sum from the current row through the key's last row."""

    descending = True


class Total(RunningSum):
    """The sum over all rows of the key."""

    def within(self, order):
        return F.sum(self.value).over(
            _frame_up_to(order.window(), Window.unboundedFollowing)
        )

    def inherited(self, summary, slice_order):
        return Total(summary).within(slice_order)

    def merge(self, partial, carry):
        return F.coalesce(carry, partial)


class RunningMax(WindowFunction):
    """The maximum from the key's first row through the current row."""

    def within(self, order):
        return F.max(self.value).over(_frame_up_to(order.window(self.descending), 0))

    def summary(self, contribution, sort_key):
        return F.max(contribution)

    def inherited(self, summary, slice_order):
        return F.max(summary).over(
            _frame_up_to(slice_order.window(self.descending), -1)
        )

    def merge(self, partial, carry):
        return F.greatest(partial, carry)


class ReverseRunningMax(RunningMax):
    """The maximum from the current row through the key's last row."""

    descending = True


class LastNonNull(WindowFunction):
    """The last non-null value up to and including the current row."""

    def within(self, order):
        return F.last(self.value, ignorenulls=True).over(
            _frame_up_to(order.window(), 0)
        )

    def summary(self, contribution, sort_key):
        return F.max_by(contribution, F.when(contribution.isNotNull(), sort_key))

    def inherited(self, summary, slice_order):
        return F.last(summary, ignorenulls=True).over(
            _frame_up_to(slice_order.window(), -1)
        )


class Lag(LastNonNull):
    """The previous row's value. Values must not be null; wrap nullable ones in a struct."""

    def within(self, order):
        return F.lag(self.value).over(order.window())


class Lead(WindowFunction):
    """The next row's value. Values must not be null; wrap nullable ones in a struct."""

    def within(self, order):
        return F.lead(self.value).over(order.window())

    def summary(self, contribution, sort_key):
        return F.min_by(contribution, sort_key)

    def inherited(self, summary, slice_order):
        return F.last(summary, ignorenulls=True).over(
            _frame_up_to(slice_order.window(descending=True), -1)
        )


class LagArray(WindowFunction):
    """An array of the values of up to ``depth`` preceding rows, most recent first."""

    def __init__(self, value: Column | str, depth: int):
        super().__init__(value)
        self.depth = depth

    def within(self, order):
        window = order.window()
        lags = [
            F.lag(self.value, offset).over(window)
            for offset in range(1, self.depth + 1)
        ]
        return F.slice(F.array(*lags), 1, F.row_number().over(window) - 1)

    def contribution(self, order):
        return F.array_prepend(self.within(order), self.value)

    def summary(self, contribution, sort_key):
        return F.max_by(contribution, sort_key)

    def inherited(self, summary, slice_order):
        preceding = F.collect_list(summary).over(_frame_up_to(slice_order.window(), -1))
        return F.flatten(F.slice(F.reverse(preceding), 1, self.depth))

    def merge(self, partial, carry):
        return F.coalesce(F.slice(F.concat(partial, carry), 1, self.depth), partial)


def scan(df: DataFrame, order: KeyOrder, **funcs: WindowFunction) -> DataFrame:
    """Add one column per window function, evaluated over ``order``, in one shuffle of ``df``."""
    labelled = order.label(df)
    partial_cols = {name: func.within(order) for name, func in funcs.items()}
    scanned = order.spread(labelled).withColumns(partial_cols)
    if not order.fences:
        return scanned

    sort_key = F.struct(*order.columns)
    slice_order = order.across_slices()
    summaries = (
        labelled.filter(order.is_hot())
        .withColumns({name: func.contribution(order) for name, func in funcs.items()})
        .filter(" OR ".join(f"`{name}` IS NOT NULL" for name in funcs))
        .groupBy(*order.slice_keys)
        .agg(
            *(
                func.summary(F.col(name), sort_key).alias(name)
                for name, func in funcs.items()
            )
        )
    )
    carry_df = order.with_every_slice(summaries).withColumns(
        {name: func.inherited(F.col(name), slice_order) for name, func in funcs.items()}
    )
    merged_cols = {
        name: func.merge(F.col(name), F.col("_inherited")[name])
        for name, func in funcs.items()
    }
    joined = join_slices(scanned, carry_df, order, "_inherited")
    return joined.withColumns(merged_cols).select(*df.columns, *funcs)


def scan_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **funcs: WindowFunction
) -> DataFrame:
    """Detect hot keys in ``df``, then run ``scan`` per key, sorted by the ``order`` columns."""
    return scan(df, KeyOrder.measure(df, keys, order), **funcs)


def join_slices(
    df: DataFrame, per_slice: DataFrame, order: KeyOrder, struct_col: str
) -> DataFrame:
    """Left join each labelled row to its slice's row in ``per_slice``, nested as ``struct_col``.

    Only hot keys have such rows (one more than their number of boundaries), so ``MAX_SLICES``
    bounds the broadcast regardless of input size. They are materialized first to truncate the
    lineage. Otherwise, each later scan of the result would recompute them, doubling the passes
    over the log.
    """
    join_condition = " AND ".join(
        f"`{name}` <=> {struct_col}.`{name}`" for name in (*order.keys, SLICE_COLUMN)
    )
    lookup_df = materialize(per_slice).select(F.struct("*").alias(struct_col))
    return df.join(F.broadcast(lookup_df), F.expr(join_condition), "left")


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
