"""First-order linear recurrences per key, such as moving averages and average costs.

Window functions can't reference their own previous result. However, affine transforms
``x -> factor * x + addend`` are closed under composition, so the slices of a hot key can be
computed independently and combined afterwards.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.scan import join_slices
from tapeworks.operators.skew import KeyOrder

# Serialize this module with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def linear_recurrence(df: DataFrame, order: KeyOrder) -> DataFrame:
    """Evaluate ``x = factor * x + addend`` over each key's ordered rows, starting from zero.

    ``df`` must have finite double columns ``factor`` and ``addend``. The result adds ``before``
    and ``after``: the value of ``x`` before and after applying the row.
    """
    labelled = order.label(df)
    composed = _compose_steps(labelled, order)
    before = F.col("_shift")
    if order.fences:
        cumulative_step = F.expr(
            "struct(factor * _scale AS factor, factor * _shift + addend AS addend)"
        )
        slice_steps = (
            _compose_steps(labelled.filter(order.is_hot()), order)
            .groupBy(*order.slice_keys)
            .agg(F.max_by(cumulative_step, F.struct(*order.columns)).alias("step"))
            .select(*order.slice_keys, "step.*")
        )
        initial_values = _compose_steps(slice_steps, order.across_slices())
        composed = join_slices(composed, initial_values, order, "_start")
        before = F.expr("_scale * coalesce(_start._shift, 0D) + _shift")
    return composed.select(*df.columns, before.alias("before")).withColumn(
        "after", F.expr("factor * before + addend")
    )


def _compose_steps(df: DataFrame, order: KeyOrder) -> DataFrame:
    """Add the transform ``x -> _scale * x + _shift`` composed from the slice's preceding rows."""
    ordered = df.withColumn("_opens", F.row_number().over(order.window()) == 1)
    ordered = ordered.sortWithinPartitions(*order.slice_keys, *order.columns)
    schema = ordered.withColumns({"_scale": F.lit(1.0), "_shift": F.lit(0.0)}).schema
    return ordered.mapInArrow(_compose_batches, schema)


def _compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a prefix scan over a sorted partition, carrying only one transform between batches."""
    carry = (1.0, 0.0)
    for batch in filter(len, batches):
        factor, addend, is_slice_start = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("factor", "addend", "_opens")
        )
        scale = np.where(is_slice_start, 1.0, np.append(carry[0], factor[:-1]))
        shift = np.where(is_slice_start, 0.0, np.append(carry[1], addend[:-1]))
        # Each pass doubles the number of preceding rows composed, up to the start of the slice.
        is_complete, stride = is_slice_start.copy(), 1
        while stride < len(batch) and not is_complete[stride:].all():
            indices = stride + np.flatnonzero(~is_complete[stride:])
            shift[indices] += scale[indices] * shift[indices - stride]
            scale[indices] *= scale[indices - stride]
            is_complete[indices] = is_complete[indices - stride]
            stride *= 2
        carry = (factor[-1] * scale[-1], factor[-1] * shift[-1] + addend[-1])
        column_names = [*batch.schema.names, "_scale", "_shift"]
        yield pa.record_batch([*batch.columns, scale, shift], column_names)
