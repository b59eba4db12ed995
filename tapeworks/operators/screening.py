"""Row-level validation.

A *validated* DataFrame keeps all its rows and has two extra columns. ``reason`` is null for a
valid row. For an invalid row it names the error, and ``original`` holds the input needed to fix it.
Validation is a projection, so it works the same in batch and streaming, and never shuffles.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.model import RecordType


def mark_rejected(
    df: DataFrame, reason: Column, original_cols: Sequence[str]
) -> DataFrame:
    """Mark rows with a non-null ``reason`` as rejected, saving their ``original_cols``."""
    original = F.when(F.isnotnull("reason"), F.struct(*original_cols))
    return df.withColumn("reason", reason).withColumn("original", original)


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "original")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def fail_on_rejects(validated: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Strict mode: fail the job on a rejected row, reporting its ``id_cols`` in the error."""
    message = F.concat(F.lit("rejected row "), F.to_json(F.struct(*id_cols, "reason")))
    return validated.filter(F.assert_true(F.isnull("reason"), message).isNull())


def require_fields(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Reject typed rows as ``missing:<column>`` for their first null field. Tombstones pass."""
    cases = [
        f"WHEN `{name}` IS NULL THEN 'missing:{name}'" for name in record_type.columns
    ]
    if "deleted" in df.columns:
        cases.insert(0, "WHEN deleted THEN NULL")
    return mark_rejected(df, F.expr(f"CASE {' '.join(cases)} END"), record_type.columns)


def parse_and_validate(
    raw_df: DataFrame,
    record_type: RecordType,
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Parse the string columns named in ``parsers`` and validate against ``record_type``.

    The reason is the first error in field order: ``missing:<column>`` for null input, or
    ``invalid:<column>`` if the column's parser returns null.
    """
    parsed_cols = {name: f"_parsed_{name}" for name in parsers}
    errors = []
    for name in record_type.columns:
        errors.append(F.when(F.isnull(name), f"missing:{name}"))
        if name in parsed_cols:
            errors.append(F.when(F.isnull(parsed_cols[name]), f"invalid:{name}"))
    parsed_df = raw_df.withColumns(
        {parsed_cols[name]: parse(F.col(name)) for name, parse in parsers.items()}
    )
    return (
        mark_rejected(parsed_df, F.coalesce(*errors), record_type.columns)
        .withColumns({name: F.col(column) for name, column in parsed_cols.items()})
        .drop(*parsed_cols.values())
    )
