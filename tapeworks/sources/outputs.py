"""Parquet output tables that stay consistent under retries, reruns and concurrent reads.

Each write creates a new numbered subdirectory. Nothing is overwritten or deleted, so a replayed
micro-batch is stored only once. Every table stores its own layout metadata, so readers need only
its path. A table with a ``dated_by`` timestamp column is partitioned by that column's UTC day, so
a batch can prune unrelated days when it reads historical data.
"""

import json
import math
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapeworks.functions.timeline import DAY, interval_no
from tapeworks.operators.changelog import latest_by_key
from tapeworks.operators.joins import prefilter_by_keys
from tapeworks.operators.screening import filter_valid, rejected
from tapeworks.session import COMPACT_AFTER, collect_bounded, estimate_input_bytes
from tapeworks.sources.folders import Folder

_LAYOUT_FILE = "_layout.json"
_BATCH_PARTITION_COLUMNS = ["_batch"]

# Days are numbered from the epoch. _MAX_DAYS exceeds the number of days in years 1 to 9999.
_DAY_NO_COLUMN = "day_no"
_MAX_DAYS = 4_000_000


def collect_days(df: DataFrame, time_col: str = "ts", reach: int = 0) -> set[int]:
    """Collect the epoch days within ``reach`` seconds of any value in ``time_col``."""
    bounds = (
        interval_no(f"{time_col} {sign} INTERVAL {reach} SECONDS", DAY) for sign in "-+"
    )
    day_ranges = collect_bounded(
        df.select(*bounds).distinct(), 2 * _MAX_DAYS, "spans of days"
    )
    return {day for first, last in day_ranges for day in range(first, last + 1)}


def days_from(days: Collection[int]) -> range:
    """Return the range of all days from the earliest of ``days`` onward."""
    return range(min(days, default=_MAX_DAYS), _MAX_DAYS)


class _Layout(NamedTuple):
    schema: StructType
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    dated_by: str | None = None

    @classmethod
    def load(cls, folder: Folder) -> "_Layout":
        if not (folder / _LAYOUT_FILE).exists():
            raise FileNotFoundError(f"nothing has been written to {folder.path}")
        metadata = json.loads(folder.read_text(_LAYOUT_FILE))
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    def save(self, folder: Folder) -> None:
        metadata = self._asdict() | {"schema": self.schema.jsonValue()}
        folder.publish_text(_LAYOUT_FILE, json.dumps(metadata))

    def read(self, spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
        return df.filter(F.lit(bool(folders))).select(*self.schema.names)


class SnapshotTable:
    """A versioned batch job output that each rerun replaces, readable as plain Parquet.

    The new version is published atomically before the old one is moved to ``_retired``, which
    readers of the directory ignore. A failed rerun leaves the old version intact.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> "SnapshotTable":
        old_versions = self.folder.numbers("version")
        with self.folder.drafting(
            f"version={max(old_versions, default=0) + 1}"
        ) as staging:
            staging.write(df, partition_by)
            _Layout(df.schema).save(staging)
        for version in old_versions:
            # A directory without a layout file is not managed by this table, even if its name fits.
            if (self.folder / f"version={version}" / _LAYOUT_FILE).exists():
                retired = (self.folder / "_retired").create()
                (self.folder / f"version={version}").move_to(retired / str(version))
        return self

    def current(self) -> Folder:
        """Return the plain Parquet directory of the latest version."""
        return self.folder / f"version={max(self.folder.numbers('version'), default=1)}"

    def read(self, retired: int | None = None) -> DataFrame:
        """Read the current version, or the given ``retired`` version. Versions start at 1."""
        version_dir = (
            self.current()
            if retired is None
            else self.folder / "_retired" / str(retired)
        )
        return _Layout.load(version_dir).read(version_dir.spark, [version_dir])


class ScreenedTable:
    """Valid and quarantined rows of a validated DataFrame, written as partitions in one pass."""

    def __init__(self, folder: Folder):
        self.table = SnapshotTable(folder)

    def replace(
        self, validated_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> "ScreenedTable":
        outcome = F.expr("if(reason IS NULL, 'accepted', 'quarantined')")
        self.table.replace(
            validated_df.withColumn("outcome", outcome), ["outcome", *partition_by]
        )
        return self

    def read(self) -> DataFrame:
        return filter_valid(
            self.table.read().filter("outcome = 'accepted'").drop("outcome")
        )

    def quarantined(self) -> DataFrame:
        return rejected(
            self.table.read().filter("outcome = 'quarantined'").drop("outcome")
        )


class AppendTable:
    """The append-only output of a single streaming query, readable as plain Parquet."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.dated_by = dated_by

    def declare(self, template_df: DataFrame) -> "AppendTable":
        """Save the schema so that the table can be read as empty before its first batch."""
        _Layout(template_df.schema).save(self.folder)
        return self

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch idempotently."""
        self.declare(df)
        _publish(self.folder, f"batch={batch_id}", df, self.dated_by, self.partition_by)

    def has_batch(self, batch_id: int) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a built-in file sink for this table, for queries that need no ``foreachBatch``."""
        self.declare(stream_df)
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.folder.path
        )
        return writer.partitionBy(*self.partition_by)

    def read(
        self, batch_ids: range | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read all rows, or those written by ``append`` for ``batch_ids`` and ``days``."""
        layout = _Layout.load(self.folder)
        spark = self.folder.spark
        if batch_ids is None:
            return layout.read(spark, [self.folder])
        if not batch_ids:
            return layout.read(spark, [])
        # Declare the partition columns, since Spark can't infer them until a batch writes files.
        partitioned_layout = _Layout(
            StructType([*layout.schema])
            .add("batch", "long")
            .add(_DAY_NO_COLUMN, "long")
        )
        df = partitioned_layout.read(spark, [self.folder]).filter(
            _is_in("batch", batch_ids)
        )
        df = df if days is None else df.filter(_is_in(_DAY_NO_COLUMN, days))
        return df.drop("batch", _DAY_NO_COLUMN)


class KeyedTable:
    """A merge-on-read table of the latest row per key, readable between micro-batch upserts.

    Each batch writes only its changes, and readers take the latest record per key. Changes are
    periodically compacted into a full snapshot, which becomes the base for later reads. An optional
    ``deleted`` column marks tombstones.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def declare(
        self,
        template_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> "KeyedTable":
        """Create an empty table with the schema of ``template_df``, unless it already exists.

        The row with the greatest ``order_by`` value wins, regardless of arrival order. Without
        ``order_by``, the latest batch wins and keys must be unique within each batch.
        """
        df = template_df if order_by else _with_batch_id(template_df, 0)
        _Layout(df.schema, keys, order_by or _BATCH_PARTITION_COLUMNS, dated_by).save(
            self.folder
        )
        return self

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the upserts and deletes of one micro-batch idempotently."""
        is_batch_ordered = self._layout.order == _BATCH_PARTITION_COLUMNS
        changes = _with_batch_id(changes, batch_id).select(*self._layout.schema.names)
        changes = changes if is_batch_ordered else self._latest(changes)
        _publish(self.folder, f"changes={batch_id}", changes, self._layout.dated_by)

        parts = self._parts(before=batch_id + 1)
        if self._is_worth_folding(parts):
            compacted_df = self._latest(self._records(parts))
            # With custom ordering, retain tombstones so older, late records can't restore a key.
            compacted_df = (
                _drop_tombstones(compacted_df) if is_batch_ordered else compacted_df
            )
            _publish(
                self.folder, f"full={batch_id}", compacted_df, self._layout.dated_by
            )

    def merge_next(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` outside a stream under the next batch ID, and return them as stored."""
        batch_id = max(self.folder.numbers("changes"), default=-1) + 1
        self.merge(changes, batch_id)
        return self.changes(batch_id)

    def has_batch(self, batch_id: int) -> bool:
        return (self.folder / f"changes={batch_id}").exists()

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest row of each non-deleted key, optionally as of just ``before`` a batch.

        ``only`` and ``days`` filter the stored records before the shuffle. If they keep a
        record, they must also keep all later records for that key.
        """
        parts = self._parts(math.inf if before is None else before)
        df = self._records(parts, days)
        if only is not None:
            df = only(df)
        return _drop_tombstones(self._latest(df) if len(parts) > 1 else df).drop(
            "_batch", "deleted"
        )

    def read_for(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but may omit keys that are not in ``batch_df``."""
        return self.read(
            before, only=lambda df: prefilter_by_keys(df, batch_df, self._layout.keys)
        )

    def known_keys(self) -> DataFrame:
        """Return the distinct keys that have a stored row or tombstone."""
        return (
            self._records(self._parts(math.inf)).select(*self._layout.keys).distinct()
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes merged by a batch: one row or tombstone per affected key."""
        return self._records([f"changes={batch_id}"]).drop("_batch")

    @cached_property
    def _layout(self) -> _Layout:
        return _Layout.load(self.folder)

    def _parts(self, before: float) -> list[str]:
        snapshot_id = max(
            (n for n in self.folder.numbers("full") if n < before), default=-1
        )
        deltas = [
            f"changes={n}"
            for n in self.folder.numbers("changes")
            if snapshot_id < n < before
        ]
        return deltas if snapshot_id < 0 else [f"full={snapshot_id}", *deltas]

    def _is_worth_folding(self, parts: Sequence[str]) -> bool:
        """Return whether to compact; large tables wait longer to avoid a rewrite for a few rows."""
        min_batches = COMPACT_AFTER.get(self.folder.spark)
        if len(parts) <= min_batches:
            return False
        base_bytes, delta_bytes = (
            estimate_input_bytes(self._records(subset))
            for subset in (parts[:1], parts[1:])
        )
        return delta_bytes * len(parts) >= base_bytes

    def _records(
        self, parts: Sequence[str], days: Collection[int] | None = None
    ) -> DataFrame:
        folders = [self.folder / name for name in parts]
        if self._layout.dated_by:
            partitions = [
                (folder, day)
                for folder in folders
                for day in folder.numbers(_DAY_NO_COLUMN)
            ]
            folders = [
                parent / f"{_DAY_NO_COLUMN}={day}"
                for parent, day in partitions
                if days is None or day in days
            ]
        return self._layout.read(self.folder.spark, folders)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self._layout.keys, self._layout.order)


def _publish(
    folder: Folder,
    name: str,
    df: DataFrame,
    dated_by: str | None,
    partition_by: Sequence[str] = (),
) -> None:
    if dated_by:
        partition_by = [*partition_by, _DAY_NO_COLUMN]
        df = df.withColumn(_DAY_NO_COLUMN, interval_no(dated_by, DAY)).hint(
            "rebalance", *partition_by
        )
    folder.publish(name, df, partition_by)


def _is_in(col_name: str, values: Collection[int]) -> Column:
    if isinstance(values, range):
        return F.col(col_name).between(values.start, values.stop - 1)
    return F.col(col_name).isin(sorted(values))


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", F.expr(f"{batch_id}L"))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT deleted") if "deleted" in df.columns else df
