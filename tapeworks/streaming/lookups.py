"""Lookups from a stream into a table that another stream continuously updates.

The table is persisted, and each micro-batch runs an as-of join against it. Per-key streaming state
would instead send all rows of a hot key through one task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.timeline import DAY, interval_no
from tapeworks.model import LOG_ORDER
from tapeworks.operators.changelog import drop_null_keys, with_validity_interval
from tapeworks.operators.joins import asof_join, prefilter_by_keys
from tapeworks.operators.scan import RunningMax, scan_by
from tapeworks.session import run_concurrently
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import AppendTable, KeyedTable, days_from, collect_days

_MIN_OFFSET = -(2**63)


class ArrivalTimeTracker:
    """Track the running maximum ``ts`` for each group in a log, such as each key or partition.

    A record's *arrival time* is that maximum, including its own ``ts``, so it never sorts ahead of
    records logged before it. The maxima are persisted, so arrival times depend only on the log and
    not on batch boundaries or restarts.
    """

    def __init__(self, folder: Folder, records: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = KeyedTable(folder).declare(
            records.select(*keys, "ts"), keys, ["ts"]
        )

    def stamp(
        self, records: DataFrame, before: int | None = None, counts: str = "true"
    ) -> DataFrame:
        """Add an ``arrival`` column, continuing from the state of batches preceding ``before``.

        Only records that satisfy the SQL predicate ``counts`` advance the running maximum.
        """
        sentinel_offsets = {
            name: F.lit(_MIN_OFFSET) for name in LOG_ORDER if name not in self.keys
        }
        previous_state = self.table.read_for(records, before).withColumnRenamed(
            "ts", "_time"
        )
        combined = records.selectExpr(
            "*", f"if({counts}, ts, NULL) AS _time", "true AS _fresh"
        )
        combined = combined.unionByName(
            previous_state.withColumns(sentinel_offsets), allowMissingColumns=True
        )
        timestamped = scan_by(
            combined, self.keys, LOG_ORDER, arrival=RunningMax("_time")
        )
        return timestamped.filter("_fresh").select(*records.columns, "arrival")

    def advance(self, records: DataFrame, batch_id: int) -> None:
        self.table.merge(records, batch_id)


class VersionStore:
    """Store every version of a changelog's ``value_columns`` that was valid at or after ``since``.

    Each key's current version is in a keyed table, and superseded versions are partitioned by end
    date. A lookup reads the partitions for the requested dates and, from later partitions, only the
    few versions that span a day boundary. Results are therefore exact for arbitrarily late lookups,
    without scanning the full history.
    """

    def __init__(
        self,
        folder: Folder,
        changelog: DataFrame,
        value_columns: Sequence[str],
        since: datetime | None = None,
        order: Sequence[str] = LOG_ORDER,
    ):
        self.values = ["deleted", *value_columns]
        self.since = since
        self.order = order
        schema_template = self._versions(changelog)
        self.current = KeyedTable(folder / "current").declare(
            schema_template, ["msg_key"], order
        )
        self.ended = AppendTable(folder / "ended", ["overnight"], dated_by="valid_to")
        self.ended.declare(
            schema_template.selectExpr("*", "ts AS valid_to", "true AS overnight")
        )

    def record(self, changes: DataFrame, batch_id: int) -> None:
        """Store a batch of the changelog. Each key's records must arrive in ``order``."""
        versions = self._versions(changes)
        combined = versions.unionByName(self.current.read_for(changes, batch_id))
        intervals = with_validity_interval(combined, self.order).withColumn(
            "ts", F.col("valid_from")
        )
        spans_day_boundary = interval_no("ts", DAY) < interval_no("valid_to", DAY)
        superseded = intervals.filter(
            F.col("valid_to") > F.greatest("ts", F.lit(self.since))
        ).select(*combined.columns, "valid_to", spans_day_boundary.alias("overnight"))
        # In time order each version takes effect at its own ``ts``, so the upsert needs no scan.
        upserts = (
            drop_null_keys(versions)
            if self.order[0] == "ts"
            else intervals.filter("valid_to IS NULL")
        )
        run_concurrently(
            changes.sparkSession,
            lambda: self.ended.append(superseded, batch_id),
            lambda: self.current.merge(upserts, batch_id),
        )

    def look_up(
        self,
        df: DataFrame,
        time_column: str,
        output_column: str,
        before: int,
        lookup_key: Column | None = None,
        newer: DataFrame | None = None,
    ) -> DataFrame:
        """Add the struct ``output_column`` with the version valid as of each row's ``time_column``.

        Versions come from the batches preceding ``before`` and from any ``newer`` changes that are
        still being written. The ``ts`` of those changes must be their effective time.
        """
        keys_df = df if lookup_key is None else df.select(lookup_key.alias("msg_key"))
        versions = self.current.read_for(keys_df, before)
        if newer is not None:
            versions = versions.unionByName(self._versions(newer))
        if batches := range(before):
            days = collect_days(df, time_column)
            superseded = self.ended.read(batches, days).filter("NOT overnight")
            superseded = superseded.union(
                self.ended.read(batches, days_from(days)).filter("overnight")
            )
            versions = versions.union(
                prefilter_by_keys(superseded, keys_df, ["msg_key"]).select(
                    versions.columns
                )
            )
        versions = versions.select("msg_key", *LOG_ORDER, "ts", "version.*")
        return asof_join(
            df,
            versions,
            self.values,
            output_column,
            at=time_column,
            since="ts",
            lookup_key=lookup_key,
        )

    def _versions(self, changes: DataFrame) -> DataFrame:
        """Wrap the values in a struct so the keyed table retains tombstones like other versions."""
        return changes.select(
            "msg_key", *LOG_ORDER, "ts", F.struct(*self.values).alias("version")
        )
