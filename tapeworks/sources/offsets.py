"""Per-partition starting offsets for reading a log."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.session import collect_bounded
from tapeworks.sources.folders import Folder

MAX_PARTITIONS = 100_000

_START_FILE = "start.json"


@dataclass(frozen=True)
class StartPoint:
    """The starting offset of each partition and the job's initial start time.

    Unlisted partitions were created after the start and are read from the earliest offset.
    """

    offsets: Mapping[int, int]
    time: datetime | None = None

    @classmethod
    def at_end(cls, log: DataFrame) -> "StartPoint":
        """Return the log's current end offsets, one past the last message in each partition."""
        return cls(_collect_partition_offsets(log, F.max("seq") + 1))

    @classmethod
    def at_time(cls, log: DataFrame, timestamp: datetime) -> "StartPoint":
        """Return each partition's first offset at or after ``timestamp``, else its end offset."""
        return cls.at_times(log, [timestamp])[0]

    @classmethod
    def at_times(
        cls, log: DataFrame, timestamps: Sequence[datetime]
    ) -> list["StartPoint"]:
        """Compute ``at_time`` for each of ``timestamps`` in a single pass over the log."""
        first_offsets = [
            F.min(F.when(F.col("ts") >= F.lit(ts), F.col("seq"))) for ts in timestamps
        ]
        offsets = _collect_partition_offsets(
            log, F.array(*(F.coalesce(seq, F.max("seq") + 1) for seq in first_offsets))
        )
        return [
            cls({p: offsets[p][i] for p in offsets}, ts)
            for i, ts in enumerate(timestamps)
        ]

    @classmethod
    def from_commits(
        cls, log: DataFrame, commits: DataFrame, app_name: str
    ) -> "StartPoint":
        """Return an application's last committed offsets, or end offsets where it has none."""
        app_commits = get_latest_commits(commits.filter(F.col("app_name") == app_name))
        return cls(
            {
                **cls.at_end(log).offsets,
                **_collect_partition_offsets(app_commits, F.max("next_seq")),
            }
        )

    @classmethod
    def saved(cls, home: Folder) -> "StartPoint | None":
        """Load the start point saved in the job directory ``home``, or None if there is none."""
        if not (home / _START_FILE).exists():
            return None
        payload = json.loads(home.read_text(_START_FILE))
        return cls(
            dict(payload["offsets"]),
            payload["time"] and datetime.fromisoformat(payload["time"]),
        )

    def pinned(self, home: Folder) -> "StartPoint":
        """Persist this start point on a job's first run, and return the saved one on every run."""
        payload = {
            "offsets": sorted(self.offsets.items()),
            "time": self.time and str(self.time),
        }
        home.publish_text(_START_FILE, json.dumps(payload))
        return self.saved(home)

    def reached(self) -> Column:
        """Return a Parquet pushdown predicate for rows at or after the starting offsets."""
        predicates = [
            f"(partition_no != {p} OR seq >= {seq})" for p, seq in self.offsets.items()
        ]
        return F.expr(" AND ".join(predicates) or "true")


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_seq`` per application and partition, even if it is a rewind."""
    return commits.groupBy("app_name", "partition_no").agg(
        F.max_by("next_seq", "commit_id").alias("next_seq")
    )


def _collect_partition_offsets(df: DataFrame, offset_expr: Column) -> dict:
    offsets_df = df.groupBy("partition_no").agg(offset_expr)
    return dict(collect_bounded(offsets_df, MAX_PARTITIONS, "partitions"))
