"""Incremental reads of the rows added to a stored log since a job's last bookmark."""

import re
from functools import cached_property
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import read_table, table_path
from tapeworks.sources.offsets import StartPoint


class Backlog:
    """The log rows not covered by a previous backlog's ``bookmark``.

    For a directory, only files added since the bookmark are opened, and all their rows are
    returned regardless of offset. If the log is a single file or its files have been replaced, the
    backlog is the rows after the last consumed offset in each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        bookmark: dict | None = None,
    ):
        self._log = read_table(spark, data_dir, table)
        self._taken = bookmark or {"files": [], "ends": []}
        self._files = set(self._log.inputFiles())
        self.is_file = Folder(spark, table_path(data_dir, table)).is_file()

    @cached_property
    def rows(self) -> DataFrame:
        seen_files = set(self._taken["files"])
        if not seen_files:
            return self._log
        if self.is_file or not seen_files <= self._files:
            return self._log.filter(StartPoint(dict(self._taken["ends"])).reached())
        new_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
            for uri in self._files - seen_files
        ]
        return self._log.sparkSession.read.schema(self._log.schema).parquet(
            *sorted(new_paths)
        )

    def bookmark(self) -> dict:
        """Return the JSON-serializable files and end offsets that mark this backlog as consumed."""
        end_offsets = [
            *map(tuple, self._taken["ends"]),
            *StartPoint.at_end(self.rows).offsets.items(),
        ]
        return {
            "files": sorted(self._files),
            "ends": list(dict(sorted(end_offsets)).items()),
        }

    def was_written_in_order(self) -> bool:
        """Return whether Spark's file source, which reads oldest first, would keep log order."""
        by_file = self.rows.groupBy(
            "_metadata.file_modification_time", "_metadata.file_path"
        )
        seq_ranges = sorted(
            by_file.agg(
                F.min("seq").alias("first"), F.max("seq").alias("last")
            ).collect()
        )
        return all(
            prev[0] < curr[0] and prev.last < curr.first
            for prev, curr in pairwise(seq_ranges)
        )
