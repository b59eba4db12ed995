"""Directory utilities for any Hadoop-compatible file system that Spark is configured to use."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache, cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import is_small, session_defaults

# Spark's default, INT96, has no Parquet statistics, so timestamp filters could not skip files.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Folder:
    """A path on storage shared by all executors.

    Published entries are committed atomically and are immutable afterwards.
    Like Spark's streaming checkpoints, this relies on the file system's atomic rename.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numbers of the entries named ``<prefix>=<number>``."""
        if not self.exists():
            return []
        # Fetch one string: long-running jobs have too many entries for a Py4J call per entry.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{prefix}=(-?\d+)[,}}]", listing)))

    def state(self) -> str:
        """Return a fingerprint that changes whenever a file is added, removed or rewritten."""
        statuses = self._files.listStatus(self._location)
        return self._java("org.apache.commons.lang3.ArrayUtils").toString(statuses)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``rows`` as Parquet to this path, which must not already exist."""
        with session_defaults(rows.sparkSession, WRITE_DEFAULTS):
            rows.write.partitionBy(*partition_by).parquet(self.path)

    @contextmanager
    def drafting(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(self / name)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically write ``rows`` to the subdirectory ``name``, unless it already exists."""
        if not (self / name).exists():
            with self.drafting(name) as staging:
                staging.write(rows, partition_by)

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write the small file ``name``, unless it exists (first writer wins)."""
        if not (self / name).exists():
            with self.drafting(name) as staging, closing(
                self._files.create(staging._location)
            ) as file:
                file.write(bytearray(content))

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def add_note(self, metadata: dict) -> None:
        """Save ``metadata`` as a small, versioned JSON file that supersedes the previous one."""
        version = max(self.numbers("note"), default=0) + 1
        self.publish_text(f"note={version}", json.dumps(metadata))

    def last_note(self) -> dict | None:
        versions = self.numbers("note")
        return json.loads(self.read_text(f"note={versions[-1]}")) if versions else None

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def new_folder(spark: SparkSession, prefix: str = "job") -> Folder:
    """An unused path under the cluster's shared ``spark.checkpoint.dir``."""
    return Folder(spark, get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def get_or_create_folder(spark: SparkSession, path: str | None) -> Folder:
    return new_folder(spark) if path is None else Folder(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary directory on shared storage and delete it on exit."""
    folder = new_folder(spark, "scratch").create()
    try:
        yield folder
    finally:
        folder._files.delete(folder._location, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and survive executor loss.

    The backing directory is deleted when the application exits.
    """
    folder = new_folder(rows.sparkSession, "stage")
    folder.write(rows)
    folder._files.deleteOnExit(folder._location)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is small and cheaper to recompute.

    Always fails on a cluster with no shared directory, so small test runs expose the missing config.
    """
    get_shared_root(rows.sparkSession)
    return rows if is_small(rows) else materialize(rows)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors; raise if it is unset outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tapeworks-")).as_uri()
