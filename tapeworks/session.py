"""Spark session utilities: configuration, input size estimation and concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")


class Setting(NamedTuple):
    """An integer tuning option read from the Spark conf. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key is hot if its row count exceeds either one core's share of the rows or this threshold.
HOT_KEY_ROWS = Setting("spark.tapeworks.hotKeyRows", 5_000_000)

# Minimum rows per slice when splitting a hot key.
SLICE_ROWS = Setting("spark.tapeworks.sliceRows", 100_000)

# Rows per task above which a scan uses more tasks than the session's shuffle partition count.
TASK_ROWS = Setting("spark.tapeworks.taskRows", 1_000_000)

# Maximum measured size, in bytes, of a table that can be broadcast.
BROADCAST_BYTES = Setting("spark.tapeworks.broadcastBytes", 64 * 1024 * 1024)

# Target micro-batch size, in bytes, when streaming a backlog; 0 derives it from the cluster size.
BATCH_BYTES = Setting("spark.tapeworks.batchBytes", 0)
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Inputs up to this many bytes fit in a single task, so they are not profiled up front.
SMALL_INPUT_BYTES = Setting("spark.tapeworks.smallInputBytes", 16 * 1024 * 1024)

# Minimum number of change batches before a keyed table is compacted.
COMPACT_AFTER = Setting("spark.tapeworks.compactAfter", 16)

_UNKNOWN_SIZE = 2**63 - 1

# Number of active contexts using each default, keyed by session ID and config key.
_DEFAULT_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_DEFAULTS_LOCK = threading.Lock()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the user has not set.

    Contexts may overlap across threads: a default is unset only when the last one using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        acquired_keys = [
            key for key in defaults if (session_id, key) in _DEFAULT_REF_COUNTS
        ]
        for key in defaults.keys() - acquired_keys:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, defaults[key])
                acquired_keys.append(key)
        _DEFAULT_REF_COUNTS.update((session_id, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired_keys:
                _DEFAULT_REF_COUNTS[session_id, key] -= 1
                if not _DEFAULT_REF_COUNTS[session_id, key]:
                    del _DEFAULT_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to avoid leaving cores idle.

    All actions finish before an exception is raised, so a retry never races an in-flight write.
    They inherit the caller's job group and are cancelled with it.
    """
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


def get_batch_bytes(spark: SparkSession) -> int:
    return (
        BATCH_BYTES.get(spark)
        or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate the input file size of ``df`` without running a job; return None if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return None if _UNKNOWN_SIZE in sizes else sum(sizes)


def is_small(df: DataFrame) -> bool:
    size = estimate_input_bytes(df)
    return size is not None and size <= SMALL_INPUT_BYTES.get(df.sparkSession)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect bounded metadata to the driver, raising instead of truncating above ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows
