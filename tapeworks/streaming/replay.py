"""Run a streaming job over stored logs in bounded batches and in the order the job requires.

Stored tables have no row order, and Spark's file source reads whole files, oldest first. When that
is not sufficient, a *replay* partitions the unprocessed rows into numbered steps in a single pass
and feeds them to the job one step at a time. The job stops after each step and resumes from its
checkpoint for the next. If the backlog is too large for the requested number of steps, more are
added to keep each within ``get_batch_bytes``. Job results do not depend on the step boundaries.
"""

import json
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.model import LOG_ORDER
from tapeworks.operators.scan import RunningMax, scan_by
from tapeworks.session import get_batch_bytes, estimate_input_bytes
from tapeworks.sources.backlog import Backlog
from tapeworks.sources.folders import Folder, get_or_create_folder, scratch_folder
from tapeworks.sources.inputs import (
    get_batch_limit_options,
    stream_files,
    stream_table,
    table_path,
)
from tapeworks.sources.offsets import StartPoint

STEP_COLUMN = "step"

_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_SPLIT_ACCURACY = 100
_BOOKMARKS_FILE = "_bookmarks.json"


class Drainable(Protocol):
    def drain(self):
        """Process all available input, then stop."""


Job = TypeVar("Job", bound=Drainable)


def split_by_offset(log: DataFrame, steps: int = 2) -> DataFrame:
    """Split a log into roughly equal steps, preserving order within each partition and key."""
    return split_by_value(
        log, F.col("seq"), _compute_quantile_boundaries(log, F.col("seq"), steps)
    )


def split_by_value(
    log: DataFrame, value: Column, boundaries: Sequence[int | datetime]
) -> DataFrame:
    """Split a log into steps by bucketing ``value`` on ``boundaries``; nulls go to step 0."""
    return log.withColumn(STEP_COLUMN, _bucketize(value, boundaries))


def compute_time_boundaries(log: DataFrame, steps: int) -> list[datetime]:
    """Return the timestamps that split a log into roughly equal steps."""
    boundaries = _compute_quantile_boundaries(log, F.unix_micros("ts"), steps)
    return [_EPOCH + timedelta(microseconds=boundary) for boundary in boundaries]


def split_by_partition_arrival(
    log: DataFrame, boundaries: Sequence[datetime]
) -> DataFrame:
    """Split a log at the offsets each partition had reached at the given timestamps."""
    reached = [point.reached() for point in StartPoint.at_times(log, boundaries)]
    return log.withColumn(STEP_COLUMN, _count_true(reached))


def split_by_key_arrival(log: DataFrame, boundaries: Sequence[datetime]) -> DataFrame:
    """Split a log at the offsets each key had reached at the given timestamps."""
    event_time_step = _bucketize(F.col("ts"), boundaries)
    return scan_by(
        log, ["msg_key"], LOG_ORDER, **{STEP_COLUMN: RunningMax(event_time_step)}
    )


def replay(
    build_job: Callable[[DataFrame, Folder], Job],
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    home: str | None,
    *,
    cut: Callable[[DataFrame, Folder], DataFrame],
    merge: Callable[..., DataFrame] = lambda log: log,
    least_steps: int = 1,
    divisible: bool = False,
) -> Job:
    """Run ``build_job(stream, home)`` over the rows added to ``tables`` since its last run.

    ``merge`` combines the tables' new rows into the stream input, and ``cut(rows, home)`` assigns
    step numbers. The first run has at least ``least_steps`` steps, even if some are empty. Each step
    is one batch, unless ``divisible`` allows splitting it in any order. An interrupted replay is
    completed before new rows are processed. If ``home`` is None, the job gets a new directory and
    the staged steps are deleted afterwards.
    """
    folder = get_or_create_folder(spark, home)
    with (
        scratch_folder(spark) if home is None else nullcontext(folder / "replay")
    ) as work_dir:
        last_run = max(work_dir.numbers("run"), default=0)
        saved_bookmarks = (
            json.loads((work_dir / f"run={last_run}").read_text(_BOOKMARKS_FILE))
            if last_run
            else {}
        )
        backlogs = {
            name: Backlog(spark, data_dir, name, saved_bookmarks.get(name))
            for name in tables
        }
        input_df = merge(*(backlog.rows for backlog in backlogs.values()))
        inbox = (work_dir / "inbox").create()
        options = {
            "recursiveFileLookup": "true",
            **(get_batch_limit_options(spark) if divisible else {}),
        }
        job = build_job(
            stream_files(spark, inbox.path, input_df.schema, **options), folder
        )

        def process_steps(run: int) -> None:
            for step in (work_dir / f"run={run}").numbers(STEP_COLUMN):
                (work_dir / f"run={run}" / f"{STEP_COLUMN}={step}").move_to(
                    inbox / f"{run}-{step}"
                )
                job.drain()

        if last_run:
            job.drain()
            process_steps(last_run)
        with work_dir.drafting(f"run={last_run + 1}") as staging_dir:
            staging_dir.write(cut(input_df, folder), [STEP_COLUMN])
            for step in set(range(0 if last_run else least_steps)) - set(
                staging_dir.numbers(STEP_COLUMN)
            ):
                (staging_dir / f"{STEP_COLUMN}={step}").write(input_df.limit(0))
            if home is not None:
                bookmarks = {
                    name: backlog.bookmark() for name, backlog in backlogs.items()
                }
                staging_dir.publish_text(_BOOKMARKS_FILE, json.dumps(bookmarks))
        process_steps(last_run + 1)
        return job


def run_in_log_order(
    build_job: Callable[[DataFrame, Folder], Job],
    spark: SparkSession,
    data_dir: str,
    table: str,
    home: str | None,
    steps: int | None,
) -> Job:
    """Run a job over a table's unprocessed rows in bounded batches, preserving log order.

    A directory is streamed in place if its files were written in log order or fit into one batch.
    Otherwise, or if ``steps`` is given, the table is replayed. The first run fixes the mode, so
    out-of-order files added later to a directory streamed in place are processed as one batch.
    """
    folder = get_or_create_folder(spark, home)
    bookmarks = folder / "bookmarks"
    backlog = Backlog(spark, data_dir, table, bookmarks.last_note())
    if not _should_replay(folder, by_choice=backlog.is_file or steps is not None):
        fits_in_batch = estimate_input_bytes(backlog.rows) <= get_batch_bytes(spark)
        in_order = not fits_in_batch and backlog.was_written_in_order()
        if not _should_replay(folder, by_choice=not (fits_in_batch or in_order)):
            job = build_job(
                stream_table(spark, data_dir, table, at_once=not in_order), folder
            ).drain()
            if home is not None:
                bookmarks.add_note(backlog.bookmark())
            return job
    return replay(
        build_job,
        spark,
        data_dir,
        [table],
        home,
        cut=lambda df, _: split_by_offset(df, steps or 1),
    )


def run_in_any_order(
    build_job: Callable[[DataFrame, Folder], Job],
    spark: SparkSession,
    data_dir: str,
    table: str,
    home: str | None,
    steps: int,
    row_filter: Callable[[DataFrame], DataFrame] = lambda log: log,
) -> Job:
    """Run an order-independent job over a table in approximately ``steps`` batches.

    A directory is streamed in place, so no data is copied. Only a single file is replayed, because
    the file source cannot split it across batches. ``row_filter`` drops rows the job does not need.
    """
    folder = get_or_create_folder(spark, home)
    backlog = Backlog(spark, data_dir, table)
    if _should_replay(folder, by_choice=backlog.is_file):
        return replay(
            build_job,
            spark,
            data_dir,
            [table],
            home,
            merge=row_filter,
            cut=lambda df, _: split_by_offset(df, steps),
        )
    max_bytes = str(
        min(get_batch_bytes(spark), estimate_input_bytes(backlog.rows) // steps + 1)
    )
    path = table_path(data_dir, table)
    stream_df = stream_files(
        spark, path, backlog.rows.schema, maxBytesPerTrigger=max_bytes
    )
    return build_job(row_filter(stream_df), folder).drain()


def _should_replay(home: Folder, by_choice: bool) -> bool:
    """Return whether to replay. A checkpoint is tied to its source, so only the first run can choose."""
    return (home / "replay").exists() or (
        by_choice and not (home / "checkpoint").exists()
    )


def _compute_quantile_boundaries(
    log: DataFrame, value: Column, steps: int
) -> list[int]:
    steps = max(
        steps,
        math.ceil((estimate_input_bytes(log) or 0) / get_batch_bytes(log.sparkSession)),
    )
    quantiles = [step / steps for step in range(1, steps)]
    if not quantiles:
        return []
    return (
        log.agg(F.percentile_approx(value, quantiles, _SPLIT_ACCURACY * steps)).first()[
            0
        ]
        or []
    )


def _bucketize(value: Column, boundaries: Sequence[int | datetime]) -> Column:
    return _count_true([value >= F.lit(boundary) for boundary in boundaries])


def _count_true(conditions: Sequence[Column]) -> Column:
    """Count the true ``conditions``, assuming each one implies all preceding ones."""
    counts = [
        F.when(condition, count) for count, condition in enumerate(conditions, start=1)
    ]
    return F.coalesce(*reversed(counts), F.lit(0))
