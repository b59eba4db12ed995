"""Error policies for the rejected rows of a validated stream: quarantine them or fail the job."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.screening import filter_valid, rejected
from tapeworks.session import collect_bounded, run_concurrently
from tapeworks.sources.folders import Folder
from tapeworks.sources.offsets import MAX_PARTITIONS
from tapeworks.sources.outputs import AppendTable

Handler = Callable[[DataFrame, int], None]


class Fault(NamedTuple):
    """The first invalid message in a partition."""

    partition_no: int
    seq: int
    reason: str


class BadMessageError(Exception):
    """Raised when a strict job encounters invalid messages."""

    def __init__(self, faults: list[Fault]):
        details = [
            f"partition {partition_no}, offset {seq}: {reason}"
            for partition_no, seq, reason in faults
        ]
        super().__init__("; ".join(details))

    @classmethod
    def caused(cls, error: StreamingQueryException) -> bool:
        """Return whether this error type failed the query. Spark propagates only the error text."""
        return f"{cls.__name__}: " in str(error)


def get_quarantine_table(home: Folder) -> AppendTable:
    """Return the rejected-row table in ``home``. Each row has its ``reason`` and ``original``."""
    return AppendTable(home / "quarantine")


def write_to_quarantine(home: Folder, rejected_df: DataFrame, batch_id: int) -> None:
    """Append rows to the quarantine table in ``home``. An empty batch creates no folder there."""
    quarantine = get_quarantine_table(home).declare(rejected_df)
    if not rejected_df.isEmpty():
        quarantine.append(rejected_df, batch_id)


def collect_first_faults(validated: DataFrame) -> list[Fault]:
    first_faults = (
        rejected(validated)
        .groupBy("partition_no")
        .agg(F.min("seq"), F.min_by("reason", "seq"))
    )
    return sorted(
        Fault(*row)
        for row in collect_bounded(first_faults, MAX_PARTITIONS, "partitions")
    )


def build_blocked_predicate(faults: list[Fault]) -> str:
    """Build a SQL predicate matching messages at or after the fault in their partition."""
    predicates = [
        f"(partition_no = {partition_no} AND seq >= {seq})"
        for partition_no, seq, _ in faults
    ]
    return " OR ".join(predicates) or "false"


def with_error_policy(
    home: Folder, handler: Handler, strict: bool = False, quarantined: str = "*"
) -> Handler:
    """Wrap ``handler`` so that it receives only the valid rows of each validated batch.

    Invalid rows are quarantined unless ``strict`` is set. A strict job, whose batches must arrive
    in log order, processes each partition up to its first invalid message and then raises
    ``BadMessageError``. Every restart fails the same way until the message can be decoded (e.g. its
    schema is registered) or strict mode is disabled. The job then resumes from that message.
    ``quarantined`` selects the columns to store for each invalid row.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_stop = _Stop.last(home)
        is_resumed = last_stop.batch_id == batch_id
        if is_resumed:
            batch = batch.filter(build_blocked_predicate(last_stop.faults))
        # Each stop consumed one write ID for the partial batch written before it.
        write_id = batch_id + last_stop.number
        if not strict:
            run_concurrently(
                home.spark,
                lambda: handler(filter_valid(batch), write_id),
                lambda: write_to_quarantine(
                    home, rejected(batch).select(quarantined), write_id
                ),
            )
            return
        faults = collect_first_faults(batch)
        if is_resumed and faults == last_stop.faults:
            raise BadMessageError(faults)
        handler(
            filter_valid(batch).filter(f"NOT ({build_blocked_predicate(faults)})"),
            write_id,
        )
        if faults:
            _Stop(last_stop.number + 1, batch_id, faults).save(home)
            raise BadMessageError(faults)

    return process_batch


class _Stop(NamedTuple):
    """Persisted record of where a strict job stopped. Stops are numbered from 1."""

    number: int
    batch_id: int | None
    faults: list[Fault]

    @classmethod
    def last(cls, home: Folder) -> "_Stop":
        number = max((home / "stops").numbers("stop"), default=0)
        if number == 0:
            return cls(0, None, [])
        batch_id, faults = json.loads((home / "stops").read_text(f"stop={number}"))
        return cls(number, batch_id, [Fault(*fault) for fault in faults])

    def save(self, home: Folder) -> None:
        payload = json.dumps([self.batch_id, self.faults])
        (home / "stops").publish_text(f"stop={self.number}", payload)
