"""UTC timestamp arithmetic that is independent of the session time zone.

Functions take timestamp columns by name and durations in seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

# SQL for a sentinel timestamp that sorts before all others.
MIN_TIMESTAMP = "timestamp_micros(-9223372036854775807L)"


def _floor_micros(micros: str, seconds: int) -> str:
    return f"({micros} - pmod({micros}, {seconds * MICROS}L))"


def floor_time(ts: str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval."""
    return F.timestamp_micros(F.expr(_floor_micros(f"unix_micros({ts})", seconds)))


def ceil_time(ts: str, seconds: int) -> Column:
    """Return the first epoch-aligned interval boundary at or after ``ts``."""
    return F.timestamp_micros(-F.expr(_floor_micros(f"-unix_micros({ts})", seconds)))


def interval_no(ts: str, seconds: int) -> Column:
    """Return the index of the interval containing ``ts``, counted from the epoch."""
    start = _floor_micros(f"unix_micros({ts})", seconds)
    return F.expr(f"{start} DIV {seconds * MICROS}L")


def utc_day(ts: str = "ts") -> Column:
    return F.date_from_unix_date(interval_no(ts, DAY)).alias("day")


def add_seconds(ts: str, seconds: int) -> Column:
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {seconds * MICROS}L)")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")
