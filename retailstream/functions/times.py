"""UTC date and time arithmetic that is independent of the session time zone.

Stored timestamps have no time zone and represent UTC; device timestamps are epoch milliseconds.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string."""
    return F.lit(text).cast("timestamp_ntz")


def parse_epoch_millis(text: str) -> int:
    """Parse a string in either ``timestamp_literal`` format into epoch milliseconds."""
    return (datetime.fromisoformat(text) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def seconds(count: int) -> Column:
    """Build an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def to_epoch_micros(ts: Column) -> Column:
    return F.call_function(
        "div",
        ts - timestamp_literal("1970-01-01"),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal("1970-01-01"))


def floor_time(ts: Column, step_seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``step_seconds``."""
    micros = to_epoch_micros(ts)
    return from_epoch_micros(
        micros - F.pmod(micros, F.lit(step_seconds * MICROS_PER_SECOND))
    )


def is_within_seconds(
    left_ts: Column, right_ts: Column, max_gap_seconds: int
) -> Column:
    """Check whether two timestamps are at most ``max_gap_seconds`` apart in either direction."""
    return left_ts.between(
        right_ts - seconds(max_gap_seconds), right_ts + seconds(max_gap_seconds)
    )


def in_date_range(ts: Column, start_date: str, end_date: str) -> Column:
    """Check whether ``ts`` is in the inclusive date range, using a range predicate so that scans can skip files."""
    return (ts >= timestamp_literal(start_date)) & (
        ts < timestamp_literal(end_date) + F.expr("INTERVAL '1' DAY")
    )


def millis_in_date_range(millis: Column, start_date: str, end_date: str) -> Column:
    """Apply the same check as ``in_date_range`` to epoch milliseconds."""
    return (millis >= parse_epoch_millis(start_date)) & (
        millis < parse_epoch_millis(end_date) + MILLIS_PER_DAY
    )


def millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).try_cast("int"))


def millis_to_hour(millis: Column) -> Column:
    return F.pmod(F.floor(millis / MILLIS_PER_HOUR), F.lit(24)).cast("int")


def format_date(ts: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd``."""
    return ts.cast("date").cast("string")


def hour_label(hour: Column) -> Column:
    """Format an hour of the day as ``HH``."""
    return F.lpad(hour.cast("string"), 2, "0")


def extract_date_string(text: Column) -> Column:
    """Extract the date prefix of a timestamp string without validation; null if too short to include the hour."""
    return F.when(
        F.length(text) >= len("yyyy-MM-dd HH"), F.substring(text, 1, len("yyyy-MM-dd"))
    )
