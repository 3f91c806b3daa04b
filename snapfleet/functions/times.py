"""Timestamp helpers. All values are timezone-naive UTC, so results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\z"
)

_fixed_present: datetime | None = None


def freeze_clock(timestamp: datetime | None) -> None:
    """Override the current time in this process, e.g. to replay a past day. Pass None to reset it."""
    global _fixed_present
    _fixed_present = timestamp


def truncate_to_utc_second(timestamp: datetime | None = None) -> datetime:
    """Convert a timestamp (default: now) to naive UTC, truncated to whole seconds."""
    timestamp = timestamp or _fixed_present or datetime.now(UTC)
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).replace(
        tzinfo=None, microsecond=0
    )


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as `yyyyMMdd_HHmmss`, as used in manifests and snapshot names."""
    return timestamp.strftime("%Y%m%d_%H%M%S")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def real_time(text: Column | str) -> Column:
    """Strictly parse a `yyyyMMdd_HHmmss` string, returning null if the format, date or time is invalid."""
    iso_text = F.regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        F.regexp_like(text, F.lit(_TIMESTAMP_PATTERN)),
        iso_text.try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp + F.make_dt_interval(secs=F.lit(seconds))
