"""Snapshot name helpers. Names are `yyyyMMdd_HHmmss` plus a type code, so they sort chronologically."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfleet.functions.times import real_time, format_timestamp

# Maps the type code (the last letter of a snapshot name) to its backup type.
BACKUP_TYPES = {"F": "full", "D": "diff", "I": "incr", "P": "part"}


def build_snapshot_name(now: datetime, backup_type: str) -> str:
    """Build the snapshot name for a backup of the given type that starts at `now`."""
    if backup_type not in BACKUP_TYPES.values():
        raise ValueError(f"unknown backup type {backup_type!r}")
    return format_timestamp(now) + backup_type[0].upper()


def is_valid_name(name: Column | str = "snapshot_name") -> Column:
    """Check whether a string exactly matches the snapshot name format, without validating the date."""
    return F.regexp_like(name, F.lit(r"\A[0-9]{8}_[0-9]{6}[FDIP]\z"))


def extract_type_code(name: Column | str = "snapshot_name") -> Column:
    """Extract the one-letter type code from a valid snapshot name."""
    return F.substring(name, 16, 1)


def has_type_code(type_codes: str, name: Column | str = "snapshot_name") -> Column:
    """Check whether a valid snapshot name ends in one of `type_codes`."""
    return extract_type_code(name).isin(*type_codes)


def parse_backup_type(name: Column | str = "snapshot_name") -> Column:
    """Map the type code of a valid snapshot name to its backup type."""
    type_by_code = F.create_map(
        *(F.lit(value) for pair in BACKUP_TYPES.items() for value in pair)
    )
    return type_by_code[extract_type_code(name)]


def extract_snapshot_date(name: Column | str = "snapshot_name") -> Column:
    """Extract the `yyyyMMdd` date string from a valid snapshot name."""
    return F.substring(name, 1, 8)


def parse_snapshot_timestamp(name: Column | str = "snapshot_name") -> Column:
    """Parse the timestamp in a well-formed snapshot name, returning null for an invalid date or time."""
    return real_time(F.substring(name, 1, 15))
