"""Snapshot inventory and the base DataFrames used by most other queries.

A snapshot is *readable* if it has a valid name and its manifest could be read. An *entry* is a
file listed in a manifest. A table *copy* is a successful backup of the entire table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import (
    has_type_code,
    is_valid_name,
    parse_snapshot_timestamp,
    parse_backup_type,
)
from snapfleet.functions.paths import is_stored_in_own_snapshot
from snapfleet.functions.times import real_time, timestamp_ntz_literal
from snapfleet.keys import MANIFEST_ENTRY_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.plans.joins import among, union
from snapfleet.plans.ordered import with_age_ranks
from snapfleet.sources.fleet import Fleet

FORMAT_VERSION = 1

# Grace period after which a directory with no manifest is treated as an aborted backup.
MANIFEST_GRACE = timedelta(hours=24)


def get_readable_snapshots(fleet: Fleet) -> DataFrame:
    """Return the manifest headers of readable snapshots."""
    return fleet.manifest_heads.where(is_valid_name() & F.col("read_error").isNull())


def get_manifest_states(fleet: Fleet) -> DataFrame:
    """Return each validly named snapshot that has a manifest, with a `readable` flag."""
    headers = fleet.manifest_heads.where(is_valid_name())
    return headers.select(
        *SNAPSHOT_KEY, F.col("read_error").isNull().alias("readable"), "format_version"
    )


def filter_to_readable_snapshots(fleet: Fleet, df: DataFrame) -> DataFrame:
    """Return the rows that belong to a readable snapshot."""
    return among(df, get_readable_snapshots(fleet), SNAPSHOT_KEY)


def get_snapshots_with_times(fleet: Fleet) -> DataFrame:
    """Return readable snapshots with parsed `started_at` and `stopped_at` timestamps (null if invalid)."""
    timestamp_columns = {
        "started_at": real_time("start_date"),
        "stopped_at": real_time("stop_date"),
    }
    return get_readable_snapshots(fleet).withColumns(timestamp_columns)


def get_distinct_entries(
    fleet: Fleet, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return each entry's key and `columns`, deduplicated in case its table was loaded more than once."""
    entries = (
        fleet.manifest_files if where is None else fleet.manifest_files.where(where)
    )
    return entries.select(*MANIFEST_ENTRY_KEY, *columns).distinct()


def sum_stored_bytes(fleet: Fleet) -> DataFrame:
    """Sum the compressed size of each snapshot's own files as `repo_gz_size`, omitting snapshots with none."""
    stored_entries = get_distinct_entries(
        fleet, "gz_size", where=is_stored_in_own_snapshot()
    )
    return stored_entries.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("gz_size").alias("repo_gz_size")
    )


def is_backed_up() -> Column:
    """Return whether a manifest table was backed up successfully."""
    return F.col("backup_status") == "OK"


def get_table_copies(fleet: Fleet) -> DataFrame:
    """Return the manifest rows of all table copies, excluding partition snapshots, which contain partial tables."""
    complete_tables = fleet.manifest_tables.where(is_backed_up() & has_type_code("FDI"))
    return filter_to_readable_snapshots(fleet, complete_tables)


def get_snapshot_directories(fleet: Fleet) -> DataFrame:
    """Return the validly named directories in each repository, with their `modified_at`."""
    directories = fleet.repo_entries.where(
        F.col("is_dir") & is_valid_name("entry_name")
    )
    snapshot_name = F.col("entry_name").alias("snapshot_name")
    return directories.select(*SERVER_KEY, snapshot_name, "modified_at").distinct()


def get_known_snapshots(fleet: Fleet) -> DataFrame:
    """Return `has_manifest`, `readable` and `modified_at` per validly named snapshot with a directory or manifest."""
    return (
        union(get_snapshot_directories(fleet), get_manifest_states(fleet))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            (F.count("readable") > 0).alias("has_manifest"),
            (F.count_if("readable") > 0).alias("readable"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def is_overdue(fleet: Fleet) -> Column:
    """Return whether a known snapshot still has no manifest after the grace period."""
    is_past_grace_period = F.col("modified_at") < timestamp_ntz_literal(
        fleet.now - MANIFEST_GRACE
    )
    return ~F.col("has_manifest") & F.coalesce(is_past_grace_period, F.lit(False))


def snapshot_list(fleet: Fleet) -> DataFrame:
    """List the snapshot directories in each repository, numbered by `seq` from oldest to newest.

    The type and timestamp are parsed from the name; `taken_at` is null if the timestamp is invalid.
    """
    return with_age_ranks(get_snapshot_directories(fleet)).select(
        *SNAPSHOT_KEY,
        parse_backup_type().alias("backup_type"),
        parse_snapshot_timestamp().alias("taken_at"),
        "seq"
    )


def missing_manifests(fleet: Fleet) -> DataFrame:
    """Find snapshot directories without a manifest.

    A directory is `overdue` only after it has been unmodified for `MANIFEST_GRACE`, because an
    in-progress backup also has no manifest.
    """
    missing = get_known_snapshots(fleet).where(~F.col("has_manifest"))
    return missing.select(
        *SNAPSHOT_KEY, "modified_at", is_overdue(fleet).alias("overdue")
    )
