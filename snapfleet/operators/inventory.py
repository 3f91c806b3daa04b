"""Queries over the frozen files that the next backup would copy.

Payloads are reduced to a size and a hash at scan time, so they are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.compression import payload_digest_columns
from snapfleet.functions.ddl import extract_replica_path
from snapfleet.functions.paths import extract_data_directory, extract_frozen_file_name
from snapfleet.functions.text import byte_length, first_matching_label
from snapfleet.keys import DIRECTORY_KEY, FILE_KEY, SERVER_KEY, TABLE_KEY
from snapfleet.operators.catalog import is_user_table
from snapfleet.plans.joins import lookup_join, never_broadcast, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.payloads import replace_payload_with_address


def with_file_names(frozen_files: DataFrame) -> DataFrame:
    """Add `file_name` to a batch or streaming DataFrame, dropping rows whose path cannot be parsed."""
    return frozen_files.withColumn("file_name", extract_frozen_file_name()).dropna(
        subset="file_name"
    )


def file_inventory(fleet: Fleet) -> DataFrame:
    """List the frozen files on all disks with their table-relative names.

    `clash` flags a name shared by multiple paths in the same table; a snapshot can store only one.
    """
    raw_size = byte_length("payload").alias("raw_size")
    files = (
        with_file_names(fleet.frozen_files)
        .select(*FILE_KEY, "disk_name", "file_path", raw_size)
        .distinct()
    )
    return files.select(
        *TABLE_KEY,
        "disk_name",
        "file_path",
        "file_name",
        extract_data_directory().alias("dir_name"),
        "raw_size",
        (F.count("*").over(Window.partitionBy(*FILE_KEY)) > 1).alias("clash"),
    )


def file_checksums(fleet: Fleet) -> DataFrame:
    """Return the size and SHA-1 of every frozen path, including paths that cannot be parsed."""
    return fleet.frozen_files.select(
        *SERVER_KEY, "file_path", *payload_digest_columns()
    ).distinct()


def get_valid_files(frozen_files: DataFrame) -> DataFrame:
    """Return `raw_size` and `sha1` for each file name that has exactly one path and is readable."""
    return (
        with_file_names(frozen_files)
        .select(*FILE_KEY, "file_path", *payload_digest_columns())
        .groupBy(*FILE_KEY)
        .agg(
            F.min("raw_size").alias("raw_size"),
            F.min("sha1").alias("sha1"),
            _failure_reason("sha1"),
        )
        .where(F.col("fault").isNull())
        .drop("fault")
    )


def get_backup_candidates(frozen_files: DataFrame) -> DataFrame:
    """Return one row per file name with its `disk_name`, `address` and `fault`, if any.

    Payloads are decoded only where Parquet statistics indicate that some are unreadable. Nearly every
    name has one row, so partial aggregation before the shuffle would only add a second sort.
    """
    unreadable_files = frozen_files.where(F.col("payload").isNull()).drop("payload")
    return (
        with_file_names(
            union(replace_payload_with_address(frozen_files), unreadable_files)
        )
        .repartition(*FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(
            F.min("disk_name").alias("disk_name"),
            F.min("address").alias("address"),
            _failure_reason("address"),
        )
    )


def freeze_consistency(fleet: Fleet) -> DataFrame:
    """Find data directories where the catalog and the frozen files are inconsistent.

    A backup reads its partition list from the catalog and its data from the frozen files, so each
    of these directories would be missing from a restore or attached by mistake.
    """
    active_dirs = fleet.live_dirs.where("is_active").select(*DIRECTORY_KEY, "is_active")
    frozen_files = (
        file_inventory(fleet)
        .dropna(subset="dir_name")
        .select(*DIRECTORY_KEY, "raw_size", "clash")
    )
    n_files = F.count("clash")
    problem = first_matching_label(
        not_frozen=n_files == 0,
        not_active=F.count("is_active") == 0,
        clash=F.bool_or("clash"),
        unreadable=F.count("raw_size") < n_files,
    )
    return (
        union(active_dirs, frozen_files)
        .where(is_user_table())
        .groupBy(*DIRECTORY_KEY)
        .agg(
            problem.alias("problem"),
            n_files.alias("n_files"),
            F.zeroifnull(F.sum("raw_size")).alias("raw_size"),
        )
        .dropna(subset="problem")
    )


def replica_divergence(fleet: Fleet) -> DataFrame:
    """Measure how much each replica of a table differs from the others.

    `n_lacking` counts file names found only on other replicas. `n_conflicting` counts this replica's
    files whose content differs on another replica. If all counts are 0, one backup covers the group.
    Files are aggregated by replica group and name to avoid pairwise comparisons.
    """
    group_key = ["replica_path"]
    group_file_key = ["replica_path", "file_name"]
    replicas = fleet.live_tables.select(
        *TABLE_KEY, extract_replica_path("ddl").alias("replica_path")
    ).dropna()
    replica_counts = replicas.groupBy(*group_key).agg(F.count("*").alias("n_replicas"))
    members = lookup_join(
        replicas, replica_counts.where(F.col("n_replicas") > 1), group_key
    )
    files = pin(
        lookup_join(
            get_valid_files(fleet.frozen_files),
            members.select(*TABLE_KEY, *group_key),
            TABLE_KEY,
        )
    )
    group_files = files.groupBy(*group_file_key).agg(
        (F.min("sha1") != F.max("sha1")).alias("is_disputed")
    )
    group_counts = group_files.groupBy(*group_key).agg(F.count("*").alias("n_names"))
    member_counts = (
        lookup_join(files, never_broadcast(group_files), group_file_key)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("is_disputed").alias("n_conflicting"),
        )
    )
    counts = lookup_join(
        members.join(member_counts, TABLE_KEY, "left"), group_counts, group_key, "left"
    ).fillna(0)
    n_missing = (F.col("n_names") - F.col("n_files")).alias("n_lacking")
    return counts.select(
        *TABLE_KEY, *group_key, "n_replicas", "n_files", n_missing, "n_conflicting"
    )


def _failure_reason(required_col: str) -> Column:
    """Build an aggregate expression for the reason a file cannot be backed up, or null if it can.

    A null in `required_col` marks the file as unreadable.
    """
    return first_matching_label(
        clash=F.min("file_path") != F.max("file_path"),
        unreadable=F.count(required_col) < F.count("*"),
    ).alias("fault")
