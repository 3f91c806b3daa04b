"""Detection of unchanged files that differential and incremental backups can reuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import has_type_code
from snapfleet.functions.paths import is_stored_in_own_snapshot
from snapfleet.keys import FILE_KEY, SERVER_KEY, SNAPSHOT_KEY, TABLE_KEY
from snapfleet.operators.inventory import get_valid_files
from snapfleet.operators.snapshots import (
    get_manifest_states,
    get_readable_snapshots,
    get_snapshot_directories,
)
from snapfleet.plans.joins import among, lookup_join, never_broadcast, union
from snapfleet.plans.ordered import with_age_ranks
from snapfleet.sources.fleet import Fleet

# A file is unchanged if these columns match. The disk is ignored, and a renamed file counts as new.
FILE_VERSION_KEY = [*FILE_KEY, "sha1"]


def get_latest_full_snapshots(fleet: Fleet) -> DataFrame:
    """Return each server's latest readable full snapshot as `base_name`."""
    full_snapshots = get_readable_snapshots(fleet).where(has_type_code("F"))
    return full_snapshots.groupBy(*SERVER_KEY).agg(
        F.max("snapshot_name").alias("base_name")
    )


def get_chain_members(fleet: Fleet) -> DataFrame:
    """Return the snapshots in `base_chain`, without sequence numbers."""
    snapshot_name = F.col("snapshot_name")
    base_name = F.col("base_name")
    full_snapshots = union(
        get_snapshot_directories(fleet), get_manifest_states(fleet)
    ).where(has_type_code("F"))
    bounds = (
        lookup_join(full_snapshots, get_latest_full_snapshots(fleet), SERVER_KEY)
        .groupBy(*SERVER_KEY, base_name)
        .agg(F.min(F.when(snapshot_name > base_name, snapshot_name)).alias("next_full"))
    )
    in_bounds = (snapshot_name >= base_name) & (
        F.col("next_full").isNull() | (snapshot_name < F.col("next_full"))
    )
    candidates = get_readable_snapshots(fleet).where(has_type_code("FDI"))
    return (
        lookup_join(candidates, bounds, SERVER_KEY)
        .where(in_bounds)
        .select(*SNAPSHOT_KEY)
    )


def get_reusable_snapshots(
    fleet: Fleet, requests: DataFrame, type_codes: set[str]
) -> DataFrame:
    """Return the snapshots that requested delta backups with the given `type_codes` can reuse."""
    full_snapshots = get_latest_full_snapshots(fleet).withColumnRenamed(
        "base_name", "snapshot_name"
    )
    return union(
        *(
            among(
                full_snapshots if type_code == "D" else get_chain_members(fleet),
                requests.where(has_type_code(type_code)),
                SERVER_KEY,
            )
            for type_code in sorted(type_codes)
        )
    )


def base_chain(fleet: Fleet) -> DataFrame:
    """Return the snapshots that the next incremental backup can reuse files from, numbered by `seq`.

    The chain consists of the latest readable full backup and the readable differential and
    incremental backups after it. A later full backup ends the chain even if it is unreadable or
    incomplete, because subsequent backups were based on it.
    """
    return with_age_ranks(get_chain_members(fleet)).select(*SNAPSHOT_KEY, "seq")


def get_stored_versions(fleet: Fleet, snapshots: DataFrame) -> DataFrame:
    """Return the earliest entry for each file version physically stored in `snapshots`.

    The entry is a `held` struct of `snapshot_name`, `raw_size` and `gz_size`. Entries that
    reference another snapshot are excluded, so every reference resolves in a single hop.
    """
    stored_entries = among(
        fleet.manifest_files.where(is_stored_in_own_snapshot()), snapshots, SNAPSHOT_KEY
    )
    earliest_entry = F.min(F.struct("snapshot_name", "raw_size", "gz_size"))
    # Repartition first: versions are rarely stored twice, so map-side aggregation would only add a second sort.
    return (
        stored_entries.repartition(*FILE_VERSION_KEY)
        .groupBy(*FILE_VERSION_KEY)
        .agg(earliest_entry.alias("held"))
    )


def match_unchanged(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join hashed files to stored versions, taking `ref_name` and sizes from any match."""
    inherited_columns = {
        "ref_name": F.col("held.snapshot_name"),
        "raw_size": F.coalesce("held.raw_size", "raw_size"),
        "gz_size": F.col("held.gz_size"),
    }
    return (
        files.join(never_broadcast(versions), FILE_VERSION_KEY, "left")
        .withColumns(inherited_columns)
        .drop("held")
    )


def delta_match(fleet: Fleet) -> DataFrame:
    """Match each valid frozen file to the snapshot an incremental backup would reuse it from, if any.

    Reused files inherit the matched entry's sizes. `ref_name` and `gz_size` are null for files
    that need to be stored.
    """
    matched = match_unchanged(
        get_valid_files(fleet.frozen_files),
        get_stored_versions(fleet, get_chain_members(fleet)),
    )
    return matched.select(*FILE_VERSION_KEY, "ref_name", "raw_size", "gz_size")


def delta_estimate(fleet: Fleet) -> DataFrame:
    """Estimate the raw bytes per table that a full, differential or incremental backup would store now.

    `diff_bytes` and `incr_bytes` are null for servers without a readable full backup.
    """
    versions = never_broadcast(get_stored_versions(fleet, get_chain_members(fleet)))
    totals_by_snapshot = (
        get_valid_files(fleet.frozen_files)
        .join(versions, FILE_VERSION_KEY, "left")
        .groupBy(*TABLE_KEY, F.col("held.snapshot_name").alias("holder"))
        .agg(F.count("*").alias("n_files"), F.sum("raw_size").alias("n_bytes"))
    )
    # The base is the earliest snapshot in its chain, so it is the `holder` for every version it stores.
    in_base = F.col("holder") == F.col("base_name")
    in_chain = F.col("holder").isNotNull()
    new_bytes = F.when(F.col("base_name").isNotNull(), F.col("n_bytes"))
    return (
        lookup_join(
            totals_by_snapshot, get_latest_full_snapshots(fleet), SERVER_KEY, "left"
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("n_bytes").alias("full_bytes"),
            F.sum(F.when(in_base, 0).otherwise(new_bytes)).alias("diff_bytes"),
            F.sum(F.when(in_chain, 0).otherwise(new_bytes)).alias("incr_bytes"),
        )
    )
