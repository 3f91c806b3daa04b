"""Integrity checks that validate manifests against each other and against the archived data.

A `verdict` is `missing` if the object or its pack does not exist, `corrupt` if the object is
unreadable or is not a valid gzip stream, `mismatch` if the SHA-1 of its content differs from
the manifest, and `ok` otherwise.
Each archive is hashed once, in the task that reads it, regardless of how many snapshots reuse it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import is_valid_name
from snapfleet.functions.paths import (
    archive_path,
    definition_path,
    holder_name,
    is_stored_in_own_snapshot,
    first_path_segment,
)
from snapfleet.functions.text import first_matching_label, null_if_empty
from snapfleet.keys import (
    SNAPSHOT_TABLE_KEY,
    MANIFEST_ENTRY_KEY,
    FILE_KEY,
    OBJECT_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.operators.runs import with_backend
from snapfleet.operators.snapshots import (
    FORMAT_VERSION,
    get_distinct_entries,
    filter_to_readable_snapshots,
    is_backed_up,
    get_manifest_states,
    get_readable_snapshots,
    get_table_copies,
)
from snapfleet.plans.joins import (
    among,
    among_most,
    with_match_flags,
    lookup_join,
    never_broadcast,
    split_by_bloom_filter,
    union,
)
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import Objects


def with_archive_paths(fleet: Fleet, entries: DataFrame) -> DataFrame:
    """Add each entry's storage snapshot (`holder_name`) and archive location (`object_path`).

    Most directory names match their table names, so only entries whose directories may differ are joined.
    """
    is_renamed = (null_if_empty("db_dir") != F.col("db_name")) | (
        null_if_empty("table_dir") != F.col("table_name")
    )
    renamed_dirs = fleet.manifest_tables.where(is_renamed).select(
        *SNAPSHOT_TABLE_KEY, "db_dir", "table_dir"
    )
    candidate_entries, unmatched_entries = split_by_bloom_filter(
        entries, renamed_dirs, SNAPSHOT_TABLE_KEY
    )
    return (
        union(
            lookup_join(candidate_entries, renamed_dirs, SNAPSHOT_TABLE_KEY, "left"),
            unmatched_entries,
        )
        .withColumns(
            {"holder_name": holder_name(), "object_path": archive_path(holder_name())}
        )
        .drop("db_dir", "table_dir")
    )


def get_expected_definitions(tables: DataFrame) -> DataFrame:
    """Return the successfully backed-up manifest tables with their definition's `object_path` and `sha1`."""
    definition_columns = {"object_path": definition_path(), "sha1": F.col("ddl_sha1")}
    return tables.where(is_backed_up()).withColumns(definition_columns)


def get_referenced_objects(
    fleet: Fleet, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return the archives and definitions listed in manifests, optionally only for `snapshots`, keeping duplicates."""
    files = fleet.manifest_files
    tables = fleet.manifest_tables
    columns = [*SNAPSHOT_TABLE_KEY, "object_path", "sha1"]
    if snapshots is not None:
        files = among_most(files, snapshots, SNAPSHOT_KEY)
        tables = among(tables, snapshots, SNAPSHOT_KEY)
    return union(
        with_archive_paths(fleet, files).select(*columns),
        get_expected_definitions(tables).select(*columns),
    )


def verdict() -> Column:
    """Classify an object as `missing`, `corrupt`, `mismatch` or `ok` from its inspection result and expected `sha1`."""
    return first_matching_label(
        "mismatch",
        missing=F.col("is_present").isNull(),
        corrupt=F.col("actual_sha1").isNull(),
        ok=F.col("actual_sha1") == F.col("sha1"),
    )


def with_verdicts(expected: DataFrame, inspected: DataFrame) -> DataFrame:
    """Left-join rows with an expected `object_path` and `sha1` to the inspection results and add a `verdict`."""
    joined = lookup_join(expected, never_broadcast(inspected), OBJECT_KEY, "left")
    return joined.withColumn("verdict", verdict()).drop("is_present")


def with_distinct_verdicts(expected: DataFrame, inspected: DataFrame) -> DataFrame:
    """Deduplicate `expected` and add verdicts as in `with_verdicts`, using one shuffle on the object key.

    To avoid skew, an object should have no more rows in `expected` than its repository has snapshots.
    """
    joined = (
        expected.repartition(*OBJECT_KEY)
        .distinct()
        .join(never_broadcast(inspected), OBJECT_KEY, "left")
    )
    return joined.withColumn("verdict", verdict()).drop("is_present")


def verify_objects(expected: DataFrame, objects: Objects) -> DataFrame:
    """Apply `with_verdicts`, reading only the objects listed in `expected`."""
    return with_verdicts(expected, objects.among(expected, OBJECT_KEY).inspected())


def read_archived_definitions(fleet: Fleet, tables: DataFrame) -> DataFrame:
    """Return the successfully backed-up manifest tables with their archived `ddl` and its `verdict`."""
    expected = get_expected_definitions(tables)
    inspected = fleet.objects().among(expected, OBJECT_KEY).inspected(with_text=True)
    return with_verdicts(expected, inspected.withColumnRenamed("text", "ddl"))


def archive_locations(fleet: Fleet) -> DataFrame:
    """Resolve the archive location of every entry using only the manifests."""
    entries_with_paths = with_archive_paths(
        fleet, get_distinct_entries(fleet, "ref_name")
    )
    return entries_with_paths.select(
        *MANIFEST_ENTRY_KEY, "holder_name", F.col("object_path").alias("archive_path")
    )


def verify_checksums(fleet: Fleet, inspected: DataFrame | None = None) -> DataFrame:
    """Verify the checksum of every entry, reporting a damaged archive in each snapshot that references it.

    Pass recent inspection results as `inspected` to avoid reading the fleet's objects again.
    """
    expected = with_archive_paths(fleet, fleet.manifest_files).select(
        *MANIFEST_ENTRY_KEY, "ref_name", "sha1", "object_path"
    )
    verdicts = with_distinct_verdicts(
        expected, inspected or fleet.objects().inspected()
    )
    return verdicts.select(*MANIFEST_ENTRY_KEY, "verdict", "actual_sha1")


def verify_definitions(fleet: Fleet) -> DataFrame:
    """Verify the archived definition of every successfully backed-up table."""
    expected = get_expected_definitions(fleet.manifest_tables)
    verdicts = verify_objects(expected, fleet.objects())
    return verdicts.select(*SNAPSHOT_TABLE_KEY, "object_path", "verdict", "actual_sha1")


def last_restorable_copy(fleet: Fleet) -> DataFrame:
    """Return each table's latest copy and the latest copy whose definition and files are all intact."""
    expected = get_referenced_objects(fleet).select(
        *SNAPSHOT_TABLE_KEY, "object_path", "sha1"
    )
    damaged_objects = with_verdicts(expected, fleet.objects().inspected()).where(
        F.col("verdict") != "ok"
    )
    supported_snapshots = get_readable_snapshots(fleet).where(
        F.col("format_version") == FORMAT_VERSION
    )
    copies = with_match_flags(
        get_table_copies(fleet).select(*SNAPSHOT_TABLE_KEY),
        SNAPSHOT_KEY,
        is_supported=supported_snapshots,
    )
    is_restorable = F.col("is_supported") & ~F.col("is_damaged")
    return (
        with_match_flags(copies, SNAPSHOT_TABLE_KEY, is_damaged=damaged_objects)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if(is_restorable).alias("n_restorable"),
            F.max("snapshot_name").alias("newest_name"),
            F.max(F.when(is_restorable, F.col("snapshot_name"))).alias(
                "restorable_name"
            ),
        )
    )


def sample_verdicts(fleet: Fleet, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Verify a random `fraction` of the entries stored in readable snapshots.

    Sampling hashes each entry's key with `seed`, so it is deterministic across reruns and task
    retries. Only the sampled archives are decompressed.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *MANIFEST_ENTRY_KEY), 11) / 2**53
    )
    sampled_entries = get_distinct_entries(
        fleet,
        "ref_name",
        "sha1",
        where=is_stored_in_own_snapshot() & (normalized_hash < fraction),
    )
    expected = pin(
        with_archive_paths(fleet, filter_to_readable_snapshots(fleet, sampled_entries))
    )
    return verify_objects(expected, fleet.objects()).select(
        *MANIFEST_ENTRY_KEY, "object_path", "verdict", "actual_sha1"
    )


def damage_by_backend(fleet: Fleet, verdicts: DataFrame) -> DataFrame:
    """Return the stored entry count and the failure rate in `verdicts` for each storage backend."""
    file_counts = (
        get_distinct_entries(fleet, where=is_stored_in_own_snapshot())
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("n_files"))
    )
    sample_counts = verdicts.groupBy(*SERVER_KEY).agg(
        F.count("*").alias("n_sampled"),
        F.count_if(F.col("verdict") != "ok").alias("n_bad"),
    )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_files", "n_sampled", "n_bad")
    )
    counts = with_backend(
        fleet, union(filter_to_readable_snapshots(fleet, file_counts), sample_counts)
    )
    return (
        counts.groupBy("backend")
        .agg(*sum_exprs)
        .withColumn("bad_share", F.try_divide("n_bad", "n_sampled"))
    )


def reference_audit(fleet: Fleet) -> DataFrame:
    """Find reused entries with invalid references, without reading any archives.

    The referenced snapshot must be readable, store the file itself with the same hash and sizes,
    be older, and be declared in the referencing manifest's header, since retention only checks headers.
    """
    file_metadata = F.struct("sha1", "raw_size", "gz_size")
    headers = get_readable_snapshots(fleet)
    reused_entries = fleet.manifest_files.where(~is_stored_in_own_snapshot()).select(
        *MANIFEST_ENTRY_KEY, "ref_name", file_metadata.alias("own")
    )
    target_entries = get_distinct_entries(
        fleet,
        file_metadata.alias("target"),
        is_stored_in_own_snapshot().alias("target_is_stored"),
    )
    target_entries, target_snapshots = (
        df.withColumnRenamed("snapshot_name", "ref_name")
        for df in (target_entries, headers)
    )
    declared_refs = headers.select(
        *SNAPSHOT_KEY, F.explode("ref_names").alias("ref_name")
    )

    ref_key = [*SNAPSHOT_KEY, "ref_name"]
    refs = filter_to_readable_snapshots(
        fleet, reused_entries.select(*ref_key).distinct()
    )
    refs = with_match_flags(
        with_match_flags(refs, [*SERVER_KEY, "ref_name"], is_usable=target_snapshots),
        ref_key,
        is_declared=declared_refs,
    )
    joined = lookup_join(
        lookup_join(reused_entries, refs, ref_key),
        never_broadcast(target_entries),
        [*FILE_KEY, "ref_name"],
        "left",
    )
    problem = first_matching_label(
        holder_unusable=~F.col("is_usable"),
        no_target=F.col("target").isNull(),
        second_hop=~F.col("target_is_stored"),
        sha1_differs=F.col("own.sha1") != F.col("target.sha1"),
        size_differs=F.col("own") != F.col("target"),
        not_older=F.col("ref_name") >= F.col("snapshot_name"),
        undeclared=~F.col("is_declared"),
    )
    return (
        joined.select(*MANIFEST_ENTRY_KEY, "ref_name", problem.alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )


def orphan_archives(fleet: Fleet) -> DataFrame:
    """Find repository objects not referenced by any readable manifest, classified by directory `kind`.

    Objects of kind `held` belong to a snapshot with an unreadable manifest and may still be needed.
    """
    referenced_objects = filter_to_readable_snapshots(
        fleet, get_referenced_objects(fleet)
    ).select(*OBJECT_KEY)
    orphans = (
        fleet.objects()
        .sized()
        .toDF(*OBJECT_KEY, "n_bytes")
        .withColumn("snapshot_name", first_path_segment("object_path"))
    )
    # Use an outer join because Spark would push an anti join below the projection and shuffle the payloads.
    reference_flags = referenced_objects.distinct().withColumn("is_needed", F.lit(True))
    orphans = orphans.join(never_broadcast(reference_flags), OBJECT_KEY, "left").where(
        F.col("is_needed").isNull()
    )
    kind = first_matching_label(
        "leftover",
        foreign=~is_valid_name(),
        no_manifest=F.col("readable").isNull(),
        held=~F.col("readable"),
    )
    return lookup_join(
        orphans, get_manifest_states(fleet), SNAPSHOT_KEY, "left"
    ).select(*OBJECT_KEY, kind.alias("kind"), "n_bytes")
