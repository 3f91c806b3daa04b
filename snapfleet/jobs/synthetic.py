"""Synthetic full backups: self-contained snapshots built entirely from data already in the repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import has_type_code, build_snapshot_name
from snapfleet.functions.paths import archive_path, definition_path, table_dir_columns
from snapfleet.functions.status import to_failure_records
from snapfleet.jobs.publish import RunClock, commit_manifests, with_definition_sizes
from snapfleet.keys import (
    SNAPSHOT_TABLE_KEY,
    MANIFEST_ENTRY_KEY,
    FILE_KEY,
    OBJECT_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.operators.snapshots import is_backed_up, get_readable_snapshots
from snapfleet.operators.verification import (
    get_expected_definitions,
    verify_objects,
    with_archive_paths,
)
from snapfleet.plans.joins import among, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.repository import ManifestTables, Repository


def synthesize_full_backups(fleet: Fleet, repository: Repository) -> DataFrame:
    """Build a full backup, named after `fleet.now`, from each server's latest differential or incremental.

    This ends a long backup chain without rereading the server. Archives are verified and then
    copied byte for byte. A table with any damage is excluded and recorded as a failure. A server
    with no valid table gets no snapshot, since an empty full backup would push a real one out of
    retention. Returns the entries committed under that name, by this run or an earlier one, each
    with its source snapshot in `copied_from`.
    """
    clock = RunClock(fleet.now)
    fleet = repository.behind(fleet)
    snapshot_name = F.lit(build_snapshot_name(fleet.now, "full"))
    tables = pin(
        among(fleet.manifest_tables, _get_latest_delta_backups(fleet), SNAPSHOT_KEY)
    )
    checked = _verify_table_archives(fleet, tables)
    error_message = F.when(
        F.col("verdict") != "ok", F.concat_ws(": ", "object_path", "verdict")
    )
    table_errors = checked.groupBy(*TABLE_KEY).agg(F.min(error_message).alias("fault"))
    target_columns = {"snapshot_name": snapshot_name, **table_dir_columns()}
    tables = pin(
        tables.join(table_errors, TABLE_KEY, "left").withColumns(target_columns)
    )

    is_valid = is_backed_up() & F.col("fault").isNull()
    valid_tables = tables.where(is_valid)
    snapshots = valid_tables.select(*SNAPSHOT_KEY).distinct()
    copy_plan = among(checked, valid_tables, TABLE_KEY).withColumns(target_columns)
    copy_plan = copy_plan.withColumn(
        "archive_path", F.coalesce(archive_path(), definition_path())
    )
    _copy_archives(fleet, repository, snapshots, copy_plan)

    files = copy_plan.dropna(subset="file_name").withColumnsRenamed(
        {
            "actual_raw_size": "raw_size",
            "actual_gz_size": "gz_size",
            "holder_name": "copied_from",
        }
    )
    heads = clock.heads(
        snapshots.withColumn("ref_names", F.array().cast("array<string>"))
    )
    failure_reason = F.concat(
        F.lit("left out: "), F.coalesce("fault", F.lit("its backup had failed"))
    )
    manifest_files = files.withColumn("ref_name", F.lit(None).cast("string"))
    manifests = ManifestTables(
        heads, with_definition_sizes(valid_tables, repository.index()), manifest_files
    )
    metadata_columns = ["copied_from", "archive_path", "raw_size", "gz_size", "sha1"]
    store = repository.store
    with store.one_commit():
        commit_manifests(
            repository,
            manifests,
            to_failure_records(
                tables.where(~is_valid), "backup", "table", failure_reason
            ),
        )
        store.commit(
            append=store.stage_all(
                {
                    "synthetic_files": files.select(
                        *MANIFEST_ENTRY_KEY, *metadata_columns
                    )
                }
            )
        )
    return (
        store.read("synthetic_files")
        .where(F.col("snapshot_name") == snapshot_name)
        .select(*FILE_KEY, *metadata_columns)
    )


def _get_latest_delta_backups(fleet: Fleet) -> DataFrame:
    """Return each server's latest non-partition snapshot, unless it is a full backup or the new name is taken."""
    candidates = get_readable_snapshots(fleet).where(has_type_code("FDI"))
    latest = candidates.groupBy(*SERVER_KEY).agg(
        F.max("snapshot_name").alias("snapshot_name")
    )
    name_conflicts = fleet.manifest_heads.where(
        F.col("snapshot_name") == build_snapshot_name(fleet.now, "full")
    )
    return not_among(latest.where(~has_type_code("F")), name_conflicts, SERVER_KEY)


def _verify_table_archives(fleet: Fleet, tables: DataFrame) -> DataFrame:
    """Verify the tables' files and definitions. Definition rows have a null `file_name`."""
    files = among(
        fleet.manifest_files, tables.where(is_backed_up()), SNAPSHOT_TABLE_KEY
    ).distinct()
    files = with_archive_paths(fleet.replace(manifest_tables=tables), files)
    expected_objects = pin(
        union(
            files.select(*FILE_KEY, "disk_name", "holder_name", "object_path", "sha1"),
            get_expected_definitions(tables).select(*TABLE_KEY, "object_path", "sha1"),
        )
    )
    return pin(verify_objects(expected_objects, fleet.objects()))


def _copy_archives(
    fleet: Fleet, repository: Repository, snapshots: DataFrame, copy_plan: DataFrame
) -> None:
    """Copy each `object_path` to its `archive_path`, replacing any objects left by an interrupted run."""
    is_restart = not among(
        snapshots, with_snapshot_name(fleet.repo_entries), SNAPSHOT_KEY
    ).isEmpty()
    stale_objects = repository.objects_in(snapshots) if is_restart else None
    copy_plan = copy_plan.withColumnRenamed("archive_path", "new_path")
    if failure := repository.copy_archives(
        copy_plan, snapshots, fleet.now, replacing=stale_objects
    ).first():
        raise OSError(f"{failure.object_path} could not be written: {failure.error}")
