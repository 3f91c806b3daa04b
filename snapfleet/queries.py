"""Entry points for all queries and jobs. Each takes a session and the folder containing a fleet's tables.

The input folder is never modified. Jobs write to `output`, which defaults to a new folder in the
shared checkpoint directory; a job that modifies repositories works on a copy there.
Rerunning a job or stream with the same `output` restarts it. Saved inventories, samples and models
are never overwritten and need a new `output`. Time-dependent functions accept `now`, which defaults
to the current time; a restart must use the same `now` as the original run.

A backup with `layout` "folders" writes self-describing snapshot folders instead of packs, while
"described" writes the same manifests alongside its packs. The repository in `output` persists its
layout for all later jobs.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.paths import extract_data_directory
from snapfleet.functions.times import truncate_to_utc_second
from snapfleet.jobs import (
    archive,
    backup,
    dispatch,
    extract,
    nightly,
    purge,
    reclaim,
    report,
    salvage,
    scrub,
    synthetic,
)
from snapfleet.jobs.manifest_export import export_manifests
from snapfleet.jobs.manifest_write import write_manifests
from snapfleet.keys import (
    DIRECTORY_KEY,
    MANIFEST_ENTRY_KEY,
    FILE_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.models import archive_size, churn, duration, failure_risk, growth
from snapfleet.operators import (
    accounting,
    catalog,
    contents,
    coverage,
    delta,
    history,
    inventory,
    legacy,
    lineage,
    restore_plan,
    retention,
    runs,
    selection,
    snapshots,
    verification,
)
from snapfleet.plans.joins import lookup_join
from snapfleet.plans.scratch import pin, save, new_scratch_folder
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.folder_repository import FolderRepository, open_repository
from snapfleet.sources.repository import DESCRIBED, Repository
from snapfleet.streaming.job import StreamJob
from snapfleet.streaming.repository import (
    ArchiveScrub,
    ContinuousBackup,
    ManifestIngest,
)
from snapfleet.streaming.run_log import (
    CopyThroughput,
    RetryBursts,
    RunProgress,
    StalledRuns,
)
from snapfleet.streaming.source import read_backfill_stream

# Default trailing window that the models predict on and that a mirror transfers last.
_RECENT_WINDOW = timedelta(days=10)

_ARCHIVE_COLUMNS = ["disk_name", "raw_size", "gz_size", "sha1"]


# Backups


def backup_full(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    now: datetime | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Take a full, compressed, checksummed snapshot of every selected table on every server."""
    fleet = Fleet.read(spark, folder, now)
    run = _back_up_all(fleet, _create_repository(spark, output, layout), "full")
    return run.files().select(*FILE_KEY, *_ARCHIVE_COLUMNS, "archive_path")


def backup_partition(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    now: datetime | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Snapshot the matching partitions of one table on each server configured for partition backups."""
    fleet = Fleet.read(spark, folder, now)
    fleet = fleet.replace(
        server_configs=fleet.server_configs.where(F.col("backup_type") == "part")
    )
    files = _back_up_all(
        fleet, _create_repository(spark, output, layout), "part"
    ).files()
    files = files.withColumn("dir_name", extract_data_directory())
    partition_files = lookup_join(
        files, backup.select_partition_directories(fleet), DIRECTORY_KEY
    )
    return partition_files.select(
        *TABLE_KEY, "partition_label", "file_name", *_ARCHIVE_COLUMNS, "archive_path"
    )


def backup_resume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Resume interrupted full backups, reusing their valid archives."""
    fleet = Fleet.read(spark, folder, now)
    repository = _create_repository(spark, output)
    interrupted = pin(backup.find_interrupted_full_backups(fleet))
    if not repository.store.version:
        repository.add_archives(
            fleet.objects().among(interrupted, SNAPSHOT_KEY).payloads(),
            interrupted,
            fleet.now,
        )
    actions = backup.take_backups(fleet, repository, interrupted).archive_actions()
    return actions.select(
        *MANIFEST_ENTRY_KEY, "raw_size", "sha1", "archive_path", "action"
    )


# Restores and other repository jobs


def snapshot_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the info job: report each readable snapshot's type, timestamps, formatted sizes and references."""
    return report.write_report(
        Fleet.read(spark, folder), _resolve_output_dir(spark, output)
    )


def archive_write(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Gzip every readable frozen file, computing its sizes and checksum in the same pass."""
    return archive.archive_to_table(
        Fleet.read(spark, folder).frozen_files, _resolve_output_dir(spark, output)
    )


def archive_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decompress every archive into a staging area and checksum the staged data."""
    return extract.extract_to_table(
        Fleet.read(spark, folder).repo_objects, _resolve_output_dir(spark, output)
    )


def manifest_write(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the flat manifests to a new repository, sorted, deduplicated and without orphaned rows."""
    return write_manifests(Fleet.read(spark, folder), _create_repository(spark, output))


def manifest_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each readable snapshot's manifest as nested JSON, with counters at every level."""
    return export_manifests(
        Fleet.read(spark, folder), _resolve_output_dir(spark, output)
    )


# Servers


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables that have data to back up."""
    return catalog.catalog_tables(Fleet.read(spark, folder))


def catalog_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List active partitions and flag those that match each server's partition argument."""
    return catalog.catalog_partitions(Fleet.read(spark, folder))


def table_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's folder names, data path and DDL checksum."""
    return catalog.table_definitions(Fleet.read(spark, folder))


def ddl_make_restorable(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each table's DDL so that it is safe to run on a restore target."""
    return catalog.restorable_definitions(Fleet.read(spark, folder))


def ddl_drop_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Strip replication from each table's DDL and report the engine variants lost as a result."""
    return catalog.standalone_definitions(Fleet.read(spark, folder))


def backup_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the tables to back up by applying each server's backup filter to its catalog."""
    return selection.backup_selection(Fleet.read(spark, folder))


def backup_filter_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find databases and tables that appear in a backup filter but do not exist on the server."""
    return selection.backup_filter_errors(Fleet.read(spark, folder))


def file_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List every frozen file by its table-relative name and save the inventory for downstream steps."""
    return save(
        inventory.file_inventory(Fleet.read(spark, folder)),
        f"{_resolve_output_dir(spark, output)}/inventory",
    )


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and SHA-1 of every frozen file."""
    return inventory.file_checksums(Fleet.read(spark, folder))


def freeze_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find data directories that are inconsistent between the catalog and the frozen files."""
    return inventory.freeze_consistency(Fleet.read(spark, folder))


def replica_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a table's replicas have identical files, in which case one backup is enough."""
    return inventory.replica_divergence(Fleet.read(spark, folder))


def base_chain(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshots that the next incremental backup can reuse files from."""
    return delta.base_chain(Fleet.read(spark, folder))


def delta_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each frozen file to the snapshot that an incremental backup would reuse it from, if any."""
    return delta.delta_match(Fleet.read(spark, folder))


def delta_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the bytes per table that a full, differential or incremental backup would store now."""
    return delta.delta_estimate(Fleet.read(spark, folder))


# Restore planning


def restore_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot that each server restores from, or the reason none is available."""
    return restore_plan.restore_point(Fleet.read(spark, folder))


def restore_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the tables to restore from each server's restore point."""
    return restore_plan.restore_selection(Fleet.read(spark, folder))


def storage_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the target disk and path of every file to restore."""
    return restore_plan.storage_routing(Fleet.read(spark, folder))


def restore_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each target disk has space for the restore and how much data must be fetched."""
    return restore_plan.restore_capacity(Fleet.read(spark, folder))


def partition_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the statements that attach each restored partition."""
    return restore_plan.partition_attach(Fleet.read(spark, folder))


# Snapshots and their sizes


def snapshot_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshot directories in each repository, oldest first."""
    return snapshots.snapshot_list(Fleet.read(spark, folder))


def size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate logical and stored bytes, raw and compressed, by table, database and snapshot."""
    return accounting.size_rollup(Fleet.read(spark, folder))


def reference_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshots and disks actually referenced by each table, database and snapshot."""
    return accounting.reference_rollup(Fleet.read(spark, folder))


def bytes_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each snapshot's file and byte counts by the snapshot that stores the data."""
    return accounting.bytes_by_holder(Fleet.read(spark, folder))


def largest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each server's top three tables by repository space used."""
    return accounting.largest_tables(Fleet.read(spark, folder))


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the JSON manifests of retired servers as usable, corrupt or missing."""
    return legacy.manifest_scan(Fleet.read(spark, folder))


def manifest_counter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find size counters in JSON manifests that do not match the files listed under them."""
    return legacy.manifest_counter_audit(Fleet.read(spark, folder))


# Lineage and retention


def dependency_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot with its dependencies and dependents."""
    return lineage.dependency_graph(Fleet.read(spark, folder))


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive dependencies of each snapshot."""
    return lineage.dependency_closure(Fleet.read(spark, folder))


def broken_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshots with a missing direct or transitive dependency."""
    return lineage.broken_snapshots(Fleet.read(spark, folder))


def snapshot_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group snapshots that must be moved or deleted together and report each group's size."""
    return lineage.snapshot_families(Fleet.read(spark, folder))


def missing_manifests(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Find snapshot directories without a manifest and flag those where it is overdue."""
    return snapshots.missing_manifests(Fleet.read(spark, folder, now))


def retention_fulls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each server's full backups as retained (the most recent) or expired."""
    return retention.retention_fulls(Fleet.read(spark, folder))


def retention_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the retained or expired status of full backups to their direct dependents."""
    return retention.retention_cascade(Fleet.read(spark, folder))


def retention_plan(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the retention action (keep or delete) and its reason for every snapshot."""
    return retention.retention_plan(Fleet.read(spark, folder, now))


def safe_retention(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the retention plan, adjusted to preserve all dependencies of retained snapshots."""
    return retention.safe_retention(Fleet.read(spark, folder, now))


def purge_impact(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Find tables in retained snapshots that would lose files in a purge."""
    return retention.purge_impact(Fleet.read(spark, folder, now))


def retention_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the space that each server would free by retaining one to ten full backups."""
    return retention.retention_savings(Fleet.read(spark, folder))


# Verification


def archive_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every manifest entry to its archive location in the repository."""
    return verification.archive_locations(Fleet.read(spark, folder))


def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every manifest entry against the archived data."""
    return verification.verify_checksums(Fleet.read(spark, folder))


def verify_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each table's archived DDL against its recorded checksum."""
    return verification.verify_definitions(Fleet.read(spark, folder))


def sampled_scrub(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the archive corruption rate per storage backend from a saved 10% sample."""
    fleet = Fleet.read(spark, folder)
    sample_results = save(
        verification.sample_verdicts(fleet),
        f"{_resolve_output_dir(spark, output)}/verdicts",
    )
    return verification.damage_by_backend(fleet, sample_results)


def last_restorable_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest restorable backup of each table."""
    return verification.last_restorable_copy(Fleet.read(spark, folder))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find reused files that are not stored in the snapshot they reference."""
    return verification.reference_audit(Fleet.read(spark, folder))


def orphan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find repository objects that are not referenced by any readable manifest."""
    return verification.orphan_archives(Fleet.read(spark, folder))


# History and coverage


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes to each table between consecutive backups."""
    return history.snapshot_changes(Fleet.read(spark, folder))


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each file version."""
    return history.file_version_history(Fleet.read(spark, folder))


def definition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each table's DDL changed and which columns were added or dropped."""
    return history.definition_changes(Fleet.read(spark, folder))


def churn_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find differential and incremental backups that stored far more than usual for their server."""
    return history.churn_anomalies(Fleet.read(spark, folder))


def backup_coverage(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Find live tables whose backups are missing, stale or incomplete."""
    return coverage.backup_coverage(Fleet.read(spark, folder, now))


def recovery_points(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the backup that each table would have been restored from at each midnight of the last month."""
    return coverage.recovery_points(Fleet.read(spark, folder, now))


# Contents


def duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Report the repository space used by duplicate content, grouped by the reason it was not reused."""
    return contents.duplicate_content(Fleet.read(spark, folder))


def approx_distinct_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct file contents backed up per day and overall."""
    return contents.approx_distinct_contents(Fleet.read(spark, folder))


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate file size quantiles per file type."""
    return contents.approx_file_size_quantiles(Fleet.read(spark, folder))


def frequent_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Find file contents that are frequently duplicated across the fleet."""
    return contents.frequent_contents(Fleet.read(spark, folder))


def similar_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of tables that have mostly identical data files and are backed up redundantly."""
    return contents.similar_tables(Fleet.read(spark, folder))


# Runs


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run's failures into an exit status."""
    return runs.run_status(Fleet.read(spark, folder))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive backup failures for each server."""
    return runs.failure_streaks(Fleet.read(spark, folder))


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the run log with the repository and return the backups that do not match."""
    return runs.run_reconciliation(Fleet.read(spark, folder))


def overlapping_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of backups that wrote to the same repository concurrently."""
    return runs.overlapping_backups(Fleet.read(spark, folder))


def backend_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of concurrent backups per storage backend."""
    return runs.backend_peak_load(Fleet.read(spark, folder))


# Models


def archive_size_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: date | None = None,
) -> DataFrame:
    """Train a model to predict compressed file sizes for repository capacity planning."""
    fleet = Fleet.read(spark, folder)
    return archive_size.predict_archive_sizes(
        fleet, learn_before or _recent_cutoff_date(), _resolve_output_dir(spark, output)
    )


def backup_duration_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: date | None = None,
) -> DataFrame:
    """Train a model to predict backup durations for planning backup windows."""
    fleet = Fleet.read(spark, folder)
    return duration.predict_durations(
        fleet, learn_before or _recent_cutoff_date(), _resolve_output_dir(spark, output)
    )


def failure_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: date | None = None,
) -> DataFrame:
    """Train a model to predict backup failures from features available at the start of a run."""
    fleet = Fleet.read(spark, folder)
    return failure_risk.predict_failure_risks(
        fleet, learn_before or _recent_cutoff_date(), _resolve_output_dir(spark, output)
    )


def table_growth_forecast(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Estimate each table's growth from its backup history and forecast its size 30 days ahead."""
    return growth.table_growth_forecast(Fleet.read(spark, folder, now))


def table_churn_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tables into four groups by change frequency and volume."""
    return churn.cluster_by_churn(churn.table_churn(Fleet.read(spark, folder)))


# Streaming jobs, each run as a backfill over its entire source table


def stream_continuous_backup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive frozen files as they arrive, skipping those already stored in the current backup chain."""
    return _run_stream_job(ContinuousBackup, "frozen_files", spark, folder, output)


def stream_manifest_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain an index of the latest backed-up version of every file as manifest rows arrive."""
    return _run_stream_job(ManifestIngest, "manifest_files", spark, folder, output)


def stream_archive_scrub(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Verify archives as they arrive and maintain health counts per snapshot."""
    return _run_stream_job(ArchiveScrub, "repo_objects", spark, folder, output)


def stream_run_progress(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a live status row for every run from its log events."""
    return _run_stream_job(RunProgress, "run_log", spark, folder, output)


def stream_copy_throughput(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track bytes transferred per hour and storage backend, separating out late events."""
    return _run_stream_job(CopyThroughput, "run_log", spark, folder, output)


def stream_retry_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group retries into bursts that indicate when a server's storage was unreachable."""
    return _run_stream_job(RetryBursts, "run_log", spark, folder, output)


def stream_stalled_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for every run that does not finish within 30 minutes."""
    return _run_stream_job(StalledRuns, "run_log", spark, folder, output)


def _recent_cutoff_date(now: datetime | None = None) -> date:
    return (truncate_to_utc_second(now) - _RECENT_WINDOW).date()


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_folder(spark, "output")


def _create_repository(
    spark: SparkSession, output: str | None, layout: str | None = None
) -> Repository:
    return open_repository(
        spark, f"{_resolve_output_dir(spark, output)}/repository", layout
    )


def _back_up_all(
    fleet: Fleet, repository: Repository, backup_type: str
) -> backup.BackupRun:
    return backup.take_backups(
        fleet, repository, backup.uniform_requests(fleet, backup_type)
    )


def _run_stream_job(
    job: type[StreamJob],
    table: str,
    spark: SparkSession,
    folder: str,
    output: str | None,
) -> DataFrame:
    output = _resolve_output_dir(spark, output)
    stream = read_backfill_stream(spark, table, folder, f"{output}/batches")
    return job(Fleet.read(spark, folder), output).drain(stream)
