"""Full, differential, incremental and partition backups of a whole fleet in one job.

Table selection, partition filtering and collision handling use names only, and payloads are never
shuffled. Full and partition backups read each file once to hash, compress and store it. Differential
and incremental backups hash their files first, then re-read only those that cannot be reused.
Archives are committed before manifests, so an interrupted job leaves directories without a
manifest, and rerunning it with the same snapshot names completes them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapfleet.functions.compression import (
    compressed_payload_columns,
    payload_digest_columns,
)
from snapfleet.functions.names import (
    BACKUP_TYPES,
    has_type_code,
    is_valid_name,
    extract_type_code,
    build_snapshot_name,
)
from snapfleet.functions.paths import (
    archive_path,
    definition_path,
    extract_data_directory,
    extract_frozen_file_name,
    is_stored_in_own_snapshot,
    table_dir_columns,
)
from snapfleet.functions.status import to_failure_records
from snapfleet.functions.text import first_matching_label
from snapfleet.jobs.publish import RunClock, publish_snapshots
from snapfleet.jobs.scrub import get_reusable_history
from snapfleet.keys import (
    DIRECTORY_KEY,
    OBJECT_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.operators.catalog import (
    get_active_directories,
    is_user_table,
    with_partition_match,
)
from snapfleet.operators.delta import (
    match_unchanged,
    get_reusable_snapshots,
    get_stored_versions,
)
from snapfleet.operators.inventory import get_backup_candidates
from snapfleet.operators.selection import backup_filter_errors, apply_backup_filter
from snapfleet.operators.snapshots import (
    get_readable_snapshots,
    get_snapshot_directories,
)
from snapfleet.plans.joins import (
    among,
    with_match_flags,
    lookup_join,
    never_broadcast,
    not_among,
    union,
)
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import run_concurrently, parallelism
from snapfleet.plans.waves import Waves
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.payloads import PayloadSelection
from snapfleet.sources.repository import Repository


@dataclass(frozen=True)
class BackupRun:
    """Result of a backup job, with one outcome per request.

    An `outcome` is `done` or a rejection reason: `bad_name`, `unknown_server`, `bad_filter`,
    `not_one_table` for a partition backup, or `no_base` for a differential or incremental backup.
    `leftovers` lists objects from an interrupted attempt with an `is_kept` flag, or is None if not resuming.
    """

    repository: Repository
    outcomes: DataFrame
    oldest_name: str | None
    leftovers: DataFrame | None = None

    def files(self) -> DataFrame:
        """Return the snapshots' committed manifest entries; `archive_path` is null for reused files."""
        # The lower bound lets Parquet statistics skip the manifests of earlier runs.
        is_recent = F.col("snapshot_name") >= F.lit(self.oldest_name)
        recent = self.repository.table("manifest_files").where(is_recent)
        committed = among(
            recent, self.outcomes.where(F.col("outcome") == "done"), SNAPSHOT_KEY
        )
        with_dirs = committed.withColumns(table_dir_columns())
        return with_dirs.select(
            *recent.columns,
            F.when(is_stored_in_own_snapshot(), archive_path()).alias("archive_path"),
        )

    def archive_actions(self) -> DataFrame:
        """Return the stored `files` with an `action`: `written`, or `kept` or `rewritten` when resuming."""
        files = self.files().where(is_stored_in_own_snapshot())
        if self.leftovers is None:
            return files.withColumn("action", F.lit("written"))
        existing = self.leftovers.select(
            *SERVER_KEY, F.col("object_path").alias("archive_path"), "is_kept"
        )
        action = first_matching_label(
            "written", kept=F.col("is_kept"), rewritten=~F.col("is_kept")
        )
        return files.join(existing, [*SERVER_KEY, "archive_path"], "left").withColumn(
            "action", action
        )

    def failures(self) -> DataFrame:
        """Return failure records for rejected requests, plus the failures committed with the snapshots."""
        recorded = self.repository.table("failures").where(F.col("fail_kind") != "run")
        return union(
            _rejections_to_failures(self.outcomes),
            among(recorded, self.outcomes, SNAPSHOT_KEY),
        )


def uniform_requests(fleet: Fleet, backup_type: str) -> DataFrame:
    """Build one request per server, all with the same backup type."""
    name = F.lit(build_snapshot_name(fleet.now, backup_type))
    return fleet.server_configs.select(*SERVER_KEY, name.alias("snapshot_name"))


def configured_requests(fleet: Fleet) -> DataFrame:
    """Build one request per server from its configured `backup_type`; unknown types default to full."""
    names = [
        F.when(
            F.col("backup_type") == backup_type,
            build_snapshot_name(fleet.now, backup_type),
        )
        for backup_type in BACKUP_TYPES.values()
    ]
    name = F.coalesce(*names, F.lit(build_snapshot_name(fleet.now, "full")))
    return fleet.server_configs.select(*SERVER_KEY, name.alias("snapshot_name"))


def find_interrupted_full_backups(fleet: Fleet) -> DataFrame:
    """Return a resume request for each server whose latest snapshot is a full backup with no manifest."""
    latest = (
        get_snapshot_directories(fleet)
        .groupBy(*SERVER_KEY)
        .agg(F.max("snapshot_name").alias("snapshot_name"))
    )
    return not_among(
        latest.where(has_type_code("F")), fleet.manifest_heads, SNAPSHOT_KEY
    )


def select_partition_directories(fleet: Fleet) -> DataFrame:
    """Select the directories for a partition backup, each with its smallest matching partition label."""
    matching = with_partition_match(fleet, get_active_directories(fleet)).where(
        "is_match"
    )
    return matching.groupBy(*DIRECTORY_KEY).agg(
        F.min("partition_label").alias("partition_label")
    )


def filter_to_selected_partitions(fleet: Fleet, files: DataFrame) -> DataFrame:
    """Drop partition-backup files outside the selected partitions. Other backup types are unaffected."""
    with_dirs = files.withColumn("dir_name", extract_data_directory())
    flagged = with_match_flags(
        with_dirs, DIRECTORY_KEY, is_picked=select_partition_directories(fleet)
    )
    return flagged.where(F.col("is_picked") | ~has_type_code("P")).select(
        *files.columns
    )


def take_backups(
    fleet: Fleet, repository: Repository, requests: DataFrame
) -> BackupRun:
    """Back up each server in `requests` to the repository under its `snapshot_name`.

    The name's type code sets the backup type: full stores every file, differential reuses files from
    the latest full backup, incremental reuses files from the whole chain, and partition stores the
    matching partitions of one table. Data being purged or found corrupt by a rolling scrub is never
    reused. Committed snapshots are left unchanged. A failure on one server does not block the others.
    """
    clock = RunClock(fleet.now)
    fleet = repository.behind(fleet)
    history = get_reusable_history(repository, fleet)
    tables, outcomes = run_concurrently(
        fleet.spark,
        lambda: pin(describe_tables(fleet, requests)),
        lambda: pin(_evaluate_requests(fleet, history, requests)),
    )
    summary = _summarize_pending_work(outcomes)
    if not summary.letters:
        repository.add_failures(_rejections_to_failures(outcomes))
        return BackupRun(repository, outcomes, summary.oldest_name)

    snapshots = outcomes.where("is_due").select(*SNAPSHOT_KEY)
    tables = among(tables, snapshots, SERVER_KEY)
    files = pin(_plan_files(history, snapshots, tables, summary))
    required = _list_required_archives(tables, files)
    if summary.resumes:
        leftovers = pin(_validate_leftover_objects(fleet, snapshots, required))
        valid_objects = leftovers.where("is_kept")
        invalid_objects = leftovers.where(~F.col("is_kept"))
        missing_archives = _build_archives(
            fleet, not_among(required, valid_objects, OBJECT_KEY)
        )
        upload_results = union(
            repository.add_archives(
                missing_archives, snapshots, fleet.now, replacing=invalid_objects
            ),
            valid_objects,
        )
    else:
        leftovers = None
        upload_results = repository.add_archives(
            _build_archives(fleet, required), snapshots, fleet.now
        )
    files = _with_upload_results(files, upload_results)
    publish_snapshots(
        repository,
        clock,
        snapshots,
        tables,
        files,
        upload_results,
        _rejections_to_failures(outcomes),
    )
    return BackupRun(repository, outcomes, summary.oldest_name, leftovers)


def describe_tables(fleet: Fleet, requests: DataFrame) -> DataFrame:
    """Return the tables selected by each request, with their DDL and partition labels."""
    partitions = fleet.live_dirs.where(F.col("is_active") & is_user_table()).select(
        *TABLE_KEY, "partition_label"
    )
    label = F.when(F.col("is_match") | ~has_type_code("P"), F.col("partition_label"))
    labels = (
        lookup_join(
            with_partition_match(fleet, partitions),
            requests.select(*SNAPSHOT_KEY),
            SERVER_KEY,
        )
        .groupBy(*TABLE_KEY, "snapshot_name")
        .agg(F.sort_array(F.collect_set(label)).alias("partition_labels"))
    )
    definitions = never_broadcast(fleet.live_tables.select(*TABLE_KEY, "ddl"))
    return (
        apply_backup_filter(fleet, labels)
        .join(definitions, TABLE_KEY, "left")
        .withColumns(table_dir_columns())
    )


def _evaluate_requests(fleet: Fleet, history: Fleet, requests: DataFrame) -> DataFrame:
    """Validate each request and return its `outcome` with the `is_due` and `has_directory` flags."""
    partition_configs = among(
        fleet.server_configs, requests.where(has_type_code("P")), SERVER_KEY
    )
    selected_tables = apply_backup_filter(
        fleet.replace(server_configs=partition_configs)
    )
    checks = with_match_flags(
        requests.select(*SNAPSHOT_KEY),
        SERVER_KEY,
        is_configured=fleet.server_configs,
        has_bad_filter=backup_filter_errors(fleet),
        has_one_table=selected_tables.groupBy(*SERVER_KEY)
        .count()
        .where(F.col("count") == 1),
        has_base=get_readable_snapshots(history).where(has_type_code("F")),
    )
    checks = with_match_flags(
        checks,
        SNAPSHOT_KEY,
        has_directory=with_snapshot_name(fleet.repo_entries),
        is_committed=fleet.manifest_heads,
    )
    outcome = first_matching_label(
        "done",
        bad_name=F.col("snapshot_name").isNull() | ~is_valid_name(),
        done=F.col("is_committed"),
        unknown_server=~F.col("is_configured"),
        bad_filter=F.col("has_bad_filter"),
        not_one_table=has_type_code("P") & ~F.col("has_one_table"),
        no_base=has_type_code("DI") & ~F.col("has_base"),
    )
    is_due = (outcome == "done") & ~F.col("is_committed")
    return checks.select(
        *SNAPSHOT_KEY, outcome.alias("outcome"), is_due.alias("is_due"), "has_directory"
    )


def _summarize_pending_work(outcomes: DataFrame) -> Row:
    """Summarize the pending backups so that unneeded branches can be left out of the query plans."""
    is_due = F.col("is_due")
    summary = outcomes.agg(
        F.collect_set(F.when(is_due, extract_type_code())).alias("letters"),
        F.bool_or(is_due & F.col("has_directory")).alias("resumes"),
        F.min("snapshot_name").alias("oldest_name"),
        (F.count("*") > F.count_distinct(*SERVER_KEY)).alias("repeats_servers"),
    ).first()
    if summary.repeats_servers:
        raise ValueError("a server can take only one backup at a time")
    return summary


def _rejections_to_failures(outcomes: DataFrame) -> DataFrame:
    return to_failure_records(
        outcomes.where(F.col("outcome") != "done"), "backup", "run", F.col("outcome")
    )


def _plan_files(
    fleet: Fleet, snapshots: DataFrame, tables: DataFrame, summary: Row
) -> DataFrame:
    """List the snapshots' files, each with its `object_path` and any reusable stored version.

    `sha1` is computed at this stage only where it could avoid storing the file again.
    """
    table_dirs = tables.select(*TABLE_KEY, "snapshot_name", "db_dir", "table_dir")
    files = lookup_join(
        get_backup_candidates(fleet.frozen_files), table_dirs, TABLE_KEY
    )
    placeholder_types = {
        "ref_name": "string",
        "sha1": "string",
        "raw_size": "bigint",
        "gz_size": "bigint",
    }
    files = files.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in placeholder_types.items()}
    )
    files = files.withColumn("object_path", archive_path()).drop("db_dir", "table_dir")
    if "P" in summary.letters:
        files = filter_to_selected_partitions(fleet, files)

    def hash_files() -> DataFrame:
        address_to_hash = F.when(
            has_type_code("DI") | F.lit(summary.resumes), F.col("address")
        )
        selection = PayloadSelection(
            files.withColumns({"own": F.col("address"), "address": address_to_hash}),
            fleet.frozen_files.schema,
        )
        hashed_files = selection.reduced(
            lambda payloads: payloads.select("*", *payload_digest_columns())
        )
        return hashed_files.withColumn("address", F.col("own")).drop("own", "loss")

    if not (delta_codes := {"D", "I"}.intersection(summary.letters)):
        return hash_files() if summary.resumes else files
    current, reusable = run_concurrently(
        fleet.spark,
        hash_files,
        lambda: pin(get_reusable_snapshots(fleet, snapshots, delta_codes)),
    )
    return match_unchanged(current, get_stored_versions(fleet, reusable))


def _list_required_archives(tables: DataFrame, files: DataFrame) -> DataFrame:
    """List the objects to store: table definitions with their `ddl`, and files with their `address`."""
    valid_files = not_among(files, files.dropna(subset="fault"), TABLE_KEY)
    definitions = tables.dropna(subset="ddl").select(
        *SNAPSHOT_KEY,
        definition_path().alias("object_path"),
        F.sha1("ddl").alias("sha1"),
        "ddl",
    )
    return union(
        valid_files.where(is_stored_in_own_snapshot()).select(
            *SNAPSHOT_KEY, "object_path", "sha1", "address"
        ),
        definitions,
    )


def _build_archives(fleet: Fleet, required: DataFrame) -> Waves:
    """Build each required object's gzipped `payload`, computing its raw size and hash in the same pass."""

    def with_object_path(files: DataFrame) -> DataFrame:
        files = files.withColumns(
            {"file_name": extract_frozen_file_name(), **table_dir_columns()}
        )
        return files.withColumn("object_path", archive_path())

    files = (
        PayloadSelection(required, fleet.frozen_files.schema)
        .waves("snapshot_name")
        .map(with_object_path)
    )
    # Range-partition so that most snapshots write their definitions to one pack rather than one per task.
    ddl_rows = required.dropna(subset="ddl").repartitionByRange(
        parallelism(fleet.spark), *OBJECT_KEY
    )
    definitions = Waves.of(ddl_rows.withColumn("payload", F.col("ddl").cast("binary")))
    return (files + definitions).map(
        lambda payloads: payloads.select(*OBJECT_KEY, *compressed_payload_columns())
    )


def _validate_leftover_objects(
    fleet: Fleet, snapshots: DataFrame, required: DataFrame
) -> DataFrame:
    """Flag objects from interrupted attempts as `is_kept` only if their decompressed content has the expected SHA-1."""
    objects = fleet.objects().among(snapshots, SNAPSHOT_KEY)
    checksum_matches = F.coalesce(F.col("actual_sha1") == F.col("sha1"), F.lit(False))
    return (
        objects.inspected()
        .join(never_broadcast(required.select(*OBJECT_KEY, "sha1")), OBJECT_KEY, "left")
        .select(
            *OBJECT_KEY,
            F.col("actual_gz_size").alias("gz_size"),
            checksum_matches.alias("is_kept"),
        )
    )


def _with_upload_results(files: DataFrame, upload_results: DataFrame) -> DataFrame:
    """Add the stored sizes and hash to each planned file, or the error that prevented its upload."""
    metadata_columns = "raw_size", "gz_size", "sha1"
    upload_results = never_broadcast(
        upload_results.select(
            *OBJECT_KEY, F.struct(*metadata_columns).alias("stored"), "error"
        )
    )
    merged_columns = {
        name: F.coalesce(name, f"stored.{name}") for name in metadata_columns
    } | {"fault": F.coalesce("fault", "error")}
    return files.join(upload_results, OBJECT_KEY, "left").withColumns(merged_columns)
