"""Build and commit manifests for the archived data, the final step of every backup."""

import time
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import parse_backup_type
from snapfleet.functions.paths import definition_path, extract_data_directory
from snapfleet.functions.status import to_failure_records
from snapfleet.functions.times import format_timestamp
from snapfleet.jobs.manifest_export import write_json_manifests
from snapfleet.keys import SNAPSHOT_TABLE_KEY, OBJECT_KEY, SNAPSHOT_KEY
from snapfleet.operators.catalog import definition_metadata
from snapfleet.operators.snapshots import FORMAT_VERSION, is_backed_up
from snapfleet.plans.joins import lookup_join, never_broadcast, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import force_evaluation
from snapfleet.sources.repository import ManifestTables, Repository


class RunClock:
    """Track a run's start time and derive its end time from the elapsed monotonic time."""

    def __init__(self, started_at: datetime) -> None:
        self.started_at = started_at
        self._origin = time.monotonic()

    def heads(self, snapshots: DataFrame) -> DataFrame:
        """Build manifest heads that end at the clock's current time. `snapshots` must include `ref_names`."""
        stopped_at = self.started_at + timedelta(
            seconds=time.monotonic() - self._origin
        )
        return snapshots.select(
            *SNAPSHOT_KEY,
            parse_backup_type().alias("backup_type"),
            F.lit(FORMAT_VERSION).alias("format_version"),
            F.lit(format_timestamp(self.started_at)).alias("start_date"),
            F.lit(format_timestamp(stopped_at)).alias("stop_date"),
            "ref_names",
            F.lit(None).cast("string").alias("read_error"),
        )


def publish_snapshots(
    repository: Repository,
    clock: RunClock,
    snapshots: DataFrame,
    tables: DataFrame,
    files: DataFrame,
    upload_results: DataFrame,
    *other_failures: DataFrame,
) -> None:
    """Commit the manifests and failure records for `snapshots`.

    `tables` must have folder names, `ddl` and `partition_labels`; `files` must have the manifest
    columns and `fault`. A table with any failed or unarchived file is marked `bad` and lists no
    files, so a partial backup is never mistaken for a complete one. A definition that is missing,
    or was not stored according to `upload_results`, is recorded as a failure but does not fail its table.
    """
    tables = pin(_build_manifest_tables(tables, files, upload_results))
    failed_tables = tables.where(~is_backed_up())
    references = union(
        snapshots,
        tables.select(*SNAPSHOT_KEY, F.explode("ref_names").alias("ref_name")),
    )
    heads = references.groupBy(*SNAPSHOT_KEY).agg(
        F.sort_array(F.collect_set("ref_name")).alias("ref_names")
    )
    failures = union(
        to_failure_records(failed_tables, "backup", "table", F.col("first_fault")),
        to_failure_records(
            tables.where(F.col("ddl_sha1").isNull()),
            "backup",
            "metadata",
            "no definition",
        ),
        *other_failures,
    )
    manifests = ManifestTables(
        clock.heads(heads), tables, not_among(files, failed_tables, SNAPSHOT_TABLE_KEY)
    )
    commit_manifests(repository, manifests, failures)


def commit_manifests(
    repository: Repository, manifests: ManifestTables, failures: DataFrame
) -> None:
    """Commit the manifests of snapshots whose archives are stored. Tables must include `ddl_gz_size`.

    If the repository uses self-describing snapshots, their JSON manifests are written first, so
    that each can be restored without the index.
    """
    if repository.manifest_root:
        manifests = replace(manifests, files=pin(manifests.files))
        force_evaluation(
            write_json_manifests(
                manifests, repository.manifest_root, repository.storage
            )
        )
    repository.add_manifests(manifests, failures)


def with_definition_sizes(tables: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `ddl_gz_size` to the manifest tables by looking up each definition's `gz_size` in `objects`."""
    definitions = objects.where(F.col("object_path").endswith(".sql.gz"))
    sizes = definitions.select(*OBJECT_KEY, F.col("gz_size").alias("ddl_gz_size"))
    return lookup_join(
        tables.withColumn("object_path", definition_path()),
        never_broadcast(sizes),
        OBJECT_KEY,
        "left",
    )


def _build_manifest_tables(
    tables: DataFrame, files: DataFrame, upload_results: DataFrame
) -> DataFrame:
    """Build each table's manifest row, including its `ref_names` and any `first_fault`."""
    file_error = F.concat("file_name", F.lit(": "), "fault")
    not_archived_error = F.when(
        F.col("gz_size").isNull(), F.concat("file_name", F.lit(": not archived"))
    )
    summaries = files.groupBy(*SNAPSHOT_TABLE_KEY).agg(
        F.sort_array(F.collect_set(extract_data_directory())).alias("dir_names"),
        F.collect_set("ref_name").alias("ref_names"),
        F.coalesce(F.min(file_error), F.min(not_archived_error)).alias("first_fault"),
    )
    is_successful = F.col("first_fault").isNull()
    array_columns = {
        name: F.when(is_successful, F.coalesce(name, F.array().cast("array<string>")))
        for name in ("partition_labels", "dir_names", "ref_names")
    }
    return (
        with_definition_sizes(tables, upload_results)
        .withColumn("ddl", F.when(F.col("ddl_gz_size").isNotNull(), F.col("ddl")))
        .join(never_broadcast(summaries), SNAPSHOT_TABLE_KEY, "left")
        .withColumns(
            {
                **definition_metadata(),
                **array_columns,
                "backup_status": F.when(is_successful, "OK").otherwise("bad"),
            }
        )
        .drop("ddl")
    )
