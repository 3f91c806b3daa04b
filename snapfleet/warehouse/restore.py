"""Restore snapshots into the Spark catalog using only the backup repository.

Stored partitions are matched to target partitions with joins. Catalog statements cannot run on executors, so
tables and new partitions are processed on the driver, one batch at a time.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.text import first_matching_label
from snapfleet.keys import SNAPSHOT_TABLE_KEY, TABLE_KEY
from snapfleet.operators.snapshots import (
    FORMAT_VERSION,
    is_backed_up,
    get_readable_snapshots,
)
from snapfleet.operators.verification import (
    read_archived_definitions,
    with_archive_paths,
)
from snapfleet.plans.joins import among, with_match_flags, lookup_join, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import (
    force_evaluation,
    run_concurrently,
    create_local_df,
    map_rows,
    parallelism,
)
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.folder_repository import FolderRepository
from snapfleet.sources.repository import JOB_ERRORS
from snapfleet.sources.storage import Storage
from snapfleet.sources.transfers import hash_file
from snapfleet.uris import safe_join
from snapfleet.warehouse.catalog import (
    PARTITION_KEY,
    TABLES_PER_BATCH,
    CatalogTable,
    matches_partition_columns,
    list_partitions,
    locate_partitions,
)

_log = logging.getLogger(__name__)

Rename = Callable[[str, str], tuple[str, str] | None]

_TARGET_KEY = ["into_db", "into_table"]
# A stored table plus its target table and staging `root`. The target columns are null if `obstacle` is set.
_TARGETS_SCHEMA = """
    server_id bigint, snapshot_name string, db_name string, table_name string, obstacle string,
    into_db string, into_table string, table string, location string, depth int, root string"""


class TargetNotEmptyError(RuntimeError):
    """Raised when a target table already has rows and `append` is not enabled."""


def restore_into_catalog(
    repository: FolderRepository,
    snapshot_name: str | None = None,
    rename: Rename = lambda db, table: (db, table),
    append: bool = False,
    database_location: str | None = None,
    server_id: int = 0,
) -> DataFrame:
    """Restore a snapshot (the latest by default) and return an `outcome` per table.

    `rename` maps a source database and table to the target ones, or to None to exclude the table.
    Missing databases and tables are created from the stored DDL. Files are extracted to a hidden
    staging folder and verified. A table's files are moved into place and its new partitions attached
    only if all of its files are valid. Existing rows are never overwritten, and a file that already
    exists with the same name and content is skipped, so an interrupted restore can be rerun with `append`.

    The outcome is `restored`, `skipped` (the table's backup had failed), `bad_definition`, `bad_files`
    or `other_partitioning` (the target exists with different partitioning and is left unchanged). If a
    catalog statement fails, the error is logged and the outcome is `not_created` or `not_attached`; in
    the latter case some partitions may have been attached. None of these outcomes blocks other tables.
    """
    spark = repository.spark
    snapshot = _select_snapshot(repository.as_fleet(), server_id, snapshot_name)
    selected_tables = (
        row
        for row in _get_stored_tables(snapshot).toLocalIterator()
        if rename(row.db_name, row.table_name)
    )
    stored_partitions = snapshot.manifest_tables.select(
        *TABLE_KEY, F.explode(F.array_distinct("partition_labels")).alias("partition")
    )
    with ExitStack() as cleanup:

        def prepare_batch(batch: Sequence[Row]) -> tuple[DataFrame, DataFrame]:
            create_target = partial(
                _create_target, spark, rename, append, database_location, cleanup
            )
            rows = run_concurrently(
                spark, *(partial(create_target, row) for row in batch)
            )
            partitioned_tables = [
                CatalogTable(spark, row["into_db"], row["into_table"])
                for row in rows
                if row.get("depth")
            ]
            batch_targets = create_local_df(spark, rows, _TARGETS_SCHEMA)
            return batch_targets, _resolve_partition_folders(
                batch_targets, partitioned_tables, stored_partitions
            )

        batches = [
            prepare_batch(batch) for batch in batched(selected_tables, TABLES_PER_BATCH)
        ] or [prepare_batch([])]
        targets, folders = (union(*dfs) for dfs in zip(*batches))
        staged_files = _stage_files(repository, snapshot, targets, folders)
        damaged_tables = (
            staged_files.where(F.col("verdict") != "ok").select(*TABLE_KEY).distinct()
        )
        _move_staged_files(
            not_among(staged_files, damaged_tables, TABLE_KEY), Storage()
        )
    failed_targets = _attach_partitions(
        not_among(targets.dropna(subset="root"), damaged_tables, TABLE_KEY), folders
    )
    return _summarise_outcomes(
        with_match_flags(targets, _TARGET_KEY, is_refused=failed_targets), staged_files
    )


def _select_snapshot(fleet: Fleet, server_id: int, snapshot_name: str | None) -> Fleet:
    """Filter the manifest tables and files to the requested snapshot, or to the latest readable one."""
    matches_server = F.col("server_id") == server_id
    headers = get_readable_snapshots(fleet).where(matches_server)
    headers = (
        headers.where(F.col("snapshot_name") == snapshot_name)
        if snapshot_name
        else headers
    )
    header = headers.orderBy(F.desc("snapshot_name")).first()
    if header is None:
        raise LookupError(f"no readable snapshot {snapshot_name or 'at all'}")
    if header.format_version != FORMAT_VERSION:
        raise ValueError(
            f"{header.snapshot_name} has the unsupported version {header.format_version}"
        )
    matches_snapshot = matches_server & (F.col("snapshot_name") == header.snapshot_name)
    return fleet.replace(
        manifest_tables=fleet.manifest_tables.where(matches_snapshot),
        manifest_files=fleet.manifest_files.where(matches_snapshot),
    )


def _get_stored_tables(snapshot: Fleet) -> DataFrame:
    """Return each table with its `ddl`, a sample `partition` and any reason it cannot be restored (`obstacle`)."""
    definitions = read_archived_definitions(snapshot, snapshot.manifest_tables).select(
        *SNAPSHOT_TABLE_KEY, "ddl", "verdict"
    )
    skip_reason = first_matching_label(
        skipped=~is_backed_up(), bad_definition=F.col("verdict") != "ok"
    )
    metadata_columns = (
        skip_reason.alias("obstacle"),
        "ddl",
        F.get("partition_labels", 0).alias("partition"),
    )
    return snapshot.manifest_tables.join(
        definitions, SNAPSHOT_TABLE_KEY, "left"
    ).select(*SNAPSHOT_TABLE_KEY, *metadata_columns)


def _create_target(
    spark: SparkSession,
    rename: Rename,
    append: bool,
    database_location: str | None,
    cleanup: ExitStack,
    stored: Row,
) -> dict:
    """Create the target table and its staging folder, and return a row for `_TARGETS_SCHEMA`."""
    base_row = {name: stored[name] for name in [*SNAPSHOT_TABLE_KEY, "obstacle"]}
    if stored.obstacle:
        return base_row
    table = CatalogTable(spark, *rename(stored.db_name, stored.table_name))
    try:
        table.create_if_absent(stored.ddl, database_location)
    except (*JOB_ERRORS, ValueError) as error:
        _log.warning("%s cannot be created: %s", table.name, error)
        return base_row | {"obstacle": "not_created"}
    partition_columns = table.partition_columns()
    if stored.partition and not matches_partition_columns(
        stored.partition, partition_columns
    ):
        return base_row | {"obstacle": "other_partitioning"}
    if not append and not spark.table(table.name).isEmpty():
        raise TargetNotEmptyError(
            f"{table.name} has rows; pass append=True to add to them"
        )
    location = table.location()
    return base_row | {
        "into_db": table.db_name,
        "into_table": table.table_name,
        "table": table.name,
        "location": location,
        "depth": len(partition_columns),
        "root": cleanup.enter_context(Storage().staging_folder(location)),
    }


def _resolve_partition_folders(
    targets: DataFrame,
    partitioned_tables: list[CatalogTable],
    stored_partitions: DataFrame,
) -> DataFrame:
    """Return the target `folder` and an `is_new` flag for each stored `partition` in a batch of targets.

    An unpartitioned table is represented by the single partition `""`.
    """
    unpartitioned = targets.where(F.col("depth") == 0).withColumns(
        {"partition": F.lit(""), "folder": F.col("location")}
    )
    folder_dfs = [unpartitioned.withColumn("is_new", F.lit(False))]
    if partitioned_tables:
        requested = pin(
            lookup_join(
                stored_partitions,
                targets.where(F.col("depth") > 0).select(
                    *TABLE_KEY, "table", "location"
                ),
                TABLE_KEY,
            )
        )
        registered = list_partitions(targets.sparkSession, partitioned_tables)
        existing = lookup_join(
            requested,
            locate_partitions(
                partitioned_tables, among(registered, requested, PARTITION_KEY)
            ),
            PARTITION_KEY,
        )
        new = _with_fresh_folders(not_among(requested, registered, PARTITION_KEY))
        folder_dfs += [
            existing.withColumn("is_new", F.lit(False)),
            new.withColumn("is_new", F.lit(True)),
        ]
    return union(*folder_dfs).select(*TABLE_KEY, "partition", "folder", "is_new")


def _with_fresh_folders(partitions: DataFrame) -> DataFrame:
    """Assign each partition an empty `folder`, so that files left by a dropped partition do not reappear."""
    storage = Storage()

    def choose_folder(location: str, partition: str) -> tuple[str]:
        default_folder = safe_join(location, partition)
        return (
            (
                f"{default_folder}-{uuid.uuid4().hex}"
                if storage.children(default_folder)
                else default_folder
            ),
        )

    repartitioned = partitions.repartition(
        parallelism(partitions.sparkSession), *PARTITION_KEY
    )
    return pin(
        map_rows(
            repartitioned,
            choose_folder,
            ["location", "partition"],
            "folder string",
            storage.transfers,
        )
    )


def _stage_files(
    repository: FolderRepository,
    snapshot: Fleet,
    targets: DataFrame,
    folders: DataFrame,
) -> DataFrame:
    """Decompress and verify the targets' files, reading each from the snapshot that stores it."""
    staging_roots = targets.select(*TABLE_KEY, "depth", "root").dropna(subset="root")
    files = lookup_join(
        with_archive_paths(snapshot, snapshot.manifest_files.distinct()),
        staging_roots,
        TABLE_KEY,
    )
    partition = F.array_join(F.slice(F.split("file_name", "/"), 1, F.col("depth")), "/")
    files = files.withColumns({"partition": partition, "path": F.col("file_name")})
    files = pin(lookup_join(files, folders, [*TABLE_KEY, "partition"], "left"))
    verdict = F.when(F.col("folder").isNull(), "failed: no such partition").otherwise(
        F.col("verdict")
    )
    return pin(
        repository.objects().extract(files, Storage()).withColumn("verdict", verdict)
    )


def _move_staged_files(staged_files: DataFrame, storage: Storage) -> None:
    def move_file(
        staging_root: str, file_name: str, partition: str, folder: str, sha1: str
    ) -> tuple[str]:
        relative_path = file_name[len(partition) :].lstrip("/")
        # Keep an existing file with the same name but different content; add a hash suffix to the restored one.
        suffixed_path = f"-{sha1}".join(posixpath.splitext(relative_path))
        for candidate in (relative_path, suffixed_path):
            if not storage.exists(safe_join(folder, candidate)):
                storage.move(
                    safe_join(staging_root, file_name), safe_join(folder, candidate)
                )
                return (candidate,)
            if hash_file(storage, folder, candidate)[1] == sha1:
                return (candidate,)
        raise FileExistsError(f"{folder}/{suffixed_path}")

    input_columns = ["root", "file_name", "partition", "folder", "sha1"]
    repartitioned = staged_files.repartition(
        parallelism(staged_files.sparkSession), "file_name"
    )
    force_evaluation(
        map_rows(repartitioned, move_file, input_columns, "moved_to string")
    )


def _attach_partitions(targets: DataFrame, folders: DataFrame) -> DataFrame:
    """Add new partitions to the catalog and refresh the targets to pick up files in existing partitions.

    Returns the tables for which adding partitions failed.
    """
    spark = targets.sparkSession
    targets = targets.select(*TABLE_KEY, *_TARGET_KEY)
    failed_targets = set()
    new_partitions = lookup_join(folders.where("is_new"), targets, TABLE_KEY).select(
        *_TARGET_KEY, "partition", "folder"
    )
    sorted_partitions = new_partitions.hint(
        "rebalance", *_TARGET_KEY
    ).sortWithinPartitions(*_TARGET_KEY, "partition")
    for target_key, rows in groupby(
        sorted_partitions.toLocalIterator(), lambda row: row[:2]
    ):
        table = CatalogTable(spark, *target_key)
        try:
            table.add_partitions(row[2:] for row in rows)
        except JOB_ERRORS as error:
            _log.warning("partitions of %s cannot be attached: %s", table.name, error)
            failed_targets.add(target_key)
    for target_key in targets.select(*_TARGET_KEY).toLocalIterator():
        spark.catalog.refreshTable(CatalogTable(spark, *target_key).name)
    return create_local_df(
        spark, list(failed_targets), "into_db string, into_table string"
    )


def _summarise_outcomes(targets: DataFrame, staged_files: DataFrame) -> DataFrame:
    totals = staged_files.groupBy(*TABLE_KEY).agg(
        F.bool_or(F.col("verdict") != "ok").alias("is_damaged"),
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    failure_conditions = {
        "bad_files": F.col("is_damaged"),
        "not_attached": F.col("is_refused"),
    }
    outcome = F.coalesce(
        "obstacle", first_matching_label("restored", **failure_conditions)
    )
    counts = (
        F.zeroifnull(F.when(outcome == "restored", F.col(column))).alias(column)
        for column in ("n_files", "n_bytes")
    )
    return targets.join(totals, TABLE_KEY, "left").select(
        *SNAPSHOT_TABLE_KEY, outcome.alias("outcome"), *counts
    )
