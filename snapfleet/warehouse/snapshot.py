"""Snapshots of catalog tables and plain folders.

These tables cannot be frozen, so their file listing is pinned (materialised) instead. Files added later are
left for the next snapshot. If a listed file is modified or deleted before it is copied, its table's
backup fails. A listing taken while another job is committing can still include part of that commit.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.ddl import UNPARTITIONED
from snapfleet.functions.names import build_snapshot_name
from snapfleet.functions.paths import DEFAULT_DISK
from snapfleet.functions.times import truncate_to_utc_second
from snapfleet.jobs.file_backup import back_up_files
from snapfleet.keys import TABLE_KEY
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import run_concurrently, create_local_df
from snapfleet.sources.folder_repository import FolderRepository
from snapfleet.sources.listing import PinnedTables, list_files
from snapfleet.sources.storage import Storage
from snapfleet.warehouse.catalog import (
    TABLES_PER_BATCH,
    CatalogTable,
    list_partitions,
    locate_partitions,
)

_TABLES_SCHEMA = (
    "server_id bigint, db_name string, table_name string, ddl string, folder string"
)


def pin_tables(
    spark: SparkSession,
    tables: list[CatalogTable],
    partitions_like: str | None = None,
    server_id: int = 0,
) -> PinnedTables:
    """Read table definitions and locations from the catalog, and materialise the file listing.

    `server_id` distinguishes catalogs that share a repository.
    """
    batches = list(batched(tables, TABLES_PER_BATCH)) or [()]
    metadata_dfs, folder_dfs = zip(
        *(_describe(spark, batch, partitions_like, server_id) for batch in batches)
    )
    return _build_pinned_tables(pin(union(*metadata_dfs)), union(*folder_dfs))


def pin_folder(
    spark: SparkSession,
    folder: str,
    db_name: str,
    table_name: str,
    definition: str,
    server_id: int = 0,
) -> PinnedTables:
    """Materialise a folder's file listing as a single unpartitioned table that is not registered in a catalog."""
    table = create_local_df(
        spark,
        [(server_id, db_name, table_name, definition, qualify_path(spark, folder))],
        _TABLES_SCHEMA,
    )
    table = table.withColumns(
        {
            "partition_labels": F.lit([UNPARTITIONED]),
            "partition": F.lit(None).cast("string"),
        }
    )
    return _build_pinned_tables(table, table)


def take_snapshot(
    repository: FolderRepository,
    pinned: PinnedTables,
    backup_type: str = "full",
    now: datetime | None = None,
) -> str:
    """Run `back_up_files` with the same backup type for all pinned tables and return the snapshot name.

    Raises `ValueError` if any server's backup is rejected, after the other servers have finished.
    """
    now = truncate_to_utc_second(now)
    snapshot_name = build_snapshot_name(now, backup_type)
    tables, files = (
        df.withColumn("snapshot_name", F.lit(snapshot_name))
        for df in (pinned.tables, pinned.files)
    )
    if rejections := back_up_files(
        repository, PinnedTables(tables, files, pinned.storage), now
    ):
        raise ValueError(f"{snapshot_name} is refused: {', '.join(rejections)}")
    return snapshot_name


def _describe(
    spark: SparkSession,
    tables: Sequence[CatalogTable],
    partitions_like: str | None,
    server_id: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's table metadata (`ddl`, `partition_labels`) and the `folder` of each table or `partition`."""

    def fetch_metadata(table: CatalogTable) -> tuple:
        folder = None if table.partition_columns() else table.location()
        return (
            table.name,
            server_id,
            table.db_name,
            table.table_name,
            table.definition(),
            folder,
        )

    rows = run_concurrently(
        spark, *(partial(fetch_metadata, table) for table in tables)
    )
    partitioned_tables = [
        table for table, (*_, folder) in zip(tables, rows) if folder is None
    ]
    partitions = locate_partitions(
        partitioned_tables, list_partitions(spark, partitioned_tables, partitions_like)
    )
    metadata = create_local_df(spark, rows, f"table string, {_TABLES_SCHEMA}")

    partitions_by_table = partitions.groupBy("table").agg(
        F.sort_array(F.collect_list("partition")).alias("partitions")
    )
    unpartitioned_labels = F.when(F.col("folder").isNotNull(), F.lit([UNPARTITIONED]))
    labels = F.coalesce(
        "partitions", unpartitioned_labels, F.array().cast("array<string>")
    )
    folders = union(
        metadata.dropna(subset="folder"),
        lookup_join(partitions, metadata.select("table", *TABLE_KEY), ["table"]),
    )
    return (
        metadata.join(partitions_by_table, "table", "left").withColumn(
            "partition_labels", labels
        ),
        folders,
    )


def _build_pinned_tables(tables: DataFrame, folders: DataFrame) -> PinnedTables:
    storage = Storage()
    listing = list_files(folders.select(*TABLE_KEY, "partition", "folder"), storage)
    name_columns = {
        "file_name": F.concat_ws("/", "partition", "relative_path"),
        "disk_name": F.lit(DEFAULT_DISK),
    }
    files = pin(listing.withColumns(name_columns).drop("partition"))
    return PinnedTables(
        tables.select(*TABLE_KEY, "ddl", "partition_labels"), files, storage
    )
