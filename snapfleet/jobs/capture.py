"""Ingest the catalogs of running servers and freeze their tables for a backup."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfleet.functions.ddl import (
    UNPARTITIONED,
    partition_literal,
    qualified_table_name,
)
from snapfleet.functions.names import has_type_code
from snapfleet.functions.paths import table_dir_columns, strip_trailing_slashes
from snapfleet.functions.status import to_failure_records
from snapfleet.jobs.backup import describe_tables, uniform_requests
from snapfleet.keys import SERVER_KEY, TABLE_KEY
from snapfleet.operators.catalog import table_path
from snapfleet.operators.selection import backup_filter_errors
from snapfleet.plans.joins import among, lookup_join, not_among, union
from snapfleet.plans.scratch import pin, qualify_path, write_parquet
from snapfleet.plans.tasks import run_concurrently, repartition_for_transfer, map_rows
from snapfleet.sources.fleet import SCHEMAS, Fleet, table_location
from snapfleet.sources.listing import PinnedTables, list_files, modified_at
from snapfleet.sources.servers import ServerConnector
from snapfleet.sources.transfers import read_file

# Maps each catalog table to its SQL query and result schema.
CATALOG_QUERIES = {
    "server_disks": (
        "SELECT 'source', name, path, free_space FROM system.disks",
        "origin string, disk_name string, root_path string, free_bytes bigint",
    ),
    "live_tables": (
        """SELECT t.database, t.name, d.engine, toString(t.uuid), t.engine, t.create_table_query
        FROM system.tables AS t JOIN system.databases AS d ON d.name = t.database""",
        """db_name string, table_name string, db_engine string, table_uuid string,
        table_engine string, ddl string""",
    ),
    "live_dirs": (
        """SELECT database, `table`, name, partition, disk_name, active, rows, modification_time
        FROM system.parts""",
        """db_name string, table_name string, dir_name string, partition_label string, disk_name string,
        is_active tinyint, n_rows bigint, modified_at timestamp_ntz""",
    ),
}


@dataclass(frozen=True)
class CaptureResult:
    """The captured `fleet`, its `frozen` tables with their file listing, and any `failures`.

    `to_release` contains every table that a server has frozen, even if its files were not found.
    """

    fleet: Fleet
    frozen: PinnedTables
    to_release: DataFrame
    failures: DataFrame

    def summary(self) -> DataFrame:
        """Return per-server counts of ingested catalog rows, frozen tables and files, and failures."""
        dfs_by_metric = {
            "n_disks": self.fleet.server_disks,
            "n_tables": self.fleet.live_tables,
            "n_dirs": self.fleet.live_dirs,
            "n_frozen_tables": self.frozen.tables,
            "n_frozen_files": self.frozen.files,
            "n_failures": self.failures,
        }
        flagged_dfs = (
            df.select(*SERVER_KEY, F.lit(True).alias(name))
            for name, df in dfs_by_metric.items()
        )
        combined = union(self.fleet.server_configs.select(*SERVER_KEY), *flagged_dfs)
        return combined.groupBy(*SERVER_KEY).agg(
            *(F.count(name).alias(name) for name in dfs_by_metric)
        )


def capture_servers(
    servers: ServerConnector,
    folder: str,
    now: datetime | None = None,
    get_requests: Callable[[Fleet], DataFrame] = partial(
        uniform_requests, backup_type="full"
    ),
) -> CaptureResult:
    """Ingest server configs and catalogs into a new fleet folder, and freeze the selected tables.

    A server is skipped entirely if any of its catalog queries fails. A partition backup freezes
    only the matching partitions. Frozen files are left in place: pass them to `take_snapshot` or
    `ingest_frozen_files`, then call `unfreeze_tables`. If the capture itself fails, it unfreezes
    any tables it may have frozen.
    """
    unreachable = _ingest_catalogs(servers, folder)
    fleet = Fleet.read(servers.configs.sparkSession, folder, now)
    paths = fleet.live_tables.withColumns(table_dir_columns()).select(
        *TABLE_KEY, table_path().alias("table_path")
    )
    requests = not_among(get_requests(fleet), backup_filter_errors(fleet), SERVER_KEY)
    is_partial = (
        has_type_code("P") & ~F.array_contains("partition_labels", UNPARTITIONED)
    ).alias("is_partial")
    selected = describe_tables(fleet, requests).select(
        *TABLE_KEY, "ddl", "partition_labels", is_partial
    )
    selected = pin(selected.join(paths, TABLE_KEY, "left"))

    tables_with_paths = selected.dropna(subset="table_path")
    try:
        freeze_results = servers.execute(
            _build_freeze_statements("FREEZE", tables_with_paths, fleet.now)
        )
        frozen = not_among(
            tables_with_paths, freeze_results.dropna(subset="error"), TABLE_KEY
        )
        files = pin(_list_frozen_files(servers, fleet, frozen))
    except BaseException:
        servers.execute(
            _build_freeze_statements("UNFREEZE", tables_with_paths, fleet.now)
        )
        raise
    # A selected partition always has data, so an empty listing means its disk is inaccessible.
    found_keys = union(
        files.select(*TABLE_KEY),
        frozen.where(F.size("partition_labels") == 0).select(*TABLE_KEY),
    ).distinct()
    failures = union(
        to_failure_records(unreachable, "backup", "catalog", F.col("error")),
        to_failure_records(
            backup_filter_errors(fleet), "backup", "config", F.col("problem")
        ),
        to_failure_records(
            selected.where(F.col("table_path").isNull()),
            "backup",
            "freeze",
            "no known data path",
        ),
        to_failure_records(
            freeze_results.dropna(subset="error"), "backup", "freeze", F.col("error")
        ),
        to_failure_records(
            not_among(frozen, found_keys, TABLE_KEY),
            "backup",
            "disks",
            "no frozen files found",
        ),
    )
    to_unfreeze = among(
        tables_with_paths, freeze_results.where(F.col("error").isNull()), TABLE_KEY
    )
    return CaptureResult(
        fleet,
        PinnedTables(among(frozen, found_keys, TABLE_KEY), files, servers.storage),
        to_unfreeze,
        failures,
    )


def ingest_frozen_files(capture: CaptureResult, folder: str) -> None:
    """Copy the frozen files into the fleet's `frozen_files` table. Intended for files under 1 GiB."""
    storage = capture.frozen.storage
    repartitioned = repartition_for_transfer(
        capture.frozen.files, "n_bytes", "file_path"
    )
    with_payloads = map_rows(
        repartitioned,
        partial(read_file, storage),
        ["folder", "relative_path"],
        "payload binary",
    )
    _write_fleet_table(
        with_payloads.withColumn("modified_at", modified_at()), folder, "frozen_files"
    )


def unfreeze_tables(servers: ServerConnector, capture: CaptureResult) -> DataFrame:
    """Drop the frozen copies on the servers and return each statement with its `error`, if any."""
    return servers.execute(
        _build_freeze_statements("UNFREEZE", capture.to_release, capture.fleet.now)
    )


def freeze_name(now: datetime) -> str:
    """Return the name of the folder under each disk's `shadow` that holds a capture's frozen files."""
    return f"{now:%Y%m%d%H%M%S}"


def _ingest_catalogs(servers: ServerConnector, folder: str) -> DataFrame:
    """Write the config and catalog tables, and return the skipped servers with their `error`."""
    spark = servers.configs.sparkSession
    results = run_concurrently(
        spark, *(partial(servers.query, *query) for query in CATALOG_QUERIES.values())
    )
    errors = union(
        *(
            result.dropna(subset="error").select(*SERVER_KEY, "error")
            for result in results
        )
    )
    tables = {"server_configs": servers.configs, **dict(zip(CATALOG_QUERIES, results))}
    filtered_tables = {
        name: not_among(df, errors, SERVER_KEY) for name, df in tables.items()
    }
    run_concurrently(
        spark,
        *(
            partial(_write_fleet_table, df, folder, name)
            for name, df in filtered_tables.items()
        ),
    )
    return errors.groupBy(*SERVER_KEY).agg(F.min("error").alias("error"))


def _build_freeze_statements(
    operation: str, tables: DataFrame, now: datetime
) -> DataFrame:
    partition_clauses = F.transform(
        "partition_labels",
        lambda label: F.concat(F.lit(" PARTITION "), partition_literal(label)),
    )
    scopes = tables.withColumn(
        "scope",
        F.explode(
            F.when(F.col("is_partial"), partition_clauses).otherwise(F.lit([""]))
        ),
    )
    statement = F.format_string(
        f"ALTER TABLE %s {operation}%s WITH NAME '{freeze_name(now)}'",
        qualified_table_name(),
        "scope",
    )
    return scopes.select(
        *TABLE_KEY, F.lit(0).alias("step"), statement.alias("statement")
    )


def _list_frozen_files(
    servers: ServerConnector, fleet: Fleet, tables: DataFrame
) -> DataFrame:
    server_path = F.format_string(
        f"%s/shadow/{freeze_name(fleet.now)}/%s",
        strip_trailing_slashes("root_path"),
        "table_path",
    )
    disks_root = qualify_path(fleet.spark, servers.disks, servers.storage.filesystem)
    folder = F.concat(
        F.lit(f"{disks_root}/"), F.col("server_id").cast("string"), server_path
    )
    folders = lookup_join(tables, fleet.server_disks, SERVER_KEY).select(
        *TABLE_KEY, "disk_name", server_path.alias("file_path"), folder.alias("folder")
    )
    path_columns = {
        "file_name": F.col("relative_path"),
        "file_path": F.concat_ws("/", "file_path", "relative_path"),
    }
    return list_files(folders, servers.storage).withColumns(path_columns)


def _write_fleet_table(rows: DataFrame, folder: str, name: str) -> None:
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    write_parquet(rows.select(*columns), table_location(folder, name))
