"""End-to-end backup and restore of running servers."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.paths import table_dir_columns, strip_trailing_slashes
from snapfleet.functions.status import to_failure_records, compute_server_statuses
from snapfleet.jobs.backup import (
    configured_requests,
    describe_tables,
    filter_to_selected_partitions,
)
from snapfleet.jobs.capture import CATALOG_QUERIES, capture_servers, unfreeze_tables
from snapfleet.jobs.file_backup import back_up_files
from snapfleet.jobs.restore import (
    STATEMENT_KINDS,
    RestorePlan,
    Target,
    mark_executed,
    plan_restore,
    restore,
    table_statements,
)
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SERVER_KEY, SNAPSHOT_KEY, TABLE_KEY
from snapfleet.operators.catalog import table_path
from snapfleet.plans.joins import among, lookup_join, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.folder_repository import FolderRepository
from snapfleet.sources.repository import Repository
from snapfleet.sources.servers import ServerConnector


def back_up_servers(
    servers: ServerConnector,
    repository: FolderRepository,
    folder: str,
    now: datetime | None = None,
) -> DataFrame:
    """Freeze the tables, run each server's configured backup, unfreeze, and return the exit statuses.

    Catalogs are ingested into the new `folder`. Failures are appended to the repository's `failures` table.
    """
    capture = capture_servers(servers, folder, now, configured_requests)
    fleet, frozen = capture.fleet, capture.frozen
    try:
        requests = configured_requests(fleet)
        tables = among(describe_tables(fleet, requests), frozen.tables, TABLE_KEY)
        files = filter_to_selected_partitions(
            fleet, lookup_join(frozen.files, requests, SERVER_KEY)
        )
        back_up_files(
            repository, replace(frozen, tables=pin(tables), files=pin(files)), fleet.now
        )
    finally:
        unfreeze_errors = unfreeze_tables(servers, capture).dropna(subset="error")
    snapshot_failures = among(repository.table("failures"), requests, SNAPSHOT_KEY)
    capture_failures = pin(
        union(
            capture.failures,
            to_failure_records(unfreeze_errors, "backup", "freeze", F.col("error")),
        )
    )
    repository.add_failures(capture_failures)
    return compute_server_statuses(
        servers.configs, union(snapshot_failures, capture_failures)
    )


def restore_servers(
    servers: ServerConnector,
    repository: Repository,
    folder: str,
    configured_disks: DataFrame | None = None,
) -> DataFrame:
    """Create the tables, restore files into their server-assigned folders, and attach the data.

    `configured_disks` contains `server_disks` rows that override the disks a server reports. The
    journal is stored in `folder`, and reruns never attach the same data twice. Failures are
    appended to the repository's `failures` table. Returns the exit statuses.
    """
    disk_results = servers.query(*CATALOG_QUERIES["server_disks"])
    unreachable = disk_results.dropna(subset="error")
    disks = not_among(disk_results, unreachable, SERVER_KEY).withColumn(
        "origin", F.lit("target")
    )
    if configured_disks is not None:
        disks = union(disks, configured_disks.withColumn("origin", F.lit("config")))
    reachable = not_among(servers.configs, unreachable, SERVER_KEY)
    fleet = repository.as_fleet().replace(server_configs=reachable, server_disks=disks)

    target = Target(folder, servers.disks, servers.storage)
    plan = plan_restore(fleet)
    is_create_step = F.col("step") < STATEMENT_KINDS.index("partition")
    pending_tables = not_among(
        plan.tables.where(F.col("obstacle").isNull()),
        target.journal(fleet.spark).read("restored"),
        SNAPSHOT_TABLE_KEY,
    )
    create_results = servers.execute(
        table_statements(fleet, pending_tables).where(is_create_step)
    )
    run = restore(fleet, target, repository, _with_server_data_paths(servers, plan))
    attach_results = servers.execute(run.statements.where(~is_create_step))
    failed_statements = union(create_results, attach_results).dropna(subset="error")
    mark_executed(
        target,
        not_among(
            run.statements,
            failed_statements.where(~is_create_step),
            [*TABLE_KEY, "statement"],
        ),
    )
    failures = pin(
        union(
            run.failures,
            to_failure_records(unreachable, "restore", "disks", F.col("error")),
            to_failure_records(
                failed_statements,
                "restore",
                F.get(F.lit(STATEMENT_KINDS), F.col("step")),
                F.col("error"),
            ),
        )
    )
    repository.add_failures(failures)
    return compute_server_statuses(servers.configs, failures)


def _with_server_data_paths(servers: ServerConnector, plan: RestorePlan) -> RestorePlan:
    """Add the server-reported data paths to the plan. These only exist once the tables are created."""
    live_tables = servers.query(*CATALOG_QUERIES["live_tables"]).withColumns(
        table_dir_columns()
    )
    paths = live_tables.select(*TABLE_KEY, table_path().alias("table_path")).dropna()
    is_path_missing = F.col("obstacle").isNull() & F.col("table_path").isNull()
    error_columns = {
        "obstacle": F.when(is_path_missing, "bad_definition").otherwise(
            F.col("obstacle")
        ),
        "verdict": F.when(
            is_path_missing, "the server has no data path for it"
        ).otherwise(F.col("verdict")),
    }
    dest_path = F.format_string(
        "%s/%s/detached/%s",
        strip_trailing_slashes("root_path"),
        "table_path",
        "file_name",
    )
    return RestorePlan(
        pin(plan.tables.join(paths, TABLE_KEY, "left").withColumns(error_columns)),
        lookup_join(plan.files, paths, TABLE_KEY).withColumn("dest_path", dest_path),
    )
