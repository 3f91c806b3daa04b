"""Dispatch each server's requested job from a single entry point."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.status import to_failure_records, compute_server_statuses
from snapfleet.functions.text import first_matching_label
from snapfleet.functions.times import format_timestamp
from snapfleet.jobs.backup import configured_requests, take_backups
from snapfleet.jobs.report import write_report
from snapfleet.jobs.restore import Target, restore
from snapfleet.keys import SERVER_KEY
from snapfleet.plans.joins import among, union
from snapfleet.plans.scratch import save
from snapfleet.plans.tasks import run_concurrently
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.repository import MANIFEST_TABLES, Repository

JOB_MODES = ("backup", "restore", "info")


def validate_requests(fleet: Fleet) -> DataFrame:
    """Add `job_mode` and `job_name` to the server configs; null unless a single, valid mode is requested."""
    modes = F.array_distinct("job_modes")
    single_mode = F.when(F.size(modes) == 1, F.get(modes, 0))
    job_mode = F.when(single_mode.isin(*JOB_MODES), single_mode)
    backup_type = F.when(job_mode == "backup", F.col("backup_type"))
    job_name = first_matching_label(
        backup_diff=backup_type == "diff",
        backup_incr=backup_type == "incr",
        backup_partition=backup_type == "part",
        backup_full=job_mode == "backup",
        restore_tables=job_mode == "restore",
        snapshot_report=job_mode == "info",
    )
    return fleet.server_configs.withColumns(
        {"job_mode": job_mode, "job_name": job_name}
    )


def dispatch_jobs(fleet: Fleet, repository: Repository, output: str) -> DataFrame:
    """Run each server's backup, restore or info job and return its `exit_status`.

    Backups are written to the repository and restores to `<output>/restore`. Each call writes its
    report and failures table to a unique folder under `<output>/runs`. `n_rows` counts the
    files backed up, the tables selected for restore, or the snapshots reported.
    """
    requests = validate_requests(fleet)
    run_folder = f"{output}/runs/{format_timestamp(fleet.now)}-{uuid.uuid4().hex[:8]}"
    backup_fleet, restore_fleet, report_fleet = (
        repository.behind(fleet).replace(
            server_configs=requests.where(F.col("job_mode") == mode)
        )
        for mode in JOB_MODES
    )
    report_fleet = report_fleet.replace(
        **{
            name: among(repository.table(name), report_fleet.server_configs, SERVER_KEY)
            for name in MANIFEST_TABLES
        }
    )
    backups, restores, report = run_concurrently(
        fleet.spark,
        partial(
            take_backups, backup_fleet, repository, configured_requests(backup_fleet)
        ),
        partial(restore, restore_fleet, Target(f"{output}/restore"), repository),
        partial(write_report, report_fleet, f"{run_folder}/report"),
    )

    invalid_requests = requests.where(F.col("job_mode").isNull())
    config_failures = to_failure_records(
        invalid_requests,
        "dispatch",
        "config",
        f"ask for exactly one of {', '.join(JOB_MODES)}",
    )
    failures = save(
        union(config_failures, backups.failures(), restores.failures),
        f"{run_folder}/failures",
    )
    results = union(
        *(df.select(*SERVER_KEY) for df in (backups.files(), restores.tables, report))
    )
    return (
        requests.select(*SERVER_KEY, "job_mode", "job_name")
        .join(
            results.groupBy(*SERVER_KEY).agg(F.count("*").alias("n_rows")),
            SERVER_KEY,
            "left",
        )
        .join(compute_server_statuses(requests, failures), SERVER_KEY)
        .fillna(0)
    )
