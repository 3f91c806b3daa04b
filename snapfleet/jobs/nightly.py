"""Nightly job that applies retention to free up space, then runs the backups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import parse_backup_type
from snapfleet.jobs.backup import configured_requests, take_backups
from snapfleet.jobs.purge import purge
from snapfleet.keys import SERVER_KEY
from snapfleet.operators.accounting import counter_sums
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.repository import Repository


def purge_then_back_up(fleet: Fleet, repository: Repository) -> DataFrame:
    """Run the purge, then each server's configured backup, and return a per-server summary of both.

    A failed deletion does not block the backups, but they never reuse files from a snapshot
    that was selected for deletion.
    """
    purged = purge(fleet, repository, dry_run=False)
    backups = take_backups(fleet, repository, configured_requests(fleet))
    deleted_counts = purged.groupBy(*SERVER_KEY).agg(F.count("*").alias("n_deleted"))
    backup_totals = backups.files().groupBy(*SERVER_KEY).agg(*counter_sums())
    return (
        backups.outcomes.join(deleted_counts, SERVER_KEY, "left")
        .join(backup_totals, SERVER_KEY, "left")
        .fillna(0)
        .withColumn("backup_type", parse_backup_type())
        .select(
            *SERVER_KEY,
            "backup_type",
            "n_deleted",
            "outcome",
            "n_files",
            "raw_size",
            "repo_raw_size"
        )
    )
