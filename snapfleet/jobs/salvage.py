"""Restore with a fallback to older snapshots for tables that fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import has_type_code
from snapfleet.jobs.restore import (
    RestorePlan,
    Target,
    plan_restore,
    rehearse_restore,
    restore,
)
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SERVER_KEY, SNAPSHOT_KEY, TABLE_KEY
from snapfleet.operators.snapshots import FORMAT_VERSION, get_table_copies
from snapfleet.plans.joins import among, lookup_join, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.repository import Repository

# Failure outcomes that restoring another copy of the table might resolve.
_SALVAGEABLE_OUTCOMES = ["skipped", "bad_definition", "bad_files"]
_COUNT_COLUMNS = ["n_files", "n_bytes", "n_attached"]


def restore_or_salvage(
    fleet: Fleet,
    target: Target,
    repository: Repository | None = None,
    mirrors: Sequence[Repository] = (),
) -> DataFrame:
    """Run `restore`, then fall back to the latest fully restorable copy of each table that failed.

    The fallback copy is never newer than the restore point and uses its own definition, so a server's
    tables may be restored to different points in time. There is no fallback for a partition snapshot,
    whose table is live, or for a strict server whose restore was aborted. Only the failed tables' history
    is read, and files fetched by the first attempt are not fetched again.

    Returns one row per selected table: the `outcome` for the requested `snapshot_name`, and the
    `restored_name` and counts of the snapshot now on the target, if any. The statements that create and
    attach these tables are in the target's `pending_statements`.
    """
    fleet = repository.behind(fleet) if repository else fleet
    first_attempt = attempts = pin(restore(fleet, target, mirrors=mirrors).tables)
    failed = first_attempt.where(
        F.col("outcome").isin(_SALVAGEABLE_OUTCOMES) & ~has_type_code("P")
    )
    if not failed.isEmpty():
        # Skip copies that need a disk missing from the target instead of aborting the search.
        servers = among(
            fleet.server_configs, failed.select(*SERVER_KEY).distinct(), SERVER_KEY
        )
        fleet = fleet.replace(
            server_configs=servers.withColumn("disk_strict", F.lit(False))
        )
        attempts = union(
            first_attempt,
            restore(fleet, target, plan=plan_salvage(fleet, failed, mirrors)).tables,
        )
    restored = attempts.where(F.col("outcome") == "restored").withColumnRenamed(
        "snapshot_name", "restored_name"
    )
    result = first_attempt.select(*SNAPSHOT_TABLE_KEY, "outcome").join(
        restored.drop("outcome"), TABLE_KEY, "left"
    )
    return result.select(
        *SNAPSHOT_TABLE_KEY, "outcome", "restored_name", *_COUNT_COLUMNS
    ).fillna(0, _COUNT_COLUMNS)


def plan_salvage(
    fleet: Fleet, tables: DataFrame, mirrors: Sequence[Repository] = ()
) -> RestorePlan:
    """Plan a restore of each table's latest valid copy at or before its `snapshot_name`.

    Tables with no valid copy are omitted. The requested snapshot is also a candidate, so a table that
    failed only because of a transient error or a problem on the target is retried without data loss.
    An archive shared by several copies is read once.
    """
    supported = fleet.manifest_heads.where(F.col("format_version") == FORMAT_VERSION)
    cutoffs = tables.select(*TABLE_KEY, F.col("snapshot_name").alias("latest"))
    copies = lookup_join(
        among(get_table_copies(fleet), supported, SNAPSHOT_KEY), cutoffs, TABLE_KEY
    )
    plan = plan_restore(
        fleet, mirrors, copies.where("snapshot_name <= latest").drop("latest")
    )
    restorable = rehearse_restore(fleet, plan).where(F.col("outcome") == "restored")
    latest = pin(
        restorable.groupBy(*TABLE_KEY).agg(
            F.max("snapshot_name").alias("snapshot_name")
        )
    )
    return RestorePlan(
        pin(among(plan.tables, latest, SNAPSHOT_TABLE_KEY)),
        among(plan.files, latest, SNAPSHOT_TABLE_KEY),
        mirrors,
    )
