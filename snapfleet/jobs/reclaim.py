"""Identify which files of purged snapshots can be deleted and how much space that frees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.paths import is_stored_in_own_snapshot
from snapfleet.jobs.purge import plan_purge
from snapfleet.keys import OBJECT_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.snapshots import get_readable_snapshots
from snapfleet.operators.verification import with_archive_paths
from snapfleet.plans.joins import among, lookup_join, never_broadcast, not_among
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.repository import Repository
from snapfleet.sources.tables import TableSet

RECLAIM_TABLES = {
    "objects": "server_id bigint, object_path string, n_bytes bigint",
    "totals": "server_id bigint, n_objects bigint, n_bytes bigint",
    "storage_files": "path string, n_bytes bigint",
}


def find_reclaimable_space(fleet: Fleet, repository: Repository) -> DataFrame:
    """List every object in the snapshots targeted by the purge for `fleet.now`, whether or not it has run.

    `needed_by` is the latest retained snapshot that references the object. If there is none, the
    object is `reclaimable`. Nothing is deleted.
    """
    snapshots_to_purge, objects = plan_purge(fleet, repository)
    fleet = repository.behind(fleet)
    retained = not_among(
        get_readable_snapshots(fleet), snapshots_to_purge, SNAPSHOT_KEY
    )
    reused_files = with_archive_paths(
        fleet,
        among(
            fleet.manifest_files.where(~is_stored_in_own_snapshot()),
            retained,
            SNAPSHOT_KEY,
        ),
    )
    references = with_snapshot_name(
        reused_files.select(*OBJECT_KEY, F.col("snapshot_name").alias("needed_by"))
    )
    references = (
        among(references, snapshots_to_purge, SNAPSHOT_KEY)
        .groupBy(*OBJECT_KEY)
        .agg(F.max("needed_by").alias("needed_by"))
    )
    joined = lookup_join(
        lookup_join(objects, snapshots_to_purge, SNAPSHOT_KEY),
        never_broadcast(references),
        OBJECT_KEY,
        "left",
    )
    is_reclaimable = F.col("needed_by").isNull().alias("reclaimable")
    return joined.select(
        *OBJECT_KEY, "snapshot_name", "reason", "n_bytes", "needed_by", is_reclaimable
    )


def write_reclaimable(fleet: Fleet, repository: Repository, output: str) -> DataFrame:
    """Write the `RECLAIM_TABLES` to `<output>/reclaimable` and return the result of `find_reclaimable_space`.

    The tables are the input for a cleanup: the reclaimable `objects`, their `totals` per server, and
    the repository's own `storage_files` that are no longer in use, such as the packs of purged snapshots.
    """
    report = pin(find_reclaimable_space(fleet, repository))
    reclaimable = report.where("reclaimable").select(*OBJECT_KEY, "n_bytes")
    totals = reclaimable.groupBy(*SERVER_KEY).agg(
        F.count("*").alias("n_objects"), F.sum("n_bytes").alias("n_bytes")
    )
    tables = TableSet(fleet.spark, f"{output}/reclaimable", RECLAIM_TABLES)
    parts = tables.stage_all(
        {
            "objects": reclaimable,
            "totals": totals,
            "storage_files": repository.reclaimable(),
        }
    )
    tables.commit(replace={name: [part] for name, part in parts.items()})
    return report
