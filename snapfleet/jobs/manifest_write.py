"""Clean flat manifests and write them to a repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.status import to_failure_records
from snapfleet.keys import SNAPSHOT_TABLE_KEY, MANIFEST_ENTRY_KEY, SNAPSHOT_KEY
from snapfleet.operators.snapshots import get_readable_snapshots
from snapfleet.plans.joins import among, not_among, union
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.repository import ManifestTables, Repository


def write_manifests(fleet: Fleet, repository: Repository) -> DataFrame:
    """Commit fallback and primary copies of the fleet's manifests that are not yet in the repository.

    Duplicate entries and the table and file rows of unreadable manifests are dropped. An unreadable
    head is recorded as a failure but kept, so that retention still preserves its snapshot. Rows are
    sorted by key to enable data skipping when filtering by server or snapshot. Returns table and
    file counts per readable snapshot, read back from the repository.
    """
    new_heads = not_among(
        fleet.manifest_heads, repository.table("manifest_heads"), SNAPSHOT_KEY
    )
    readable = get_readable_snapshots(fleet.replace(manifest_heads=new_heads))
    manifests = ManifestTables(
        heads=new_heads,
        tables=among(fleet.manifest_tables, readable, SNAPSHOT_KEY).orderBy(
            *SNAPSHOT_TABLE_KEY
        ),
        files=among(fleet.manifest_files, readable, SNAPSHOT_KEY)
        .distinct()
        .orderBy(*MANIFEST_ENTRY_KEY),
    )
    read_failures = to_failure_records(
        new_heads.dropna(subset="read_error"), "info", "metadata", F.col("read_error")
    )
    repository.add_manifests(manifests, read_failures)

    committed = repository.as_fleet()
    combined = union(
        get_readable_snapshots(committed).select(*SNAPSHOT_KEY),
        committed.manifest_tables.select(*SNAPSHOT_KEY, "table_name"),
        committed.manifest_files.select(*SNAPSHOT_KEY, "file_name"),
    )
    return combined.groupBy(*SNAPSHOT_KEY).agg(
        F.count("table_name").alias("n_tables"), F.count("file_name").alias("n_files")
    )
