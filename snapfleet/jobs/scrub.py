"""Verify a repository incrementally and prevent backups from reusing damaged archives.

A full scrub reads every archive, which is too expensive to run nightly on a large repository. A rolling
scrub is scheduled per snapshot directory. Packs never span directories, so it opens only the packs that
are due. Its only persisted state is one row per directory and one row per damaged object.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.paths import is_stored_in_own_snapshot
from snapfleet.functions.text import first_matching_label
from snapfleet.functions.times import timestamp_ntz_literal
from snapfleet.keys import MANIFEST_ENTRY_KEY, OBJECT_KEY, SNAPSHOT_KEY
from snapfleet.operators.snapshots import get_readable_snapshots
from snapfleet.operators.verification import (
    get_referenced_objects,
    verify_objects,
    with_archive_paths,
    with_verdicts,
)
from snapfleet.plans.joins import among_few, not_among, not_among_few, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.repository import Repository

CYCLE_DAYS = 30

# An object's location and expected checksum, as recorded in a manifest.
_OBJECT_CHECKSUM_KEY = [*OBJECT_KEY, "sha1"]
_CONTENT_KEY = [*SNAPSHOT_KEY, "sha1"]


def run_rolling_scrub(
    repository: Repository, now: datetime | None = None, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Verify the readable snapshots' archives and definitions that are due for a scrub at `now`.

    A directory is fully scanned for one of three reasons: it is `new`, the set of objects that manifests
    reference in it has `changed`, or its scheduled scan is due (`turn`). Scheduled scans are spread evenly
    over `cycle_days`, and missed scans are caught up. Damaged objects are rechecked on every run until
    they pass.

    Every `verdict` other than ok is written to the repository's `damaged_objects` table, and backups stop
    reusing those archives. Returns one row per directory: its `reason` or null, the time of its last full
    scan, how many of its `n_objects` this run checked (`n_checked`), and how many are known to be damaged.
    An interrupted run changes nothing.
    """
    if cycle_days < 1:
        raise ValueError("a cycle has at least one day")
    fleet = repository.as_fleet(now)
    store = repository.store
    references = pin(
        with_snapshot_name(
            get_referenced_objects(fleet, get_readable_snapshots(fleet))
            .select(*_OBJECT_CHECKSUM_KEY)
            .distinct()
        )
    )
    plan = pin(
        _plan_scrub(
            references,
            repository.table("scrubbed_snapshots"),
            timestamp_ntz_literal(fleet.now),
            cycle_days,
        )
    )
    checked = pin(
        _verify_due_objects(repository, references, plan).select(
            *_OBJECT_CHECKSUM_KEY, "snapshot_name", "verdict"
        )
    )

    is_damaged = F.col("verdict") != "ok"
    damaged = checked.where(is_damaged).drop("snapshot_name")
    parts = store.stage_all(
        {"scrubbed_snapshots": plan.drop("reason"), "damaged_objects": damaged}
    )
    store.commit(
        replace={name: [part] for name, part in parts.items()},
        notes={"has_damage": not damaged.isEmpty()},
    )

    counts = checked.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct("object_path").alias("n_checked"),
        F.count_distinct(F.when(is_damaged, F.col("object_path"))).alias("n_damaged"),
    )
    return (
        plan.drop("signature")
        .join(counts, SNAPSHOT_KEY, "left")
        .fillna(0, ["n_checked", "n_damaged"])
    )


def get_reusable_history(repository: Repository, fleet: Fleet) -> Fleet:
    """Return the fleet history that backups may reuse, excluding snapshots being purged and damaged entries.

    A differential or incremental backup therefore stores an excluded file again, and stays restorable
    regardless of the old archive. The new archive can then be used to repair the old one; see `jobs.repair`.
    """
    history = repository.without_doomed(fleet)
    if not repository.store.note("has_damage"):
        return history
    damaged = repository.table("damaged_objects")
    # Few entries are damaged, so prefilter to avoid shuffling the rest.
    candidates = pin(
        among_few(
            history.manifest_files.where(is_stored_in_own_snapshot()),
            with_snapshot_name(damaged),
            _CONTENT_KEY,
        )
    )
    damaged_entries = pin(
        among_few(
            with_archive_paths(history, candidates), damaged, _OBJECT_CHECKSUM_KEY
        ).select(*MANIFEST_ENTRY_KEY)
    )
    return history.replace(
        manifest_files=not_among_few(
            history.manifest_files, damaged_entries, MANIFEST_ENTRY_KEY
        )
    )


def _verify_due_objects(
    repository: Repository, references: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return a `verdict` for each referenced object that is in a due directory or is known to be damaged."""
    if plan.where(F.col("reason").isNull()).isEmpty():
        return with_verdicts(references, repository.objects().inspected())
    due = plan.dropna(subset="reason")
    damaged = repository.table("damaged_objects")
    to_recheck = pin(among_few(references, damaged, OBJECT_KEY))
    to_verify = pin(
        union(
            among_few(references, due, SNAPSHOT_KEY),
            not_among(to_recheck, due, SNAPSHOT_KEY),
        )
    )
    return verify_objects(to_verify, repository.objects())


def _plan_scrub(
    references: DataFrame, scrub_state: DataFrame, now: Column, cycle_days: int
) -> DataFrame:
    """Return each directory's `reason` for a full scan, if any, and the state to persist after the run."""

    def cycle_index(timestamp: Column) -> Column:
        day_offset = F.crc32(F.concat_ws("/", *SNAPSHOT_KEY))
        return F.floor((F.unix_date(timestamp.cast("date")) + day_offset) / cycle_days)

    aggregates = F.count_distinct("object_path").alias("n_objects"), F.bit_xor(
        F.xxhash64(*_OBJECT_CHECKSUM_KEY)
    ).alias("signature")
    previous_state = scrub_state.select(
        *SNAPSHOT_KEY, F.struct("scrubbed_at", "signature").alias("last")
    )
    reason = first_matching_label(
        new=F.col("last").isNull(),
        changed=F.col("last.signature") != F.col("signature"),
        turn=cycle_index(F.col("last.scrubbed_at")) != cycle_index(now),
    )
    scrubbed_at = (
        F.when(reason.isNull(), F.col("last.scrubbed_at"))
        .otherwise(now)
        .alias("scrubbed_at")
    )
    directories = (
        references.groupBy(*SNAPSHOT_KEY)
        .agg(*aggregates)
        .join(previous_state, SNAPSHOT_KEY, "left")
    )
    return directories.select(
        *SNAPSHOT_KEY, reason.alias("reason"), scrubbed_at, "n_objects", "signature"
    )
