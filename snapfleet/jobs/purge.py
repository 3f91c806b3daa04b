"""Apply the retention policy by deleting snapshots."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import is_valid_name
from snapfleet.functions.status import to_failure_records
from snapfleet.keys import OBJECT_KEY, SNAPSHOT_KEY
from snapfleet.operators.retention import retention_plan
from snapfleet.plans.joins import not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.repository import JOB_ERRORS, Repository

_log = logging.getLogger(__name__)


def purge(
    fleet: Fleet,
    repository: Repository,
    dry_run: bool = True,
    policy: Callable[[Fleet], DataFrame] = retention_plan,
) -> DataFrame:
    """Delete the snapshots that `policy` marks with the action `delete`. Defaults to a dry run.

    The plan is committed before anything is deleted. A partial purge makes valid snapshots look
    corrupt, so a restart, or a rerun with the same `fleet.now`, executes the saved plan instead of
    computing a new one. Manifests are deleted before objects, so a snapshot is never listed as
    restorable while its archives are being removed. Failed deletions are recorded in the
    repository's failures.

    Returns the plan: one row per snapshot with its `reason`, `n_objects` and `n_bytes`.
    """
    store, (snapshots_to_purge, objects) = repository.store, plan_purge(
        fleet, repository, policy
    )
    if dry_run:
        return _with_totals(snapshots_to_purge, objects)
    if not _has_plan(fleet, repository):
        staged_objects = store.stage("purged_objects", objects)
        staged_plan = store.stage(
            "purge_plan",
            _with_totals(
                snapshots_to_purge, store.read("purged_objects", [staged_objects])
            ),
        )
        store.commit(
            replace={"purge_plan": [staged_plan], "purged_objects": [staged_objects]},
            notes={"purge_planned_at": fleet.now.isoformat(), "purge": "running"},
        )
    plan = store.read("purge_plan")
    try:
        remaining, errors = _delete_snapshots(repository, plan)
    except JOB_ERRORS as error:
        remaining, errors = plan, [error]
    for error in errors:
        _log.warning("a deletion in %s failed", store.root, exc_info=error)
    if errors:
        reason = str(errors[0]).partition("\n\tat ")[0]
        repository.add_failures(
            to_failure_records(remaining, "purge", "file", f"not deleted: {reason}")
        )
    store.commit(notes={"purge": "failed" if errors else "complete"})
    return plan


def plan_purge(
    fleet: Fleet,
    repository: Repository,
    policy: Callable[[Fleet], DataFrame] = retention_plan,
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshots (with `reason`) and objects (with `n_bytes`) that `purge` will delete or has deleted."""
    if _has_plan(fleet, repository):
        return repository.table("purge_plan").select(
            *SNAPSHOT_KEY, "reason"
        ), repository.table("purged_objects")
    fleet = repository.behind(fleet)
    should_delete = (F.col("action") == "delete") & is_valid_name()
    snapshots_to_purge = pin(
        policy(fleet).where(should_delete).select(*SNAPSHOT_KEY, "reason")
    )
    objects = with_snapshot_name(
        fleet.objects().among(snapshots_to_purge, SNAPSHOT_KEY).sized()
    )
    return snapshots_to_purge, objects.select(
        *OBJECT_KEY, "snapshot_name", F.zeroifnull("gz_size").alias("n_bytes")
    )


def _has_plan(fleet: Fleet, repository: Repository) -> bool:
    get_note = repository.store.note
    return (
        get_note("purge") == "running"
        or get_note("purge_planned_at") == fleet.now.isoformat()
    )


def _with_totals(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    totals = F.count("object_path").alias("n_objects"), F.zeroifnull(
        F.sum("n_bytes")
    ).alias("n_bytes")
    return (
        union(snapshots, objects)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("reason").alias("reason"), *totals)
    )


def _delete_snapshots(
    repository: Repository, plan: DataFrame
) -> tuple[DataFrame, list[Exception]]:
    """Delete the planned snapshots on a best-effort basis. Return those not fully deleted, and the errors.

    Their directory entries are kept, so a later purge finds them without a manifest and retries.
    """
    repository.drop_manifests(plan)
    errors = repository.drop_rows("repo_objects", plan, SNAPSHOT_KEY)
    remaining = plan.limit(0)
    if errors:
        remaining = pin(
            with_snapshot_name(repository.objects_in(plan))
            .select(*SNAPSHOT_KEY)
            .distinct()
        )
    if entry_errors := repository.drop_rows(
        "repo_entries", not_among(plan, remaining, SNAPSHOT_KEY), SNAPSHOT_KEY
    ):
        raise entry_errors[0]
    return remaining, errors
