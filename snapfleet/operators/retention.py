"""Retention planning: which snapshots to keep, and the storage savings and impact of deleting the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import has_type_code, is_valid_name
from snapfleet.functions.text import first_matching_label, joined
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.lineage import (
    as_seeds,
    get_dependency_edges,
    find_missing_snapshots,
    to_ancestor_edges,
    to_dependent_edges,
)
from snapfleet.operators.snapshots import (
    get_distinct_entries,
    filter_to_readable_snapshots,
    is_overdue,
    get_known_snapshots,
    get_readable_snapshots,
    sum_stored_bytes,
)
from snapfleet.plans.graph import reach
from snapfleet.plans.joins import with_match_flags, lookup_join, union
from snapfleet.plans.ordered import with_age_ranks
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet

REASONS_TO_DELETE = ("no_manifest", "broken", "expired")


def retention_fulls(fleet: Fleet) -> DataFrame:
    """Return readable full snapshots with their `age_rank`, flagging the latest `keep_fulls` as `kept`.

    All are `kept` on a server with retention disabled.
    """
    is_kept = F.coalesce(F.col("age_rank") <= F.col("keep_fulls"), F.lit(True))
    full_snapshots = lookup_join(
        _rank_full_snapshots(fleet), _retention_settings(fleet), SERVER_KEY, "left"
    )
    return full_snapshots.select(*SNAPSHOT_KEY, "age_rank", is_kept.alias("kept"))


def retention_cascade(fleet: Fleet) -> DataFrame:
    """Label full snapshots and their direct dependents as kept or expired in the `side` column.

    A snapshot may get both labels or neither. `full_name` is the oldest full snapshot the label comes from.
    """
    retention_status = F.when(F.col("kept"), "kept").otherwise("expired").alias("side")
    return (
        _with_direct_dependents(fleet, retention_fulls(fleet))
        .groupBy(*SNAPSHOT_KEY, retention_status)
        .agg(F.min("full_name").alias("full_name"))
    )


def retention_plan(fleet: Fleet) -> DataFrame:
    """Assign each snapshot a keep or delete `action` based on the first matching `reason`.

    disabled     keep    retention is disabled on the server
    no_manifest  delete  the backup stopped before writing a manifest
    broken       delete  depends directly or transitively on a missing snapshot
    expired      delete  is a full snapshot older than the latest `keep_fulls`, or depends directly on one
    held         keep    the snapshot or a dependency is unreadable, possibly due to a transient error
    orphaned     keep    depends indirectly on an expired full snapshot, so the next run marks it broken
    retained     keep    is one of the latest full snapshots, or depends directly on one
    unmanaged    keep    no full snapshot determines its retention, e.g. partition snapshots
    """
    full_snapshot_seeds = retention_fulls(fleet).select(
        *SERVER_KEY,
        F.col("snapshot_name").alias("node"),
        F.when(F.col("kept"), "kept").otherwise("expired").alias("tag"),
    )
    unreadable = fleet.manifest_heads.where(F.col("read_error").isNotNull())
    seeds = union(
        full_snapshot_seeds,
        as_seeds(find_missing_snapshots(fleet), "gone"),
        as_seeds(unreadable, "unreadable"),
    )
    distance_exprs = (
        F.min(F.when(F.col("tag") == tag, F.col("hops"))).alias(f"hops_to_{tag}")
        for tag in ("kept", "expired", "gone", "unreadable")
    )
    reachable = reach(to_dependent_edges(get_dependency_edges(fleet)), seeds)
    reachable = reachable.groupBy(
        *SERVER_KEY, F.col("node").alias("snapshot_name")
    ).agg(*distance_exprs)
    reason = first_matching_label(
        "unmanaged",
        disabled=F.col("keep_fulls").isNull(),
        no_manifest=is_overdue(fleet),
        broken=F.col("hops_to_gone") > 0,
        expired=F.col("hops_to_expired") <= 1,
        held=~F.col("readable") | F.col("hops_to_unreadable").isNotNull(),
        orphaned=F.col("hops_to_expired") > 1,
        retained=F.col("hops_to_kept") <= 1,
    )
    action = F.when(F.col("reason").isin(*REASONS_TO_DELETE), "delete").otherwise(
        "keep"
    )
    return (
        lookup_join(
            get_known_snapshots(fleet), _retention_settings(fleet), SERVER_KEY, "left"
        )
        .join(reachable, SNAPSHOT_KEY, "left")
        .withColumn("reason", reason)
        .select(*SNAPSHOT_KEY, action.alias("action"), "reason")
    )


def safe_retention(fleet: Fleet) -> DataFrame:
    """Return the retention plan with `delete` changed to `spare` for dependencies of kept snapshots.

    Dependencies are resolved transitively from both manifest entries and declared references.
    `needed_by` is the latest kept snapshot that depends on the spared one.
    """
    plan = pin(retention_plan(fleet))
    file_refs = fleet.manifest_files.select(*SNAPSHOT_KEY, "ref_name").distinct()
    dependencies = union(
        get_dependency_edges(fleet),
        filter_to_readable_snapshots(fleet, file_refs).where(is_valid_name("ref_name")),
    )
    is_kept = F.col("action") == "keep"
    required_snapshots = reach(
        to_ancestor_edges(dependencies),
        as_seeds(plan.where(is_kept), "kept"),
        prefer="newest",
    )
    is_spared = ~is_kept & F.col("origin").isNotNull()
    return plan.join(
        required_snapshots.withColumnRenamed("node", "snapshot_name"),
        SNAPSHOT_KEY,
        "left",
    ).select(
        *SNAPSHOT_KEY,
        "reason",
        F.when(is_spared, "spare").otherwise(F.col("action")).alias("action"),
        F.when(is_spared, F.col("origin")).alias("needed_by"),
    )


def purge_impact(fleet: Fleet) -> DataFrame:
    """Find tables in kept snapshots that would lose files if the retention plan were applied."""
    plan = pin(retention_plan(fleet))
    kept_snapshots = filter_to_readable_snapshots(
        fleet, plan.where(F.col("action") == "keep")
    )
    deleted_refs = plan.where(F.col("action") == "delete").withColumnRenamed(
        "snapshot_name", "ref_name"
    )
    totals_by_ref = (
        get_distinct_entries(fleet, "ref_name", "raw_size")
        .groupBy(*SNAPSHOT_TABLE_KEY, "ref_name")
        .agg(F.count("*").alias("n_files"), F.sum("raw_size").alias("raw_size"))
    )
    is_lost = F.col("is_lost")
    return (
        with_match_flags(
            lookup_join(totals_by_ref, kept_snapshots, SNAPSHOT_KEY),
            [*SERVER_KEY, "ref_name"],
            is_lost=deleted_refs,
        )
        .groupBy(*SNAPSHOT_TABLE_KEY, "reason")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum(F.when(is_lost, F.col("n_files"))).alias("n_lost"),
            F.sum(F.when(is_lost, F.col("raw_size"))).alias("lost_raw_size"),
            joined(F.collect_set(F.when(is_lost, F.col("ref_name")))).alias(
                "lost_holders"
            ),
        )
        .where(F.col("n_lost") > 0)
    )


def retention_savings(fleet: Fleet, max_keep: int = 10) -> DataFrame:
    """Compute the freed and remaining storage per server for each `keep_fulls` from 1 to `max_keep`."""
    # A snapshot expires with the oldest full snapshot among itself and its direct dependencies.
    expiry_thresholds = (
        _with_direct_dependents(fleet, _rank_full_snapshots(fleet))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.least(F.max("age_rank"), F.lit(max_keep + 1)).alias("fulls_needed"))
    )
    totals_by_threshold = (
        get_readable_snapshots(fleet)
        .join(expiry_thresholds, SNAPSHOT_KEY, "left")
        .join(sum_stored_bytes(fleet), SNAPSHOT_KEY, "left")
        .groupBy(*SERVER_KEY, "fulls_needed")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.zeroifnull(F.sum("repo_gz_size")).alias("size"),
        )
    )
    is_expired = F.col("fulls_needed") > F.col("keep_fulls")
    return (
        totals_by_threshold.withColumn(
            "keep_fulls", F.explode(F.sequence(F.lit(1), F.lit(max_keep)))
        )
        .groupBy(*SERVER_KEY, "keep_fulls")
        .agg(
            F.sum(F.when(is_expired, F.col("n_snapshots")).otherwise(0)).alias(
                "n_expired"
            ),
            F.sum(F.when(is_expired, F.col("size")).otherwise(0)).alias(
                "freed_gz_size"
            ),
            F.sum(F.when(is_expired, 0).otherwise(F.col("size"))).alias("left_gz_size"),
        )
    )


def _retention_settings(fleet: Fleet) -> DataFrame:
    """Return `keep_fulls` for each server with retention enabled."""
    return fleet.server_configs.where(F.col("keep_fulls") >= 1).select(
        *SERVER_KEY, "keep_fulls"
    )


def _rank_full_snapshots(fleet: Fleet) -> DataFrame:
    return with_age_ranks(
        get_readable_snapshots(fleet).where(has_type_code("F")).select(*SNAPSHOT_KEY)
    )


def _with_direct_dependents(fleet: Fleet, full_snapshots: DataFrame) -> DataFrame:
    """Pair each full snapshot, as `full_name`, with itself and each of its direct dependents."""
    ref_names = F.coalesce("ref_names", F.array().cast("array<string>"))
    refs_and_self = F.array_distinct(F.array_append(ref_names, F.col("snapshot_name")))
    pairs = get_readable_snapshots(fleet).select(
        *SNAPSHOT_KEY, F.explode(refs_and_self).alias("full_name")
    )
    return lookup_join(
        pairs,
        full_snapshots.withColumnRenamed("snapshot_name", "full_name"),
        [*SERVER_KEY, "full_name"],
    )
