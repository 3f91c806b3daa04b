"""Queries over the snapshot dependency graph.

A readable snapshot depends on each valid name listed in its manifest, whether or not that snapshot
exists. The dependencies of an unreadable snapshot are unknown, so it is treated as having none.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import is_valid_name
from snapfleet.functions.text import first_matching_label, joined
from snapfleet.keys import SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.snapshots import (
    get_manifest_states,
    get_readable_snapshots,
    sum_stored_bytes,
)
from snapfleet.plans.graph import reach
from snapfleet.plans.joins import among, lookup_join, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet


def get_dependency_edges(fleet: Fleet) -> DataFrame:
    """Return one row per direct dependency (`ref_name`) of each readable snapshot."""
    ref_name = F.explode(F.array_distinct("ref_names")).alias("ref_name")
    return (
        get_readable_snapshots(fleet)
        .select(*SNAPSHOT_KEY, ref_name)
        .where(is_valid_name("ref_name"))
    )


def find_missing_snapshots(fleet: Fleet) -> DataFrame:
    """Return referenced snapshots that have no manifest."""
    referenced = get_dependency_edges(fleet).select(
        *SERVER_KEY, F.col("ref_name").alias("snapshot_name")
    )
    return not_among(referenced, fleet.manifest_heads, SNAPSHOT_KEY).distinct()


def to_ancestor_edges(edges: DataFrame) -> DataFrame:
    """Convert edges to the `reach` schema, directed from each snapshot to its dependencies."""
    return edges.withColumnsRenamed({"snapshot_name": "node", "ref_name": "next_node"})


def to_dependent_edges(edges: DataFrame) -> DataFrame:
    """Convert edges to the `reach` schema, directed from each snapshot to its dependents."""
    return edges.withColumnsRenamed({"ref_name": "node", "snapshot_name": "next_node"})


def as_seeds(snapshots: DataFrame, tag: str) -> DataFrame:
    """Convert snapshots to tagged seed nodes for `reach`."""
    return snapshots.select(
        *SERVER_KEY, F.col("snapshot_name").alias("node"), F.lit(tag).alias("tag")
    )


def dependency_graph(fleet: Fleet) -> DataFrame:
    """Return each readable or referenced snapshot with its `state`, direct dependencies and dependents."""
    edges = get_dependency_edges(fleet)
    reverse_edges = edges.select(
        *SERVER_KEY,
        F.col("ref_name").alias("snapshot_name"),
        F.col("snapshot_name").alias("dependent")
    )
    state = first_matching_label(
        "absent", ok=F.bool_or("readable"), unreadable=F.count("readable") > 0
    )
    return (
        union(get_manifest_states(fleet), edges, reverse_edges)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            state.alias("state"),
            joined(F.collect_set("ref_name")).alias("depends_on"),
            joined(F.collect_set("dependent")).alias("needed_by"),
            F.count("ref_name").alias("n_depends_on"),
            F.count("dependent").alias("n_needed_by"),
        )
        .where((F.col("state") == "ok") | (F.col("n_needed_by") > 0))
    )


def broken_snapshots(fleet: Fleet) -> DataFrame:
    """Find snapshots with a missing direct or transitive dependency, and report the nearest one."""
    reachable = reach(
        to_dependent_edges(get_dependency_edges(fleet)),
        as_seeds(find_missing_snapshots(fleet), "gone"),
    )
    return reachable.where(F.col("hops") > 0).select(
        *SERVER_KEY,
        F.col("node").alias("snapshot_name"),
        "hops",
        F.col("origin").alias("gone_name")
    )


def dependency_closure(fleet: Fleet) -> DataFrame:
    """Compute the transitive closure of the dependency graph, with shortest-path distances.

    Filter on `ancestor_name` to list the snapshots that would break if that ancestor were lost.
    """
    edges = to_ancestor_edges(get_dependency_edges(fleet))
    reachable = reach(
        edges, edges.select(*SERVER_KEY, "node", F.col("node").alias("tag"))
    )
    return reachable.where(F.col("hops") > 0).select(
        *SERVER_KEY,
        F.col("origin").alias("snapshot_name"),
        F.col("node").alias("ancestor_name"),
        "hops"
    )


def snapshot_families(fleet: Fleet) -> DataFrame:
    """Group readable snapshots that must be moved or deleted together, and report each group's size.

    A family is a connected component of the dependency graph, named after its oldest member.
    """
    snapshots = get_readable_snapshots(fleet).select(*SNAPSHOT_KEY)
    targets = snapshots.withColumnRenamed("snapshot_name", "ref_name")
    edges = among(get_dependency_edges(fleet), targets, [*SERVER_KEY, "ref_name"])
    undirected_edges = union(to_ancestor_edges(edges), to_dependent_edges(edges))
    members = reach(
        undirected_edges, as_seeds(snapshots, "family"), prefer="oldest"
    ).select(
        *SERVER_KEY,
        F.col("node").alias("snapshot_name"),
        F.col("origin").alias("family_name")
    )
    members = pin(members)
    family_key = [*SERVER_KEY, "family_name"]
    family_totals = (
        members.join(sum_stored_bytes(fleet), SNAPSHOT_KEY, "left")
        .groupBy(*family_key)
        .agg(
            F.count("*").alias("n_members"),
            F.zeroifnull(F.sum("repo_gz_size")).alias("family_gz_size"),
        )
    )
    return lookup_join(members, family_totals, family_key).select(
        *SNAPSHOT_KEY, "family_name", "n_members", "family_gz_size"
    )
