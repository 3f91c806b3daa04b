"""Graph reachability over each server's snapshots.

Edges never cross servers, so each server has an independent graph. Graphs with a low estimated cost
are searched in a single task after one shuffle. Larger graphs are processed with iterative joins.
"""

import logging
from collections import defaultdict, deque
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.keys import SERVER_KEY
from snapfleet.plans.joins import among, lookup_join, never_broadcast, not_among, union
from snapfleet.plans.scratch import pin

_log = logging.getLogger(__name__)

Preference = Literal["nearest", "oldest", "newest"]

# Maximum estimated search steps for processing a server's graph in a single task.
MAX_TASK_STEPS = 500_000

_LABEL_COLUMNS = ["server_id", "node", "tag", "origin", "hops"]
_LABEL_SCHEMA = "server_id bigint, node string, tag string, origin string, hops int"


def reach(
    links: DataFrame, seeds: DataFrame, prefer: Preference = "nearest"
) -> DataFrame:
    """Propagate each seed's tag to all nodes reachable from it.

    `links` is an edge list with `server_id`, `node` and `next_node`; `seeds` has `server_id`, `node` and `tag`.
    The result has one row per `node` and `tag` that reaches it, including the seeds. `origin`
    is the source seed selected by `prefer`, with distance ties broken by the oldest seed, and
    `hops` is the shortest path length from that seed. Cycles are supported.
    """
    graph = pin(
        union(
            links.select(*SERVER_KEY, "node", "next_node"),
            seeds.select(*SERVER_KEY, "node", "tag"),
        )
    )
    estimated_steps = F.count("next_node") * F.count_distinct("tag").cast(
        "double"
    ) + F.count("tag")
    large_servers = (
        graph.groupBy(*SERVER_KEY)
        .agg(estimated_steps.alias("steps"))
        .where(F.col("steps") > MAX_TASK_STEPS)
    )
    if large_servers.count() == 0:
        return _search_in_tasks(graph, prefer)
    _log.info(
        "some dependency graphs are too large for one task and are solved by joins"
    )
    return union(
        _search_in_tasks(not_among(graph, large_servers, SERVER_KEY), prefer),
        _search_by_joins(
            pin(among(graph, large_servers, SERVER_KEY).distinct()), prefer
        ),
    )


def _search_in_tasks(graph: DataFrame, prefer: Preference) -> DataFrame:
    def search_server_graph(server_graph: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        seeds_by_tag = defaultdict(set)
        columns = (
            python_values(server_graph[name]) for name in ("node", "next_node", "tag")
        )
        for node, next_node, tag in zip(*columns):
            if tag is None:
                adjacency[node].append(next_node)
            else:
                seeds_by_tag[tag].add(node)
        server_id = server_graph["server_id"][0].as_py()
        labels = [
            (server_id, node, tag, origin, hops)
            for tag, origins in seeds_by_tag.items()
            for node, (origin, hops) in _breadth_first_search(
                adjacency, origins, prefer
            ).items()
        ]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32()]
        return pa.Table.from_struct_array(
            pa.array(labels, pa.struct(zip(_LABEL_COLUMNS, types)))
        )

    return graph.groupBy(*SERVER_KEY).applyInArrow(search_server_graph, _LABEL_SCHEMA)


def _breadth_first_search(
    adjacency: dict[str, list[str]], origins: set[str], prefer: Preference
) -> dict[str, tuple[str, int]]:
    """Label nodes on first visit, using multi-source BFS for `nearest`, else one BFS per origin in preference order."""
    sorted_origins = sorted(origins, reverse=prefer == "newest")
    visited = {}
    for origin_batch in (
        [sorted_origins]
        if prefer == "nearest"
        else [[origin] for origin in sorted_origins]
    ):
        queue = deque((origin, origin, 0) for origin in origin_batch)
        while queue:
            node, origin, hops = queue.popleft()
            if node not in visited:
                visited[node] = (origin, hops)
                queue.extend(
                    (next_node, origin, hops + 1) for next_node in adjacency[node]
                )
    return visited


def _search_by_joins(graph: DataFrame, prefer: Preference) -> DataFrame:
    """Propagate labels along edges with iterative joins until they converge.

    Labels also follow a few shortcut edges per node that double in length each iteration (pointer
    jumping), so a long chain converges in a logarithmic number of iterations using linear space.
    Each shortcut represents an existing path of length `span`, so shortcuts do not affect the result.
    """
    node_key = [*SERVER_KEY, "node"]
    links = graph.where(F.col("tag").isNull()).select(
        *node_key, "next_node", F.lit(1).alias("span")
    )
    shortcuts = initial_shortcuts = pin(_initial_shortcuts(links))
    labels = graph.where(F.col("tag").isNotNull()).select(
        *node_key, "tag", F.col("node").alias("origin"), F.lit(0).alias("hops")
    )
    while True:
        labeled_links = union(links, shortcuts).join(never_broadcast(labels), node_key)
        propagated_labels = labeled_links.select(
            *SERVER_KEY,
            F.col("next_node").alias("node"),
            "tag",
            "origin",
            (F.col("hops") + F.col("span")).alias("hops"),
            F.lit(True).alias("improved"),
        )
        candidate_labels = union(
            labels.withColumn("improved", F.lit(False)), propagated_labels
        )
        best_labels = candidate_labels.groupBy(*node_key, "tag").agg(
            _best_label(prefer).alias("best")
        )
        best_labels = pin(best_labels.select(*node_key, "tag", "best.*"))
        labels = best_labels.select(*_LABEL_COLUMNS)
        if best_labels.where("improved").isEmpty():
            return labels
        shortcuts = pin(_doubled(shortcuts))
        if shortcuts.isEmpty():
            shortcuts = initial_shortcuts


def _best_label(prefer: Preference) -> Column:
    """Return an aggregate that selects the preferred label. Ties keep the existing label to ensure convergence."""
    label = F.struct("origin", "hops", "improved")
    if prefer == "newest":
        return F.max_by(label, F.struct("origin", -F.col("hops"), ~F.col("improved")))
    return F.min_by(
        label, F.struct("hops", "origin", "improved") if prefer == "nearest" else label
    )


def _initial_shortcuts(links: DataFrame) -> DataFrame:
    """Select, per direction, the edges between each node and the oldest and newest of its older neighbors.

    Each node has one older endpoint per `kind`, so the shortcuts of each kind form a forest and
    their count does not grow when their length is doubled.
    """
    older_node = F.least("node", "next_node")
    newer_node = F.greatest("node", "next_node")
    is_forward = F.col("forward")
    return (
        links.where(older_node != newer_node)
        .groupBy(
            *SERVER_KEY,
            newer_node.alias("newer"),
            (F.col("node") == older_node).alias("forward"),
        )
        .agg(F.array(F.min(older_node), F.max(older_node)).alias("ends"))
        .select("*", F.posexplode("ends").alias("end", "older"))
        .select(
            *SERVER_KEY,
            F.concat_ws(" ", "forward", "end").alias("kind"),
            F.when(is_forward, F.col("older")).otherwise(F.col("newer")).alias("node"),
            F.when(is_forward, F.col("newer"))
            .otherwise(F.col("older"))
            .alias("next_node"),
            F.lit(1).alias("span"),
        )
    )


def _doubled(shortcuts: DataFrame) -> DataFrame:
    """Double the shortcut length by self-joining consecutive shortcuts of the same kind."""
    first_half = shortcuts.toDF(*SERVER_KEY, "kind", "start", "node", "first_span")
    total_span = (F.col("first_span") + F.col("span")).alias("span")
    pairs = lookup_join(first_half, shortcuts, [*SERVER_KEY, "kind", "node"])
    return pairs.select(
        *SERVER_KEY, "kind", F.col("start").alias("node"), "next_node", total_span
    )
