"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.plans.joins import lookup_join
from snapfleet.plans.scratch import pin


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column numeric edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration uses two aggregations and two joins, so no task holds a
    node's adjacency list. The number of iterations is roughly logarithmic in the longest path length.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        edges = pin(edges.where("node <> root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf = 1 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("root", "least"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
