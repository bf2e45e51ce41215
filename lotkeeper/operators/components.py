"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, its component's lowest id."""
    src, dst = edge_list.columns
    oriented = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), like=edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's minimum neighbour, if lower."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = look_up(edges, min_neighbours, spread_by="node", on="root")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = look_up(edges, min_neighbours, spread_by="root", on="node", like=like)
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, up)")
    degrees = endpoints.groupBy("id").agg(
        F.max("up").alias("up"), count("*").alias("edges")
    )
    return degrees.filter("up = 1 AND edges > 1").isEmpty()
