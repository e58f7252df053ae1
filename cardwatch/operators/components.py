"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in path length, and the edge count never increases. Each step is a per-node
min aggregation and a join, so a node's neighbours are never collected into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    The roots themselves are omitted from the result.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = materialize(oriented_edges.distinct(), "edges")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "edges")
    return current_edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence in a single aggregation: every node with a lower neighbour must have degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS moves"))
        .where("moves")
        .isEmpty()
    )


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    return skew_join(edges, _lowest_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = skew_join(edges, _lowest_neighbours(edges, "high"), "high", "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
