"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with
the logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.workspace import checkpoint


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for the linked nodes.

    Each component is identified by its smallest node, which has no row of its own in the result.
    """
    endpoints = f"{src_col}, {dst_col}"
    edges = checkpoint(
        links.selectExpr(f"greatest({endpoints}) AS high", f"least({endpoints}) AS low")
        .filter("high <> low")
        .distinct()
    )
    # Every lookup table below has at most one node pair per edge endpoint, so one size check covers them all.
    can_broadcast = fits_broadcast(_symmetrize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges.selectExpr("high AS node", "low AS component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_nodes = (
        _symmetrize_edges(edges)
        .groupBy(expr("node AS low"))
        .agg(expr("min(least(node, neighbour)) AS smallest"))
    )
    return (
        lookup_join(edges, min_nodes, ["low"], small=can_broadcast)
        .selectExpr("high", "smallest AS low")
        .distinct()
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, min_nodes, ["high"], small=can_broadcast)
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter("degree > 1 AND smallest < node").isEmpty()
