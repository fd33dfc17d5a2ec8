"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never grows, and a path of length n converges in about log(n) iterations. Adjacency lists
are never collected: each step aggregates a minimum per node and joins it back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.operators.skew import find_hot_keys, can_broadcast, salted_join
from orderlift.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``.

    A component is identified by its smallest node.
    """
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    links = materialize(oriented_edges.distinct())
    while not _is_star_forest(links):
        links = materialize(_star_steps(links))
    roots = links.select(F.col("low").alias("high"), "low").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _star_steps(links: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges directed from high to low."""
    is_broadcastable = can_broadcast(links)

    def with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
        """Add ``floor``, the minimum of the given endpoint's smaller neighbours, to each edge."""
        min_neighbours = (
            edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "floor")
        )
        if is_broadcastable:
            # Safe to broadcast: min_neighbours has no more rows than links.
            return edges.join(F.broadcast(min_neighbours), endpoint_col, "left")
        # The large-star step leaves "high" unchanged, so the materialized links can be used to
        # detect skew for both joins.
        hot_keys = find_hot_keys(links, [endpoint_col])
        return salted_join(
            edges,
            min_neighbours,
            [endpoint_col],
            "left",
            hot_left=hot_keys,
            spread_by=["high", "low"],
        )

    large_star = with_min_neighbour(links, "low").select(
        "high", F.coalesce("floor", "low").alias("low")
    )
    new_high = F.when(F.col("low") == F.col("floor"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_min_neighbour(large_star, "high")
        .select(new_high, "floor")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()
