"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens long paths geometrically and never exceeds the initial number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.joins import lookup_join
from tapeworks.sources.folders import materialize


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-isolated node; ``root`` is its component's minimum."""
    edges_df = pairs_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    roots_df = (
        edges_df.select("low").distinct().selectExpr("low AS node", "low AS root")
    )
    return edges_df.selectExpr("high AS node", "low AS root").unionByName(roots_df)


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return nodes_df.filter("tangled").isEmpty()
