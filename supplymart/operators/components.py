"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import IterationCheckpointer


def find_connected_components(
    raw_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots and isolated nodes get no row.

    The number of iterations is logarithmic in the length of the longest path. Each step is an aggregation and a join
    that never collects adjacency lists, so high-degree nodes are safe. No step increases the number of edges.
    """
    edges = raw_edges.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_large_star(edges))
        edges = checkpointer.advance(_small_star(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, parents, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew_aware_join(edges, _min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("is_high")
    )
    return degrees.filter(F.col("is_high") & (F.col("edges") > 1)).isEmpty()
