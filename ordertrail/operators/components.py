"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves every path length. Adjacency lists are never materialized: each step is a ``min``
aggregate and a join, so a node with millions of neighbours does not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ordertrail.operators.joins import lookup_join, salted_lookup_join
from ordertrail.sources.scratch import RollingCheckpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    checkpoint = RollingCheckpoint(edges.sparkSession, "components")
    current_edges = checkpoint.stage(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.stage(_small_star(_large_star(current_edges)))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_col, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = salted_lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("high")
    )
    return degrees.filter("high = 1 AND links > 1").isEmpty()
