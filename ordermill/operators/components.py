"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the graph's diameter, and the number of edges never grows. The
neighbours of a high-degree node are never collected into one task: they are processed by an
aggregation and by joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_totals
from ordermill.workspace import materialize, release


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    edges = raw_edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = _contract(edges)
    while not edges.where("moved").isEmpty():
        previous_edges, edges = edges, _contract(edges)
        release(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract(edges: DataFrame) -> DataFrame:
    return materialize(_small_star(_large_star(edges)), "stars")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_totals(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    is_reconnected = F.col("low") != F.col("lowest")
    new_high = F.when(is_reconnected, F.col("low")).otherwise(F.col("high"))
    return (
        join_totals(edges, _find_min_neighbours(edges), "high")
        .groupBy(new_high.alias("new_high"), "lowest")
        .agg(F.bool_or(F.col("moved") | is_reconnected))
        .toDF("high", "low", "moved")
    )
