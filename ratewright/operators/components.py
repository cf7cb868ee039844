"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
polylogarithmic number of iterations regardless of graph diameter, and never grows the edge set.
Neighbours are aggregated with ``min`` and joined back, so the adjacency list of a high-degree node
is never collected in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from ratewright.operators.frames import join_aggregate
from ratewright.scratch import create_scratch_folder, store_in


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its connected component.

    Edges are undirected. Roots and isolated nodes are omitted. Nodes may be of any orderable type.
    """
    spark = edges.sparkSession
    folder = create_scratch_folder(spark, "components")
    current_edges = store_in(folder, _orient_edges(edges, col(src_col), col(dst_col)))
    while not _is_star_forest(current_edges):
        previous_folder = folder
        folder = create_scratch_folder(spark, "components")
        current_edges = store_in(folder, _small_star(_large_star(current_edges)))
        previous_folder.remove()
    return current_edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_aggregate(edges, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", least("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_aggregate(edges, _min_neighbours(edges), ["node"])
    return _orient_edges(joined_df, src, col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
