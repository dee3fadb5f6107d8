"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014), in O(log n) rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from reviewsieve.llm.frames import Workspace, with_group_totals


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component."""
    id_columns = edges.columns
    edges = edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = workspace.save(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = workspace.save(_small_star(workspace.save(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("down", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    neighbours = with_group_totals(
        symmetric_edges, ["node"], ["root"], least=(F.min, least("node", "root"))
    )
    larger_neighbours = neighbours.filter(col("root") > col("node"))
    return larger_neighbours.select(
        col("root").alias("node"), col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], ["root"], least=(F.min, "root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
