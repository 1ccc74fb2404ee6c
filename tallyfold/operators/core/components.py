"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count, adjacency lists are never collected, and the number of iterations grows with the
logarithm of a component's size, not with its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.joins import find_hot_keys, join_salted
from tallyfold.workspace import materialize, release_scratch_tables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` of a two-column edge list with its component's minimum node as ``root``."""
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.select(
            F.greatest(*pairs).alias("node"), F.least(*pairs).alias("neighbour")
        ).distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = _symmetrize_edges(edges)
        hot_keys = find_hot_keys(symmetric_edges, ["node"])
        previous_edges = edges
        edges = materialize(
            _small_star(_large_star(symmetric_edges, hot_keys), hot_keys)
        )
        release_scratch_tables(previous_edges)
    return edges.union(edges.select("neighbour", "neighbour").distinct()).toDF(
        "node", "root"
    )


def _large_star(symmetric_edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_salted(
        symmetric_edges.filter("neighbour > node"),
        _min_neighbours(symmetric_edges),
        ["node"],
        hot_keys,
    )
    return joined.select("neighbour", F.least("node", "lowest")).toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(
        F.col("neighbour") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    joined = join_salted(edges, _min_neighbours(edges), ["node"], hot_keys)
    return joined.select(source_node, "lowest").toDF("node", "neighbour").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").count() == 0
