"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from barflow.llm.joins import lookup_join
from barflow.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component``: the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. A path graph needs O(log n) iterations. Only minima are aggregated and joins are salted, so no
    single task receives all the neighbours of a high-degree node. The result is backed by a table in ``scratch``.
    """
    graph = scratch.store(_canonicalize_edges(edges))
    while not _is_star_forest(graph):
        graph = scratch.store(_large_star(graph, scratch), graph)
        graph = scratch.store(_small_star(graph, scratch), graph)
    roots = graph.select("parent").distinct()
    return graph.union(roots.select(col("parent").alias("child"), "parent")).toDF(
        "node", "component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where(col("one") != col("other"))
    return pairs.select(
        greatest("one", "other").alias("child"), least("one", "other").alias("parent")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "child")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return (
        node_stats.where((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _with_min_neighbor(
    edges: DataFrame, neighbors: DataFrame, scratch: Scratch
) -> DataFrame:
    min_neighbors = scratch.store(
        edges.groupBy(col("child").alias("node")).agg(F.min("parent").alias("least"))
    )
    return lookup_join(
        neighbors.toDF("node", "neighbour"),
        min_neighbors,
        ["node"],
        col("neighbour"),
        "left",
    )


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbors = _with_min_neighbor(edges, edges.select("parent", "child"), scratch)
    return _canonicalize_edges(neighbors.select("neighbour", coalesce("least", "node")))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return _canonicalize_edges(
        _with_min_neighbor(edges, edges, scratch).select(child, "least")
    )
