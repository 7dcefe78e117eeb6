"""Connected components of a graph of any size.

Each iteration is checkpointed to shared scratch storage, so losing an executor costs at most one
iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from tillstream.operators.windows import Measure, with_group_totals
from tillstream.sources.scratch import IterationStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component, given edges ``(a, b)``.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge count never increases, and
    even a long chain converges in about log n iterations.
    """
    checkpoints = IterationStore(edges.sparkSession)
    current_edges = checkpoints.advance(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoints.advance(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a`` > ``b``, dropping self-loops and duplicates."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return oriented.filter(col("a") != col("b")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["a"], {"lowest": Measure(F.min, least("a", "b"))}, "b"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("b", "a"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(col("b") > col("a"))
    return larger_neighbours.select(col("b").alias("a"), col("lowest").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(
            source_node.alias("a"), col("lowest").alias("b")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
