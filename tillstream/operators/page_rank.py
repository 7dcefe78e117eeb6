"""PageRank over a weighted, directed graph of any size.

The scores are proportional to the solution of ``rank = 1 + inflow(rank)``, where every edge
contributes a damped fraction of its source's rank. Each iteration joins the ranks to the edges and
sums the contributions by target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, monotonically_increasing_id, when

from tillstream.sources.scratch import IterationStore, materialize

_ITERATIONS_PER_CHECKPOINT = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``node``, ``out_weight`` and ``score`` from edges ``(source, target, weight)``.

    Edges must be distinct, and every node must appear as a source. Give dangling nodes a null
    target and weight 0. The scores sum to 1, and their L1 error is at most ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("out_weight"))
        .withColumn("id", monotonically_increasing_id())
    )
    damped_weight = damping * col("weight") / col("out_weight")
    links = (
        edges.filter(col("weight") > 0)
        .join(nodes.toDF("source", "out_weight", "from_id"), "source")
        .join(
            nodes.select(col("node").alias("target"), col("id").alias("to_id")),
            "target",
        )
        .select("from_id", "to_id", damped_weight.alias("share"))
    )
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    links = materialize(links.union(nodes.select("id", "id", lit(0.0))))
    reset_prob = when(col("out_weight") > 0, 1 - damping).otherwise(1.0).alias("kept")
    # The error contracts by this factor per checkpoint, so the change bounds the remaining error.
    contraction = damping**_ITERATIONS_PER_CHECKPOINT
    threshold = tolerance / 2 * (1 - contraction)
    return nodes.join(
        _run_power_iteration(nodes.select("id", reset_prob), links, threshold), "id"
    ).drop("id")


def _run_power_iteration(
    nodes: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Compute ``id`` and ``score`` by power iteration, checkpointing to scratch periodically.

    ``kept`` is the fraction of a node's rank that it does not propagate. At convergence, the
    retained rank sums to the number of nodes. Rescaling to that total after each checkpoint
    removes the slowest-decaying error component.
    """
    checkpoints = IterationStore(nodes.sparkSession)
    rank = col("rank")
    previous_ranks = nodes.withColumn("before", lit(1.0))
    while True:
        ranks = previous_ranks.select("id", "before")
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            ranks = (
                links.join(ranks.toDF("from_id", "rank"), "from_id")
                .groupBy(col("to_id").alias("id"))
                .agg((1 + F.sum(col("share") * rank)).alias("rank"))
            )
        ranks = checkpoints.advance(ranks.join(previous_ranks, "id"))
        total_rank, l1_delta, mean_retained = ranks.agg(
            F.sum(rank), F.sum(F.abs(rank - col("before"))), avg(rank * col("kept"))
        ).first()
        if not total_rank or l1_delta <= threshold * total_rank:
            return ranks.select("id", (rank / total_rank).alias("score"))
        previous_ranks = ranks.select(
            "id", "kept", (rank / mean_retained).alias("before")
        )
