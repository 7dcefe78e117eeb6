"""Product recommendations from an item-based nearest-neighbour model.

Similarity is based on direct transitions between products, which generates one pair per
interaction instead of all pairs of a user's products. A product's score for a user is its summed
similarity to the products the user has seen, plus a small popularity term.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    xxhash64,
)

from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.ranking import top_per_group
from tillstream.operators.windows import (
    NUM_SALTS,
    Measure,
    with_next_row,
    with_running_totals,
)
from tillstream.schema import ADD_TO_CART, PRODUCT_VIEW
from tillstream.session import get_shuffle_partitions
from tillstream.sources.scratch import materialize

_POPULARITY_WEIGHT = 1e-3


def recommend(
    events: DataFrame, cutoff: datetime, places: int = 10, neighbours: int = 30
) -> DataFrame:
    """Return the top ``places`` products unseen as of ``cutoff`` for each user active before it.

    ``neighbours`` is the k in k-NN. The ranking is exact over the whole catalogue: products that
    are not neighbours of a seen product are scored by popularity alone, so only the ``places + n``
    most popular need to be considered, where n is the number of products the user has seen.
    """
    interactions = events.filter(
        is_event_type(PRODUCT_VIEW, ADD_TO_CART)
        & is_non_empty("product_id")
        & (col("timestamp") < cutoff)
    ).select("user_id", "timestamp", "product_id")
    user_products = materialize(interactions.drop("timestamp").distinct())
    products = materialize(_rank_by_popularity(user_products))
    similarities = materialize(_nearest_neighbours(interactions, products, neighbours))

    # Use the rank as a surrogate product key, as it is cheaper to group and sort than the id.
    ranks = products.select("product_id", "rank")
    seen = user_products.join(ranks, "product_id").drop("product_id")
    # Partition by user so candidates need no shuffle when the model is small enough to broadcast.
    seen = seen.repartition(get_shuffle_partitions(events.sparkSession), "user_id")

    similar_candidates = seen.join(similarities, "rank").select(
        "user_id", col("neighbour").alias("rank"), "similarity"
    )
    max_rank = least(count("*") + places, lit(products.count()))
    popular_candidates = seen.groupBy("user_id").agg(
        explode(sequence(lit(1), max_rank)).alias("rank")
    )
    score = coalesce(F.sum("similarity"), lit(0.0)) + _POPULARITY_WEIGHT / col("rank")
    unseen = (
        similar_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(seen.withColumn("was_seen", lit(True)), allowMissingColumns=True)
        .groupBy("user_id", "rank")
        .agg(score.alias("score"), F.max("was_seen").alias("was_seen"))
        .filter(isnull("was_seen"))
    )
    top_products = top_per_group(
        unseen, ["user_id"], [desc("score"), asc("rank")], places
    )
    return top_products.join(ranks, "rank").select(
        "user_id", "place", "product_id", "score"
    )


def _rank_by_popularity(user_products: DataFrame) -> DataFrame:
    """Count ``users`` per product and assign a unique, 1-based ``rank`` by descending count."""
    # Salt by product hash to spread the long tail of equally popular products over many slices.
    salted_key = struct(-col("users"), pmod(xxhash64("product_id"), lit(NUM_SALTS)))
    user_counts = (
        user_products.groupBy("product_id")
        .agg(count("*").alias("users"))
        .withColumn("order", struct(salted_key, "product_id"))
    )
    measures = {"rank": Measure(F.sum, lit(1))}
    return with_running_totals(user_counts, [], measures, "order", salted_key).drop(
        "order"
    )


def _nearest_neighbours(
    interactions: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Map each product's ``rank`` to the ranks of its ``k`` most similar ones, as ``neighbour``.

    Similarity is the fraction of the product's users with a transition between the two. Counting
    distinct users instead of transitions means a bot contributes at most once per pair.
    """
    transitions = (
        with_next_row(
            interactions.distinct(), ["user_id"], ["product_id"], ["product_id"]
        )
        .select(
            "user_id", col("product_id").alias("a"), col("next.product_id").alias("b")
        )
        .filter(col("a") != col("b"))
    )
    pairs = transitions.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).agg(count_distinct("user_id").alias("movers"))
    symmetric_pairs = pairs.select(stack(lit(2), "a", "b", "b", "a"), "movers")
    scored = (
        symmetric_pairs.toDF("product_id", "other", "movers")
        .join(products, "product_id")
        .join(products.select("product_id", "rank").toDF("other", "neighbour"), "other")
        .select("rank", "neighbour", expr("movers / users").alias("similarity"))
    )
    order = [desc("similarity"), asc("neighbour")]
    return top_per_group(scored, ["rank"], order, k).drop("place")
