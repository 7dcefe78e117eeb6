"""Exact co-occurrence counts for frequent item pairs in baskets of any size.

Pair generation is quadratic in basket size, so it is pruned for large baskets. A pair matters only
if it also occurs in a second basket. If that basket is small, it generates the pair and the large
basket only needs a lookup. Otherwise both items occur in at least two large baskets, and only such
items are paired within a large basket. Arrays are limited to roughly ``block_size`` items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillstream.operators.windows import Measure, with_group_totals
from tillstream.session import get_shuffle_partitions
from tillstream.sources.scratch import materialize

BLOCK_SIZE = 128


def frequent_pairs(basket_items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find the item pairs that occur in at least two baskets, given ``(basket, item)`` rows.

    Returns ``item_a`` < ``item_b``, the basket counts for the pair (``both``) and for each item
    (``with_a``, ``with_b``), and the total number of ``baskets``.
    """
    with_basket_size = with_group_totals(
        basket_items.distinct(), ["basket"], {"size": Measure(F.sum, lit(1))}, "item"
    )
    members = materialize(with_basket_size)
    is_large = col("size") > block_size
    only_large_basket = when(
        count_if(is_large) == 1, F.max(when(is_large, col("basket")))
    )
    frequent_items = materialize(
        members.groupBy("item")
        .agg(count("*").alias("support"), only_large_basket.alias("home"))
        .filter(col("support") > 1)
    )

    items_to_pair = members.join(frequent_items, "item").filter(
        ~is_large | isnull("home")
    )
    pair_counts = (
        _pairs_by_block(items_to_pair, block_size)
        .groupBy(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
        .agg(count("*").alias("listed"))
        .join(frequent_items.toDF("item_a", "with_a", "home_a"), "item_a")
        .join(frequent_items.toDF("item_b", "with_b", "home_b"), "item_b")
    )

    # An item in exactly one large basket (``home``) was not paired there, so look up the other
    # item in that basket. No other large basket can contain the pair.
    lookup_pairs = pair_counts.withColumns(
        {
            "basket": coalesce("home_a", "home_b"),
            "item": when(isnull("home_a"), col("item_a")).otherwise(col("item_b")),
        }
    )
    pair_support = col("listed") + isnotnull("size").cast("int")
    basket_count = members.agg(count_distinct("basket")).scalar().alias("baskets")
    return (
        lookup_pairs.join(members.filter(is_large), ["basket", "item"], "left")
        .filter(pair_support > 1)
        .select(
            "item_a",
            "item_b",
            pair_support.alias("both"),
            "with_a",
            "with_b",
            basket_count,
        )
    )


def _pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    """Generate each item pair ``(x, y)`` once per basket.

    Large baskets are split into blocks so that block pairs can be distributed across tasks.
    """
    block_count = ceil(col("size") / block_size)
    blocks = members.groupBy(
        "basket",
        block_count.alias("block_count"),
        pmod(xxhash64("item"), block_count).alias("block"),
    ).agg(collect_list("item").alias("items"))

    intra_block_pairs = blocks.select(
        "items", posexplode("items").alias("position", "x")
    ).select("x", explode(F.slice("items", 1, col("position"))).alias("y"))

    large_basket_blocks = blocks.filter(col("block_count") > 1)
    earlier_blocks = explode(sequence(lit(0), col("block") - 1))
    cross_block_pairs = (
        large_basket_blocks.filter(col("block") > 0)
        .select(
            "basket", col("items").alias("later_items"), earlier_blocks.alias("block")
        )
        .join(large_basket_blocks, ["basket", "block"])
        # Pin the partition count, or AQE would coalesce these few high-fan-out rows into one task.
        .repartition(
            get_shuffle_partitions(members.sparkSession), "items", "later_items"
        )
        .select("items", explode("later_items").alias("x"))
        .select("x", explode("items").alias("y"))
    )
    return intra_block_pairs.union(cross_block_pairs)
