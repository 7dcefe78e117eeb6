"""Product analytics: searches, views, cart additions and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)

from tillstream.functions.event_time import utc_week
from tillstream.functions.values import (
    added_units,
    is_finite,
    is_event_type,
    is_non_empty,
)
from tillstream.operators.baskets import frequent_pairs
from tillstream.operators.page_rank import page_rank
from tillstream.operators.ranking import top_overall, top_per_group
from tillstream.operators.repeats import first_sends, drop_exact_duplicates
from tillstream.operators.windows import time_slice, with_next_row
from tillstream.schema import ADD_TO_CART, PRODUCT_VIEW


def product_performance(events: DataFrame) -> DataFrame:
    """Return each product's most viewed category and deduplicated view, viewer and cart counts."""
    is_view = is_event_type(PRODUCT_VIEW)
    product_events = events.filter(
        is_event_type(PRODUCT_VIEW, ADD_TO_CART) & is_non_empty("product_id")
    )
    viewed_category = when(is_view & is_non_empty("category"), col("category"))
    category_counts = (
        drop_exact_duplicates(
            product_events, "product_id", "event_type", "category", "quantity"
        )
        .groupBy("product_id", viewed_category.alias("category"))
        .agg(
            count_if(is_view).alias("views"),
            count_if(~is_view).alias("cart_adds"),
            F.sum(added_units()).alias("units"),
        )
    )
    viewers = product_events.filter(is_view).select("product_id", "user_id").distinct()
    category_sort_key = when(isnotnull("category"), struct(-col("views"), "category"))
    return (
        category_counts.unionByName(viewers, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            min_by("category", category_sort_key).alias("category"),
            F.sum("views").alias("view_count"),
            count("user_id").alias("viewer_count"),
            F.sum("cart_adds").alias("cart_add_count"),
            F.sum("units").alias("units"),
        )
        .withColumn("cart_rate", try_divide("cart_add_count", "view_count"))
    )


def top_products(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by distinct viewers for each week and category."""
    viewer_counts = (
        events.filter(
            is_event_type(PRODUCT_VIEW)
            & is_non_empty("product_id")
            & is_non_empty("category")
        )
        .groupBy(utc_week("timestamp").alias("week_start"), "category", "product_id")
        .agg(count_distinct("user_id").alias("viewer_count"))
    )
    sort_order = [desc("viewer_count"), asc("product_id")]
    return top_per_group(
        viewer_counts, ["week_start", "category"], sort_order, places
    ).select("week_start", "category", "place", "product_id", "viewer_count")


def top_search_terms(messages: DataFrame, places: int = 100) -> DataFrame:
    """Return the top ``places`` trimmed, lowercased search terms by distinct product viewers."""
    term_stats = (
        first_sends(messages, "search_query", "duration_seconds", types=[PRODUCT_VIEW])
        .withColumn("term", lower(trim("search_query")))
        .filter(is_non_empty("term"))
        .groupBy("term")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("view_count"),
            avg("duration_seconds").alias("mean_duration_seconds"),
        )
    )
    sort_order = [desc("user_count"), desc("view_count"), asc("term")]
    return top_overall(term_stats, sort_order, places).select(
        "place", *term_stats.columns
    )


def price_history(events: DataFrame) -> DataFrame:
    """Derive each product's price validity intervals from its cart additions.

    Intervals are first built within time buckets. Only those at a bucket boundary can extend into
    another bucket, so only those go through the window partitioned by product alone.
    """
    has_valid_price = is_finite("price") & (col("price") > 0)
    observations = (
        events.filter(
            is_event_type(ADD_TO_CART) & is_non_empty("product_id") & has_valid_price
        )
        .groupBy("product_id", col("timestamp").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumns(
            {
                "valid_to": lit(None).cast("timestamp"),
                "observation_count": lit(1),
                "slice": time_slice("valid_from"),
            }
        )
    )
    bucket_intervals = _merge_price_intervals(observations, ["product_id", "slice"])
    is_boundary = (col("period") == 1) | isnull("valid_to")
    merged_intervals = _merge_price_intervals(
        bucket_intervals.filter(is_boundary), ["product_id"]
    )
    columns = ["product_id", "valid_from", "valid_to", "price", "observation_count"]
    return (
        bucket_intervals.filter(~is_boundary)
        .select(*columns)
        .union(merged_intervals.select(*columns))
    )


def _merge_price_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each open interval with the next if prices match, or close it when the next starts."""
    window_spec = Window.partitionBy(*keys).orderBy("valid_from")
    open_interval_price = when(isnull("valid_to"), col("price"))
    flagged_intervals = intervals.withColumns(
        {
            "starts_period": ~col("price").eqNullSafe(
                lag(open_interval_price).over(window_spec)
            ),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window_spec)),
        }
    )
    return (
        flagged_intervals.withColumn(
            "period", count_if("starts_period").over(window_spec)
        )
        .groupBy(*keys, "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observation_count").alias("observation_count"),
        )
    )


def carted_together(events: DataFrame) -> DataFrame:
    """Return product pairs carted together in at least two sessions, with confidence and lift."""
    basket_items = events.filter(
        is_event_type(ADD_TO_CART)
        & is_non_empty("session_id")
        & is_non_empty("product_id")
    ).select(col("session_id").alias("basket"), col("product_id").alias("item"))
    confidence = col("both") / col("with_a")
    return frequent_pairs(basket_items).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("both").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (col("with_b") / col("baskets"))).alias("lift"),
    )


def navigation_rank(events: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank in the product page transition graph."""
    views = (
        events.filter(
            is_event_type(PRODUCT_VIEW)
            & is_non_empty("session_id")
            & is_non_empty("product_id")
        )
        .select("session_id", "timestamp", "product_id")
        .distinct()
    )
    transitions = with_next_row(
        views, ["session_id"], ["product_id"], ["product_id"]
    ).select(
        col("product_id").alias("source"),
        nullif("next.product_id", "product_id").alias("target"),
    )
    edges = transitions.groupBy("source", "target").agg(count("target").alias("weight"))
    return page_rank(edges).withColumnRenamed("node", "product_id")
