"""User segmentation by clustering on login, browsing, cart and payment activity."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, lit, log1p

from tillstream.functions.values import is_event_type
from tillstream.operators.repeats import drop_exact_duplicates
from tillstream.schema import (
    ADD_TO_CART,
    CHECKOUT,
    LOGIN,
    PAYMENT_FAILURE,
    PAYMENT_SUCCESS,
    PRODUCT_VIEW,
)
from tillstream.sources.scratch import materialize

COUNTED_TYPES = {
    "login_count": LOGIN,
    "view_count": PRODUCT_VIEW,
    "cart_add_count": ADD_TO_CART,
    "checkout_count": CHECKOUT,
    "payment_count": PAYMENT_SUCCESS,
    "failure_count": PAYMENT_FAILURE,
}


def segment_users(
    events: DataFrame, model_path: str, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Return each user's segment and counts by event type, and save the model to a new path.

    K-means runs on log-scaled counts so that a bot doesn't form its own cluster by volume alone.
    Users with identical counts are collapsed into one weighted point. The model is fitted with
    ``starts`` random initialisations, and the one with the lowest training cost is kept.
    """
    users = materialize(
        drop_exact_duplicates(events, "user_id", "event_type")
        .groupBy("user_id")
        .agg(
            *[
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in COUNTED_TYPES.items()
            ]
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    features = array_to_vector(array(*map(log1p, COUNTED_TYPES)))
    points = materialize(users.groupBy(*COUNTED_TYPES).count()).withColumn(
        "features", features
    )

    @inheritable_thread_target(events.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        k_means = KMeans(k=segments, seed=seed, weightCol="count", solver="row")
        return k_means.setPredictionCol("segment").fit(points)

    with ThreadPoolExecutor(starts) as pool:
        model = min(
            pool.map(fit, range(starts)), key=lambda fitted: fitted.summary.trainingCost
        )
    model.save(model_path)
    return model.transform(users.withColumn("features", features)).drop("features")
