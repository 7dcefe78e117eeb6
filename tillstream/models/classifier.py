"""Helpers to train, save and apply a binary classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    lower,
    trim,
)

from tillstream.functions.values import finite_or_zero

_REGULARISATION = 0.01


def train(
    examples: DataFrame, features: Sequence[Column], label: Column, model_path: str
) -> None:
    """Fit a logistic regression on a boolean ``label`` and save it to a new path.

    One all-zero example per class acts as a prior. It keeps the fit well defined, and probabilities
    strictly between 0 and 1, when the training set is empty or has only one class.
    """
    observed = examples.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        _assemble_features([lit(0)] * len(features)),
        col("id").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(
        observed.union(prior)
    )
    model.save(model_path)


def with_probability(
    examples: DataFrame, features: Sequence[Column], model_path: str, output_col: str
) -> DataFrame:
    """Add the positive-class probability as ``output_col``, using the model at ``model_path``."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(examples.select("*", _assemble_features(features)))
    return scored.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def one_hot(col_name: str, categories: Sequence[str]) -> list[Column]:
    """One-hot encode a trimmed, lowercased column. Unknown values match no category."""
    return [lower(trim(col_name)) == category for category in categories]


def log_scale(col_name: str) -> Column:
    """Apply log1p to an amount or count to dampen outliers. Negative or missing values give 0."""
    return log1p(greatest(finite_or_zero(col_name), lit(0.0)))


def _assemble_features(features: Sequence[Column]) -> Column:
    numeric_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*numeric_cols)).alias("features")
