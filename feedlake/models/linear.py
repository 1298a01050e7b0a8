"""Fit a linear model with Spark ML and apply it as a plain column expression."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_score_column(
    estimator: Estimator,
    training_data: DataFrame,
    features: list[Column],
    label: Column,
) -> Column:
    """Fit a model and return ``intercept + weights . features``, for any DataFrame or stream with the same columns."""
    numeric_features = [feature.cast("double") for feature in features]
    model = estimator.fit(
        training_data.select(
            array_to_vector(F.array(numeric_features)).alias("features"),
            label.alias("label"),
        )
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(
            numeric_features, model.coefficients.toArray(), strict=True
        )
    )
    return sum(terms, F.lit(model.intercept))
