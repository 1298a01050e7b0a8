"""Forecast a post's likes from its first observation."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.posts import view_count
from feedlake.functions.records import catalogue_fields, first_stored, last_stored
from feedlake.functions.times import as_utc, epoch_seconds, micros, micros_between
from feedlake.models.linear import fit_score_column
from feedlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_HORIZON = timedelta(hours=1)

# Knots of the piecewise linear growth curve, as post age in log seconds: from about a minute to about two weeks.
AGE_KNOTS = (4, 6, 8, 9, 10, 11, 12, 14)

# Like counts are bounded by the maximum 64-bit integer, which is about e**43.
_MAX_LOG_LIKES = 43.0


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out posts, with the model and baseline RMSE of ``ln(1 + likes)``."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def build_examples(catalogue: DataFrame) -> DataFrame:
    """Return each original post's ``first`` and ``last`` observations, if they are at least ``MIN_HORIZON`` apart."""
    valid_rows = catalogue.filter(
        F.col("created_at").isNotNull()
        & (F.col("tweet_data.metadata.favorite_count") >= 0)
        & (F.col("tweet_data.publish_timestamp") > 0)
        & ~F.array_contains("tweet_data.tags", "retweet").eqNullSafe(True)
    )
    first = F.struct(
        catalogue_fields(
            "created_at",
            "favorite_count",
            "publish_timestamp",
            "views",
            "retweet_count",
        )
    )
    last = F.struct(catalogue_fields("created_at", "favorite_count"))
    return (
        valid_rows.groupBy("tweet_id")
        .agg(first_stored(first).alias("first"), last_stored(last).alias("last"))
        .filter(
            micros_between("first.created_at", "last.created_at") >= micros(MIN_HORIZON)
        )
    )


def _log_count(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _build_features() -> list[Column]:
    """Build piecewise linear age features for both observations, and engagement features for the first."""
    first = F.col("first")
    log_likes = _log_count(F.col("first.favorite_count"))
    first_log_age, last_log_age = (
        _log_count(
            epoch_seconds(f"{observation}.created_at") - first["publish_timestamp"]
        )
        for observation in ("first", "last")
    )
    age_features = [
        F.least(log_age, F.lit(knot))
        for log_age in (first_log_age, last_log_age)
        for knot in AGE_KNOTS
    ]
    log_age_delta = F.least(last_log_age, F.lit(AGE_KNOTS[-1])) - F.least(
        first_log_age, F.lit(AGE_KNOTS[-1])
    )
    views = view_count(first["views"])
    engagement_features = [
        log_likes,
        F.exp(-log_likes),
        F.exp(-log_likes) * log_age_delta,
        _log_count(first["retweet_count"]),
        F.when(views.isNotNull(), _log_count(views) - log_likes).otherwise(0),
        views.isNull(),
    ]
    return age_features + engagement_features


def forecast_likes(catalogue: DataFrame, cutoff: datetime) -> Forecast:
    """Fit log growth on posts last seen before ``cutoff``, and predict likes for posts first seen at or after it.

    The baseline assumes no growth after the first observation. It is also the fallback when there is no training data.
    """
    is_training = F.col("last.created_at") < F.lit(as_utc(cutoff))
    examples, counts = materialize_with_metrics(
        build_examples(catalogue), training=F.count_if(is_training)
    )
    first_log_likes = F.log1p("first.favorite_count")
    last_log_likes = F.log1p("last.favorite_count")
    log_growth = F.lit(0.0)
    if counts["training"]:
        estimator = LinearRegression(solver="normal", regParam=0.003)
        log_growth = fit_score_column(
            estimator,
            examples.filter(is_training),
            _build_features(),
            last_log_likes - first_log_likes,
        )

    predicted_log_likes = F.least(
        F.greatest(first_log_likes + log_growth, F.lit(0.0)), F.lit(_MAX_LOG_LIKES)
    )
    scored = examples.filter(F.col("first.created_at") >= F.lit(as_utc(cutoff))).select(
        "tweet_id",
        F.col("first.favorite_count").alias("first_likes"),
        F.col("last.favorite_count").alias("actual_likes"),
        F.expm1(predicted_log_likes).alias("predicted_likes"),
    )

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_likes")) ** 2))

    predictions, metrics = materialize_with_metrics(
        scored, model=rmsle("predicted_likes"), baseline=rmsle("first_likes")
    )
    log.info(
        "forecast of %(rows)d posts: error %(model)s against %(baseline)s for the baseline",
        metrics,
    )
    return Forecast(predictions, metrics["model"], metrics["baseline"])
