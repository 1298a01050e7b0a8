"""Predict whether a collector's next request will be rate-limited."""

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.analytics.requests import ATTEMPT_KEY, distinct_attempts, is_rate_limited
from feedlake.functions.times import as_utc, floor_div
from feedlake.models.linear import fit_score_column
from feedlake.operators.skew import lookup_join, small_lookup_join
from feedlake.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

LOOKBACK_MINUTES = (1, 5, 15)

# Weight of the prior, in requests, when smoothing a collector's or endpoint's rate towards the overall rate.
PRIOR_REQUESTS = 100

_CATEGORIES = ["collector_id", "endpoint"]


@dataclass(frozen=True)
class RiskReport:
    """Risk scores for the held-out requests and their ROC AUC, which is None unless both classes are present."""

    predictions: DataFrame
    area_under_roc: float | None


def _compute_recent_load(attempts: DataFrame) -> DataFrame:
    """Compute log-scaled trailing counts of ``sent`` and ``limited`` attempts per collector, endpoint and active second.

    Windows are partitioned by hour, with the lookback rows replicated into each partition, so partitions stay small
    even for busy collectors. Trailing counts are computed as differences of cumulative sums.
    """
    second = F.col("second")
    event_hour, last_hour = (
        floor_div(second + offset, 3600) for offset in (0, 60 * max(LOOKBACK_MINUTES))
    )
    hourly_window = Window.partitionBy(*_CATEGORIES, "hour").orderBy(second)

    def trailing_log_count(counter: str, minutes: int) -> Column:
        end_total, start_total = (
            F.coalesce(
                F.sum(counter).over(
                    hourly_window.rangeBetween(Window.unboundedPreceding, -lag - 1)
                ),
                F.lit(0),
            )
            for lag in (0, 60 * minutes)
        )
        return F.log1p(end_total - start_total).alias(f"{counter}_{minutes}m")

    return (
        attempts.groupBy(*_CATEGORIES, second)
        .agg(F.count("*").alias("sent"), F.count_if("was_limited").alias("limited"))
        .withColumn("hour", F.explode(F.sequence(event_hour, last_hour)))
        .select(
            "*",
            *(
                trailing_log_count(counter, minutes)
                for counter in ("sent", "limited")
                for minutes in LOOKBACK_MINUTES
            ),
        )
        .filter(F.col("hour") == event_hour)
        .drop("hour", "sent", "limited")
    )


def build_examples(request_log: DataFrame) -> DataFrame:
    """Return each request's first attempt with its ``was_limited`` label and features: prior load and time of day."""
    attempts, counts = materialize_with_metrics(
        distinct_attempts(request_log).select(
            *ATTEMPT_KEY,
            *_CATEGORIES,
            "started_at",
            is_rate_limited().alias("was_limited"),
            F.unix_seconds("started_at").alias("second"),
        )
    )
    angle = F.pmod("second", F.lit(86_400)) * (2 * math.pi / 86_400)
    first_attempts = attempts.filter(F.col("attempt") == 1).withColumns(
        {"day_sin": F.sin(angle), "day_cos": F.cos(angle)}
    )
    join_keys = [*_CATEGORIES, "second"]
    return lookup_join(
        first_attempts,
        _compute_recent_load(attempts),
        join_keys,
        "request_id",
        fact_rows=counts["rows"],
    )


def _compute_log_odds(
    training_data: DataFrame, category: str, base_rate: float
) -> DataFrame:
    """Target-encode each category value as its smoothed log odds of being rate-limited, relative to the base rate."""
    smoothed_rate = (F.count_if("was_limited") + PRIOR_REQUESTS * base_rate) / (
        F.count("*") + PRIOR_REQUESTS
    )
    log_odds_ratio = F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    return training_data.groupBy(category).agg(log_odds_ratio.alias(f"{category}_odds"))


def predict_rate_limits(request_log: DataFrame, cutoff: datetime) -> RiskReport:
    """Fit a logistic regression to the requests before ``cutoff``, and score the remaining requests."""
    is_training = F.col("started_at") < F.lit(as_utc(cutoff))
    was_limited = F.col("was_limited")
    examples, counts = materialize_with_metrics(
        build_examples(request_log),
        training=F.count_if(is_training),
        training_limited=F.count_if(is_training & was_limited),
        later_limited=F.count_if(~is_training & was_limited),
    )
    base_rate = (counts["training_limited"] + 1) / (counts["training"] + 2)
    encoded, risk = examples, F.lit(base_rate)
    if 0 < counts["training_limited"] < counts["training"]:
        for category in _CATEGORIES:
            log_odds = materialize(
                _compute_log_odds(examples.filter(is_training), category, base_rate)
            )
            encoded = small_lookup_join(
                encoded, log_odds, [category], "request_id", "left"
            )
            encoded = encoded.fillna({f"{category}_odds": 0.0})
        features = [
            F.col(name) for name, data_type in encoded.dtypes if data_type == "double"
        ]
        estimator = LogisticRegression(
            regParam=10 / counts["training"], maxIter=25, tol=1e-4
        )
        risk = 1 / (
            1
            + F.exp(
                -fit_score_column(
                    estimator,
                    encoded.filter(is_training),
                    features,
                    was_limited.cast("double"),
                )
            )
        )

    scored = encoded.filter(~is_training).withColumn("risk", risk)
    auc = None
    if 0 < counts["later_limited"] < counts["rows"] - counts["training"]:
        labelled_scores = scored.select(
            "risk", was_limited.cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_scores
        )
    log.info("rate-limit model: area under the ROC curve %s", auc)
    return RiskReport(scored.select("request_id", "was_limited", "risk"), auc)
