"""Reports on collector requests to the feed: outcomes, retries and rate limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import floor_div
from feedlake.operators.sequences import Ordering, with_run_numbers, with_running

ATTEMPT_KEY = ["request_id", "attempt"]

# Collector retry policy: HTTP status codes, maximum attempts per request, and backoff in seconds.
RATE_LIMITED, UNAVAILABLE = 429, 503
MAX_ATTEMPTS = 3
BACKOFF_PER_ATTEMPT = {RATE_LIMITED: 5, UNAVAILABLE: 10}
BACKOFF_AFTER_ERROR = 2


def distinct_attempts(request_log: DataFrame) -> DataFrame:
    """Deduplicate the log on ``ATTEMPT_KEY``. Columns that are unused downstream are still pruned from the scan."""
    return request_log.dropDuplicates(ATTEMPT_KEY)


def is_success(status: Column) -> Column:
    """Return whether an HTTP status indicates success, or null if there was no response."""
    return status < 400


def is_rate_limited() -> Column:
    """Return whether the attempt was rate limited (HTTP 429); never null."""
    return F.col("status_code").eqNullSafe(RATE_LIMITED)


def endpoint_summary(request_log: DataFrame) -> DataFrame:
    """Aggregate attempt counts, durations and response sizes by endpoint and outcome."""
    status = F.col("status_code")
    outcome = (
        F.when(status == RATE_LIMITED, "rate_limited")
        .when(status == UNAVAILABLE, "unavailable")
        .when(is_success(status), "ok")
        .otherwise("error")
    )
    return (
        distinct_attempts(request_log)
        .groupBy("endpoint", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("request_id").alias("requests"),
            F.sum("duration_s").alias("total_seconds"),
            F.max("duration_s").alias("max_seconds"),
            (F.sum("size_bytes") / 1024).alias("total_kb"),
        )
    )


def retry_outcomes(request_log: DataFrame) -> DataFrame:
    """Return each request's final outcome and its total backoff in seconds."""
    status = F.col("status_code")
    attempt = F.col("attempt")
    last_status = F.col("last_status")
    backoff = F.coalesce(
        *(
            F.when(status == code, attempt.cast("long") * seconds)
            for code, seconds in BACKOFF_PER_ATTEMPT.items()
        ),
        F.when(is_success(status) | (attempt >= MAX_ATTEMPTS), 0).otherwise(
            BACKOFF_AFTER_ERROR
        ),
    )
    outcome = (
        F.when(is_success(last_status), "ok")
        .when(F.col("last_attempt") < MAX_ATTEMPTS, "unfinished")
        .when(last_status.isin(*BACKOFF_PER_ATTEMPT), "gave_up")
        .otherwise("failed")
    )
    return (
        distinct_attempts(request_log)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max(attempt).alias("last_attempt"),
            F.max_by(status, attempt).alias("last_status"),
            F.sum(backoff).alias("backoff_seconds"),
        )
        .select(
            "request_id",
            "attempts",
            "last_status",
            outcome.alias("outcome"),
            "backoff_seconds",
        )
    )


def rate_limit_episodes(request_log: DataFrame) -> DataFrame:
    """Find runs of consecutive rate-limited attempts per collector and endpoint, with the time of the next success."""
    partition_cols = ["collector_id", "endpoint"]
    attempts = request_log.select(
        *partition_cols, *ATTEMPT_KEY, "started_at", "status_code"
    ).distinct()
    ordering = Ordering.by_time(partition_cols, "started_at", *ATTEMPT_KEY)
    runs = (
        with_run_numbers(
            attempts.withColumn("is_episode", is_rate_limited()), ordering, "is_episode"
        )
        .groupBy(*partition_cols, "run_no", "is_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("started_at").alias("last_limited_at"),
            F.count("*").alias("attempts"),
            F.min(F.when(is_success(F.col("status_code")), F.col("started_at"))).alias(
                "first_success"
            ),
        )
    )
    reverse_ordering = Ordering.by_number(partition_cols, -F.col("run_no"))
    # Rate-limited and other runs alternate, so every second run is an episode regardless of which comes first.
    episode_no = floor_div(F.col("run_no") + 1, 2).alias("episode_no")
    return (
        with_running(
            runs, reverse_ordering, "recovered_at", F.min, F.col("first_success")
        )
        .filter("is_episode")
        .select(
            *partition_cols,
            episode_no,
            "started_at",
            "last_limited_at",
            "attempts",
            "recovered_at",
        )
    )
