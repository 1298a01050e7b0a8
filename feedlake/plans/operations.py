"""Operational queries for monitoring the collectors: coverage, requests, logs and schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.analytics import drift, fleet, logs, requests, sketches
from feedlake.models import rate_limits
from feedlake.operators.candidates import get_fresh_hours
from feedlake.plans.defaults import AS_OF, TRAINING_CUTOFF
from feedlake.sources.scratch import materialize, scratch_path
from feedlake.sources.tables import read_table, save_table


def catalogue_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows and batches inserted per instance and day, and the rows past the retention period."""
    return fleet.insert_counts(read_table(spark, data_dir, "catalogue"), as_of)


def instance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that each instance captured, captured first and captured exclusively."""
    return fleet.coverage(read_table(spark, data_dir, "catalogue"))


def instance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts common to each pair of instances, to identify redundant accounts."""
    return fleet.overlap(read_table(spark, data_dir, "catalogue"))


def best_instance_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten instances to maximize their combined post coverage."""
    return fleet.select_covering_instances(read_table(spark, data_dir, "catalogue"))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from a post's publication to its first timeline sighting, per day."""
    return fleet.detection_delay(read_table(spark, data_dir, "catalogue"))


def request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request attempts by endpoint and outcome."""
    return requests.endpoint_summary(read_table(spark, data_dir, "request_log"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's final outcome and total backoff time."""
    return requests.retry_outcomes(read_table(spark, data_dir, "request_log"))


def rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each collector's runs of consecutive rate-limited attempts and when it recovered."""
    return requests.rate_limit_episodes(read_table(spark, data_dir, "request_log"))


def rate_limit_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted rate-limit risk and actual outcome of each request at or after ``cutoff``."""
    return rate_limits.predict_rate_limits(
        read_table(spark, data_dir, "request_log"), cutoff
    ).predictions


def parse_service_log(
    spark: SparkSession, data_dir: str, strays_path: str | None = None
) -> DataFrame:
    """Parse collector logs into typed records. Lines that belong to no record are written to ``strays_path``."""
    lines = materialize(logs.assign_lines(read_table(spark, data_dir, "service_log")))
    save_table(
        logs.orphan_lines(lines), strays_path or scratch_path(spark, "stray-lines")
    )
    return logs.parse_records(lines)


def cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each polling cycle's counters from the logs."""
    return logs.cycles(read_table(spark, data_dir, "service_log"))


def fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged fetch with its outcome and, for failures, when a later fetch succeeded."""
    return logs.fetch_outcomes(read_table(spark, data_dir, "service_log"))


def logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requests from the collector logs, with endpoint, status, duration and size."""
    return logs.logged_requests(read_table(spark, data_dir, "service_log"))


def result_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path and type in the raw results, with its first-seen and last-seen times."""
    return drift.schema_drift(read_table(spark, data_dir, "post_results"))


def approx_daily_reach(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate distinct posts and authors per day and trailing week from stored daily sketches."""
    sketches_df = sketches.daily_sketches(read_table(spark, data_dir, "catalogue"))
    return sketches.daily_reach(
        save_table(sketches_df, summary_path or scratch_path(spark, "daily-sketches"))
    )


def approx_instance_overlap(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate the pairwise similarity of instances' post sets from one stored sketch per instance."""
    sketches_df = sketches.instance_sketches(read_table(spark, data_dir, "catalogue"))
    return sketches.instance_overlap(
        save_table(
            sketches_df, summary_path or scratch_path(spark, "instance-sketches")
        )
    )


def approx_detail_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    summary_path: str | None = None,
) -> DataFrame:
    """Probe a stored Bloom filter to check whether each post in ``post_lookups`` might have a fresh detail row."""
    bloom_filter = sketches.build_detail_filter(
        read_table(spark, data_dir, "catalogue", get_fresh_hours(as_of)), as_of
    )
    stored_filter = save_table(
        bloom_filter, summary_path or scratch_path(spark, "detail-filter")
    )
    return sketches.probe_detail_filter(
        stored_filter, read_table(spark, data_dir, "post_lookups")
    )


def approx_region_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate download latency percentiles by collector region and endpoint."""
    request_log = read_table(spark, data_dir, "request_log")
    collectors = read_table(spark, data_dir, "collectors")
    return sketches.region_latency(request_log, collectors)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which posts and authors occur most frequently in the catalogue."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "catalogue"))
