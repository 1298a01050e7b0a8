"""Queries about which posts need a detail response, and about the responses that were fetched."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.records import catalogue_fields
from feedlake.operators import candidates, fetches
from feedlake.plans.defaults import AS_OF
from feedlake.sources.tables import read_table


def _read_responses_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "responses"), read_table(
        spark, data_dir, "catalogue"
    )


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies whose parent post is not on the same page."""
    return candidates.find_missing_parents(read_table(spark, data_dir, "responses"))


def tagged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles and conversation tails on each page."""
    return candidates.find_tagged_candidates(read_table(spark, data_dir, "responses"))


def detail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts on each page that need a detail response, with the reason."""
    return candidates.detail_candidates(read_table(spark, data_dir, "responses"))


def pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates with no detail row from any instance in the 72 hours before their page was received."""
    return candidates.find_pending_details(
        *_read_responses_and_catalogue(spark, data_dir)
    )


def recent_details(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the catalogue's detail rows that are still fresh at ``as_of``."""
    fresh_details = candidates.recent_details(
        read_table(spark, data_dir, "catalogue", candidates.get_fresh_hours(as_of)),
        as_of,
    )
    return fresh_details.select(
        catalogue_fields("row_id", "tweet_id", "source_instance", "created_at")
    )


def has_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each post in ``post_lookups`` had a fresh detail row at lookup time."""
    return candidates.has_detail(
        read_table(spark, data_dir, "post_lookups"),
        read_table(spark, data_dir, "catalogue"),
    )


def candidate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies, articles, conversation tails and candidates per page."""
    return candidates.candidate_stats(*_read_responses_and_catalogue(spark, data_dir))


def detail_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched and skipped candidates per page."""
    return candidates.count_detail_outcomes(
        *_read_responses_and_catalogue(spark, data_dir)
    )


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured detail responses that match a pending candidate."""
    return fetches.match_details(
        pending_details(spark, data_dir), read_table(spark, data_dir, "responses")
    )


def detail_fetch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all instances' pending candidates into a schedule that fetches each post at most once in 72 hours."""
    return fetches.build_fetch_schedule(pending_details(spark, data_dir))


def detail_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each pending candidate waited for a detail response."""
    return fetches.compute_wait_times(
        pending_details(spark, data_dir), read_table(spark, data_dir, "responses")
    )


def redundant_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant detail fetches within the 72-hour freshness window, e.g. from a race between two instances."""
    return fetches.redundant_details(read_table(spark, data_dir, "responses"))
