"""Queries over captured timeline pages and detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.records import flat_columns, sighting_columns
from feedlake.jobs.store import Store
from feedlake.operators import detail, timeline
from feedlake.operators import responses as stages
from feedlake.sources import captures
from feedlake.sources.scratch import materialize, scratch_path
from feedlake.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip responses through JSON files and report each one's delivery count and whether its body parses."""
    archive_dir = scratch_path(spark, "captures")
    captures.write_responses(_read_responses(spark, data_dir), archive_dir)
    return stages.check_bodies(captures.read_responses(spark, archive_dir))


def timeline_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timeline page's instructions, with their types and entry counts."""
    return timeline.instructions(_read_responses(spark, data_dir))


def timeline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timeline page's entries, classified as post, module, cursor or other."""
    return timeline.entries(_read_responses(spark, data_dir))


def classify_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeline entries by kind and ID prefix."""
    return timeline.count_entries_by_family(_read_responses(spark, data_dir))


def timeline_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results on each timeline page, with their status."""
    return timeline.items(_read_responses(spark, data_dir))


def custom_item_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten timeline pages with an example custom item stage that computes each item's size."""
    return timeline.with_item_stage(
        _read_responses(spark, data_dir), timeline.item_sizes
    )


def module_main_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main posts of each timeline conversation."""
    return timeline.extract_module_main_posts(_read_responses(spark, data_dir))


def conversation_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last main post of each timeline conversation with at least three main posts."""
    return timeline.find_conversation_tails(_read_responses(spark, data_dir))


def timeline_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of every post on every timeline page."""
    posts = timeline.posts(_read_responses(spark, data_dir))
    return posts.select(
        "response_id", "seq", "source_instance", *flat_columns(F.col("post"))
    )


def timeline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and posts per timeline page."""
    return timeline.stats(_read_responses(spark, data_dir))


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cursor returned by each timeline page."""
    return timeline.extract_page_cursors(_read_responses(spark, data_dir))


def cursor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next cursor and request cursor, to show where an instance's pagination restarted."""
    return timeline.cursor_chain(_read_responses(spark, data_dir))


def detail_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries and module additions of each detail response."""
    return detail.extract_entries(_read_responses(spark, data_dir))


def detail_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results in each detail response, with their status."""
    return detail.items(_read_responses(spark, data_dir))


def thread_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post in each detail response and whether it belongs to the focal post's thread."""
    return detail.evaluate_thread_filter(_read_responses(spark, data_dir))


def detail_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full records for each detail response's reply chain up to the focal post and its author's later posts."""
    posts = detail.extract_posts(_read_responses(spark, data_dir))
    return posts.select(
        "response_id",
        "seq",
        "source_instance",
        "is_focal",
        *flat_columns(F.col("post"))
    )


def detail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and posts per detail response and report whether the focal post is present."""
    return detail.compute_stats(_read_responses(spark, data_dir))


def emission_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's sequence number and its location in the response JSON."""
    return stages.get_emission_order(_read_responses(spark, data_dir))


def union_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of timeline and detail sightings across all instances."""
    return stages.extract_sightings(_read_responses(spark, data_dir)).select(
        sighting_columns("response_id")
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records rejected by the parser to the rejects table and return that table."""
    table = Store(spark, scratch_path(spark, "store")).rejects
    table.append(materialize(stages.rejects(_read_responses(spark, data_dir))))
    return table.read().drop("received_at")
