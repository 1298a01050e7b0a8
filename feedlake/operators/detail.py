"""Tables derived from detail responses: the conversation around one focal post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.responses import DETAIL, count_of_kind
from feedlake.operators import responses as stages
from feedlake.operators.responses import ITEM_KEY, once


def _parse_detail_threads(responses: DataFrame, full_records: bool = True) -> DataFrame:
    return stages.parse_threads(responses, DETAIL, full_records=full_records)


def _is_focal() -> Column:
    return F.col("seq").eqNullSafe(F.col("focal_seq")).alias("is_focal")


def extract_headers(responses: DataFrame) -> DataFrame:
    """Return the metadata of each distinct detail response that has a focal post id, without reading bodies."""
    details = stages.filter_by_kind(responses, DETAIL).filter(F.col("focal_id") != "")
    return details.select(
        "response_id", "source_instance", "received_at", "focal_id"
    ).distinct()


def extract_entries(responses: DataFrame) -> DataFrame:
    """Return one row per parsed entry or module addition. Parsing of a response stops at its first ``broken`` one."""
    exploded = stages.parse_entries(responses, DETAIL).select(
        "response_id", F.inline_outer("entries")
    )
    is_broken = F.col("fault").isNotNull().alias("broken")
    entries = exploded.select(
        "response_id", "instruction_no", "entry_no", "entry_kind", is_broken
    )
    return entries.filter(F.col("entry_kind").isNotNull()).distinct()


def items(responses: DataFrame) -> DataFrame:
    """Return one row per raw result in the well-formed entries, including unusable results."""
    return stages.explode_items(responses, DETAIL).select(
        *ITEM_KEY, "entry_kind", "status", "was_wrapped", "id"
    )


def extract_posts(responses: DataFrame) -> DataFrame:
    """Return ``(response_id, source_instance, seq, post, is_focal)`` for every post that passes the thread filter."""
    threads = once(
        _parse_detail_threads(responses),
        "source_instance",
        F.col("focal.seq").alias("focal_seq"),
        "kept",
    )
    thread_posts = threads.select(
        "response_id", "source_instance", "focal_seq", F.inline("kept")
    )
    return thread_posts.select(
        "response_id", "source_instance", "seq", "post", _is_focal()
    )


def evaluate_thread_filter(responses: DataFrame) -> DataFrame:
    """Return every post of every detail response, flagged with whether it passes the thread filter."""
    post_identifiers = F.arrays_zip(
        F.col("posts.seq"), F.col("posts.post.id"), F.col("posts.post.author_id")
    )
    threads = once(
        _parse_detail_threads(responses, full_records=False),
        F.col("focal.seq").alias("focal_seq"),
        F.col("kept.seq").alias("kept"),
        post_identifiers.alias("posts"),
    )
    return threads.select("*", F.inline("posts")).select(
        "response_id",
        "seq",
        "id",
        "author_id",
        _is_focal(),
        F.array_contains("kept", F.col("seq")).alias("is_kept"),
    )


def compute_stats(responses: DataFrame) -> DataFrame:
    """Count each response's entries by kind and its posts before and after the thread filter."""
    return once(
        _parse_detail_threads(responses, full_records=False),
        count_of_kind("entries").alias("total_entries"),
        count_of_kind("entries", "post").alias("entries_tweet"),
        count_of_kind("entries", "module").alias("entries_module"),
        count_of_kind("nodes", "module", "member").alias("items_from_module"),
        F.size("nodes").cast("long").alias("total_items_loaded"),
        F.size("kept").cast("long").alias("posts_kept"),
        F.col("focal").isNotNull().alias("focal_found"),
    )
