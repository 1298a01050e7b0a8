"""Data quality checks for invalid and missing catalogue data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.functions.entries import POST_PREFIX
from feedlake.functions.records import catalogue_fields
from feedlake.functions.responses import TIMELINE
from feedlake.functions.text import null_if_unknown, null_if_empty
from feedlake.operators.responses import explode_items
from feedlake.operators.skew import small_lookup_join
from feedlake.schemas import LINK_FIELDS, POST_SOURCES
from feedlake.sources.scratch import materialize


def _audit_rules() -> dict[str, Column]:
    post = F.col("tweet_data")
    return {
        "unknown_author": null_if_unknown(post["author_id"]).isNull(),
        "unknown_handle": null_if_unknown(post["author_handle"]).isNull(),
        "unknown_time": F.coalesce(post["publish_timestamp"], F.lit(0)) == 0,
        "published_after_receipt": post["publish_timestamp"]
        > post["received_timestamp"],
        "no_text": null_if_empty(post["text"]).isNull(),
        "no_tags": F.coalesce(F.array_size(post["tags"]), F.lit(0)) == 0,
        "retweet_without_link": (
            F.array_contains(post["tags"], "retweet")
            & null_if_empty(post["retweet_tweet_id"]).isNull()
        ),
        "bad_source": post["tweet_source"].isNull()
        | ~post["tweet_source"].isin(*POST_SOURCES),
        "no_provenance": F.col("machine_data.source_instance").isNull()
        | F.col("created_at").isNull(),
    }


def audit(catalogue: DataFrame) -> DataFrame:
    """Return one row per sighting and violated rule. The rules detect parser fallback values and inconsistent fields."""
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in _audit_rules().items())
    )
    row_id, *context_cols = catalogue_fields("row_id", "tweet_id", "source_instance")
    return catalogue.select(
        row_id, F.explode(violations).alias("rule"), *context_cols
    ).filter(F.col("rule").isNotNull())


def missing_context(catalogue: DataFrame) -> DataFrame:
    """Build a backfill list of referenced ids missing from the catalogue, counting referencing posts by link type."""
    references = [
        record(kind=F.lit(kind), missing_id=F.col("tweet_data")[field])
        for kind, field in LINK_FIELDS.items()
    ]
    stored_marker = record(kind=F.lit("stored"), missing_id=F.col("tweet_id"))
    per_post = (
        catalogue.select(
            "tweet_id", "created_at", F.inline(F.array(stored_marker, *references))
        )
        .filter(F.col("missing_id") != "")
        .groupBy("missing_id", "kind", "tweet_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    counts = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("stored", *LINK_FIELDS)
    )
    per_target = per_post.groupBy("missing_id").agg(
        *counts, F.min("created_at").alias("first_linked_at")
    )
    return per_target.filter(F.col("stored") == 0).drop("stored")


def unavailable_posts(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find stored posts that a timeline later reported as deleted or withheld, and flag those that reappeared."""
    is_notice = (F.col("entry_kind") == "post") & F.col("status").isin(
        "tombstone", "unavailable"
    )
    notices = (
        explode_items(responses, TIMELINE, is_notice)
        .groupBy(F.substr("entry_id", F.lit(len(POST_PREFIX) + 1)).alias("tweet_id"))
        .agg(
            F.count("*").alias("notices"),
            F.min("received_at").alias("first_notice_at"),
            F.max("received_at").alias("last_notice_at"),
        )
    )
    stored_at = F.col("created_at")
    return (
        small_lookup_join(
            catalogue.select("id", "tweet_id", stored_at),
            materialize(notices),
            ["tweet_id"],
            "id",
            "inner",
        )
        .groupBy("tweet_id", "notices", "first_notice_at")
        .agg(
            F.max(F.when(stored_at < F.col("first_notice_at"), stored_at)).alias(
                "last_stored_at"
            ),
            F.bool_or(stored_at > F.col("last_notice_at")).alias("seen_again"),
        )
        .filter(F.col("last_stored_at").isNotNull())
    )
