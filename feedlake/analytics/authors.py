"""Author reports: posting activity, name history, and the reply, quote and retweet graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.posts import latest_posts
from feedlake.functions.arrays import record
from feedlake.functions.records import catalogue_fields
from feedlake.functions.text import null_if_unknown, null_if_empty
from feedlake.functions.times import epoch_day
from feedlake.operators.graph import page_rank
from feedlake.operators.sequences import Ordering, with_run_numbers
from feedlake.operators.skew import lookup_join
from feedlake.schemas import LINK_FIELDS
from feedlake.sources.scratch import materialize_with_metrics


def _filter_known(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.filter(null_if_unknown(F.col(name)).isNotNull())
    return df


def activity(catalogue: DataFrame) -> DataFrame:
    """Aggregate per author: post counts by type, likes, active days, and posts seen directly on a followed timeline."""
    posts = latest_posts(
        catalogue,
        *("author_id", "reply_to_id", "tags", "favorite_count", "publish_timestamp"),
        is_followed=F.bool_or(F.col("tweet_data.tweet_source") == "timeline"),
    )
    publish_ts = F.col("publish_timestamp")
    return (
        _filter_known(posts, "author_id")
        .groupBy("author_id")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("reply_to_id") != "").alias("replies"),
            *(
                F.count_if(F.array_contains("tags", tag)).alias(f"{tag}s")
                for tag in ("retweet", "quote", "article")
            ),
            F.coalesce(F.sum("favorite_count"), F.lit(0)).alias("likes"),
            F.count_if("is_followed").alias("followed_posts"),
            F.count_distinct(F.when(publish_ts > 0, epoch_day(publish_ts))).alias(
                "active_days"
            ),
        )
    )


def name_history(catalogue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's handle and display name."""
    author_cols = ["author_id", "author_handle", "author_name"]
    known_authors = _filter_known(
        catalogue.select(catalogue_fields(*author_cols, "created_at", "row_id")),
        *author_cols,
    )
    ordering = Ordering.by_time(["author_id"], "created_at", "row_id")
    numbered = with_run_numbers(
        known_authors.filter(F.col("created_at").isNotNull()),
        ordering,
        "author_handle",
        "author_name",
    )
    versions = numbered.groupBy(
        "author_id", F.col("run_no").alias("version_no"), "author_handle", "author_name"
    ).agg(F.min("created_at").alias("valid_from"), F.count("*").alias("sightings"))
    # Also emit each version under the previous version number, so its valid_from becomes that version's valid_to.
    current_key = record(version_no=F.col("version_no"), is_own=F.lit(True))
    previous_key = record(version_no=F.col("version_no") - 1, is_own=F.lit(False))
    version_struct = F.struct(
        "author_handle", "author_name", "valid_from", "sightings"
    ).alias("version")
    return (
        versions.select(
            "author_id", version_struct, F.inline(F.array(current_key, previous_key))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("author_id", "version_no")
        .agg(
            F.max_by("version", "is_own").alias("own"),
            F.max(F.when(~F.col("is_own"), F.col("version.valid_from"))).alias(
                "valid_to"
            ),
        )
        .select("author_id", "version_no", "own.*", "valid_to")
        .select(
            "author_id",
            "version_no",
            "author_handle",
            "author_name",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )


def interactions(catalogue: DataFrame) -> DataFrame:
    """Build the weighted edge list of replies, quotes and retweets between authors, counting each post once.

    A retweet contributes only its retweet link, because its quote link is inherited from the original post.
    """
    posts = _filter_known(
        latest_posts(catalogue, "author_id", *LINK_FIELDS.values()), "author_id"
    )
    posts, metrics = materialize_with_metrics(posts)
    is_retweet = null_if_empty(F.col("retweet_tweet_id")).isNotNull()
    direct_links = (
        record(
            kind=F.lit(kind),
            target_id=F.when(is_retweet == (kind == "retweets"), F.col(field)),
        )
        for kind, field in LINK_FIELDS.items()
    )
    links = posts.select(
        "tweet_id",
        F.col("author_id").alias("from_author"),
        F.inline(F.array(*direct_links)),
    )
    links = links.filter(F.col("target_id") != "")
    targets = posts.select(
        F.col("tweet_id").alias("target_id"), F.col("author_id").alias("to_author")
    )
    return (
        lookup_join(
            links, targets, ["target_id"], "tweet_id", fact_rows=2 * metrics["rows"]
        )
        .filter(F.col("from_author") != F.col("to_author"))
        .groupBy("from_author", "to_author")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in LINK_FIELDS),
            F.count("*").alias("weight"),
        )
    )


def influence_scores(
    catalogue: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each author in the ``interactions`` graph. Scores sum to 1."""
    edges = (
        interactions(catalogue)
        .select("from_author", "to_author", "weight")
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "author_id")
