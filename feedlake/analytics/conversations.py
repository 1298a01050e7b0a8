"""Reports on the graph of links between posts: reply trees, self-threads, share cascades and stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.posts import latest_posts, shared_post_id
from feedlake.functions.arrays import record
from feedlake.functions.text import null_if_unknown, null_if_empty, or_blank
from feedlake.operators.graph import connected_components, walk_to_roots
from feedlake.operators.skew import lookup_join
from feedlake.schemas import LINK_FIELDS
from feedlake.sources.scratch import materialize, materialize_with_metrics


def _resolve_roots(posts: DataFrame, parent_col: str) -> DataFrame:
    """Return ``(tweet_id, root, depth)`` for posts that have a parent and whose ancestor chain reaches a root."""
    edges = posts.filter(F.col(parent_col) != "").select(
        F.col("tweet_id").alias("node"), F.col(parent_col).alias("parent")
    )
    return walk_to_roots(edges).withColumnRenamed("node", "tweet_id")


def thread_roots(catalogue: DataFrame, *fields: str) -> DataFrame:
    """Return each post with its thread root, its depth, and any extra ``fields`` from its latest sighting.

    ``status`` is ``complete``, ``missing_root`` if the root is not stored, or ``loop`` if the reply chain has a cycle.
    """
    posts, metrics = materialize_with_metrics(
        latest_posts(catalogue, "reply_to_id", *fields)
    )
    stored_ids = posts.select(
        F.col("tweet_id").alias("root"), F.lit(True).alias("root_stored")
    )
    reply_roots = lookup_join(
        _resolve_roots(posts, "reply_to_id"),
        stored_ids,
        ["root"],
        "tweet_id",
        "left",
        metrics["rows"],
    )
    is_root = null_if_empty(F.col("reply_to_id")).isNull()
    status = F.when(is_root | F.col("root_stored"), "complete").when(
        F.col("root").isNull(), "loop"
    )
    return posts.join(reply_roots, "tweet_id", "left").select(
        "tweet_id",
        F.when(is_root, F.col("tweet_id")).otherwise(F.col("root")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).alias("depth"),
        status.otherwise("missing_root").alias("status"),
        *fields,
    )


def thread_summaries(catalogue: DataFrame) -> DataFrame:
    """Summarize each reply tree: size, depth, participants, likes and time span."""
    posts = thread_roots(catalogue, "author_id", "favorite_count", "publish_timestamp")
    publish_ts = F.when(F.col("publish_timestamp") > 0, F.col("publish_timestamp"))
    return (
        posts.filter(F.col("status") != "loop")
        .groupBy("root_id", (F.col("status") == "complete").alias("root_stored"))
        .agg(
            F.count("*").alias("posts"),
            F.max("depth").alias("max_depth"),
            F.count_distinct(null_if_unknown(F.col("author_id"))).alias("authors"),
            F.coalesce(F.sum("favorite_count"), F.lit(0)).alias("likes"),
            (F.max(publish_ts) - F.min(publish_ts)).alias("span_seconds"),
        )
        .filter(F.col("max_depth") > 0)
    )


def self_threads(catalogue: DataFrame) -> DataFrame:
    """Concatenate each thread of an author's self-replies into one text, ordered by depth from the root."""
    posts = latest_posts(catalogue, "author_id", "reply_to_id", "text").filter(
        null_if_unknown(F.col("author_id")).isNotNull()
    )
    posts, metrics = materialize_with_metrics(posts)
    replies = posts.filter(F.col("reply_to_id") != "").drop("text")
    parents = posts.select(F.col("tweet_id").alias("reply_to_id"), "author_id")
    self_replies = lookup_join(
        replies,
        parents,
        ["reply_to_id", "author_id"],
        "tweet_id",
        fact_rows=metrics["rows"],
    )
    descendants = _resolve_roots(self_replies, "reply_to_id")
    roots = descendants.select(
        F.col("root").alias("tweet_id"), "root", F.lit(0).alias("depth")
    ).distinct()
    part = record(
        depth=F.col("depth"), tweet_id=F.col("tweet_id"), text=or_blank(F.col("text"))
    )
    return (
        posts.join(descendants.unionByName(roots), "tweet_id")
        .groupBy(F.col("root").alias("head_id"), "author_id")
        .agg(
            F.count("*").alias("posts"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .select(
            "head_id",
            "author_id",
            "posts",
            F.array_join("parts.text", "\n\n").alias("text"),
        )
    )


def share_cascades(catalogue: DataFrame) -> DataFrame:
    """Summarize each original post's cascade of direct and transitive retweets and quotes."""
    posts = latest_posts(catalogue, "author_id", "retweet_tweet_id", "quote_tweet_id")
    shares = materialize(
        posts.select("tweet_id", "author_id", shared_post_id().alias("shared")).dropna(
            subset=["shared"]
        )
    )
    return (
        shares.join(_resolve_roots(shares, "shared"), "tweet_id")
        .groupBy(F.col("root").alias("origin_id"))
        .agg(
            F.count("*").alias("shares"),
            F.count_if(F.col("depth") == 1).alias("direct_shares"),
            F.max("depth").alias("max_depth"),
            F.count_distinct(null_if_unknown(F.col("author_id"))).alias("sharers"),
        )
    )


def stories(catalogue: DataFrame) -> DataFrame:
    """Assign each post to a story: its connected component over all sightings' links, including links to unstored ids."""
    linked_id = F.explode(
        F.array(*(F.col("tweet_data")[field] for field in LINK_FIELDS.values()))
    )
    edges = catalogue.select(F.col("tweet_id").alias("a"), linked_id.alias("b")).filter(
        F.col("b") != ""
    )
    components = connected_components(edges).withColumnRenamed("node", "tweet_id")
    posts = catalogue.select("tweet_id").distinct().join(components, "tweet_id", "left")
    posts, metrics = materialize_with_metrics(
        posts.withColumn("component", F.coalesce("component", "tweet_id"))
    )
    story_sizes = posts.groupBy("component").agg(
        F.min("tweet_id").alias("story_id"), F.count("*").alias("story_posts")
    )
    return lookup_join(
        posts, story_sizes, ["component"], "tweet_id", fact_rows=metrics["rows"]
    ).drop("component")
