"""Queries over the catalogue's content: posts, authors and conversations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.analytics import authors, conversations, posts, quality
from feedlake.functions.records import catalogue_fields, format_summary
from feedlake.models import circles, engagement, topics
from feedlake.plans.defaults import TRAINING_CUTOFF
from feedlake.sources.tables import read_table


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue")


def catalogue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored sighting of the posts listed in ``post_lookups``."""
    columns = (
        "created_at",
        "tweet_source",
        "author_handle",
        "favorite_count",
        "source_instance",
    )
    return posts.sightings_of(
        _read_catalogue(spark, data_dir),
        read_table(spark, data_dir, "post_lookups"),
        *columns
    )


def post_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sighting as a four-line, human-readable summary."""
    summary = format_summary(F.col("tweet_data")).alias("summary")
    return _read_catalogue(spark, data_dir).select(*catalogue_fields("row_id"), summary)


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to one current row per post."""
    return posts.distinct_posts(_read_catalogue(spark, data_dir))


def article_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's most complete text and whether a detail response has supplied the full body."""
    return posts.article_completion(_read_catalogue(spark, data_dir))


def engagement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's likes and views between consecutive sightings."""
    return posts.engagement_deltas(_read_catalogue(spark, data_dir))


def engagement_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual likes for posts first seen at or after ``cutoff``."""
    return engagement.forecast_likes(
        _read_catalogue(spark, data_dir), cutoff
    ).predictions


def top_shared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most retweeted and quoted posts per day."""
    return posts.top_shared_posts(_read_catalogue(spark, data_dir))


def posts_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reply or quote with the author and text of the post it references."""
    return posts.posts_with_context(_read_catalogue(spark, data_dir))


def media_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media URL with its posts, authors and first occurrence."""
    return posts.media_manifest(_read_catalogue(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a topic learned from the post texts, along with the topic's top terms."""
    return topics.assign_topics(_read_catalogue(spark, data_dir))


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records that contain parser fallback values or inconsistent fields."""
    return quality.audit(_read_catalogue(spark, data_dir))


def missing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are referenced by stored posts but missing from the catalogue."""
    return quality.missing_context(_read_catalogue(spark, data_dir))


def vanished_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored posts that later appeared in a timeline as deleted or unavailable."""
    return quality.unavailable_posts(
        read_table(spark, data_dir, "responses"), _read_catalogue(spark, data_dir)
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's post counts by kind, likes and active days."""
    return authors.activity(_read_catalogue(spark, data_dir))


def author_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each author's handles and display names."""
    return authors.name_history(_read_catalogue(spark, data_dir))


def author_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies, quotes and retweets by source and target author."""
    return authors.interactions(_read_catalogue(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by their influence score in the interaction graph."""
    return authors.influence_scores(_read_catalogue(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who mostly interact with each other."""
    return circles.author_communities(_read_catalogue(spark, data_dir))


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's thread root and its depth in the reply tree."""
    return conversations.thread_roots(_read_catalogue(spark, data_dir))


def conversation_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, depth, participants, likes and time span of each reply tree."""
    return conversations.thread_summaries(_read_catalogue(spark, data_dir))


def unroll_self_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each chain of an author's self-replies into a single text."""
    return conversations.self_threads(_read_catalogue(spark, data_dir))


def share_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each original post spread through retweets and quotes."""
    return conversations.share_cascades(_read_catalogue(spark, data_dir))


def story_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a story: a connected component in the graph of replies, quotes and retweets."""
    return conversations.stories(_read_catalogue(spark, data_dir))
