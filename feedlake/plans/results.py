"""Queries over individual post results and saved entries: full post records and the output of each parsing rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import fields
from feedlake.functions.records import flat_columns, format_summary
from feedlake.functions.results import article
from feedlake.operators import provenance, results
from feedlake.sources.tables import read_table


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.expand_results(read_table(spark, data_dir, "post_results"))


def _post_column() -> Column:
    return F.col("post")


def _select_post_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    posts = _read_nodes(spark, data_dir).withColumn(
        "post", fields.as_post(F.col("node.result"))
    )
    return posts.select(
        "result_id", "path", *(column.alias(name) for name, column in columns.items())
    )


def _select_embedded_posts(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    nodes = _read_nodes(spark, data_dir).filter(F.col("path").endswith(step))
    return nodes.select(
        "result_id", "path", "seq", "id", F.length("path").alias("depth")
    )


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of every usable post in the results, including embedded posts."""
    posts = results.normalize_results(read_table(spark, data_dir, "post_results"))
    return posts.select("result_id", "seq", *flat_columns(_post_column()))


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the top-level post record of each result, keeping its references to embedded posts."""
    posts = results.normalize_results(read_table(spark, data_dir, "post_results"))
    return posts.filter(F.col("path") == "").select(
        "result_id", *flat_columns(_post_column())
    )


def unwrap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each result as a usable post, a tombstone, an unavailable post or a malformed body."""
    classified_results = results.classify_results(
        read_table(spark, data_dir, "post_results")
    )
    return classified_results.select(
        "result_id", "status", "was_wrapped", "id", "reason"
    )


def drop_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that contain a usable post, with the post ID."""
    return results.filter_usable_results(read_table(spark, data_dir, "post_results"))


def expand_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each usable result and all its nested posts into rows, numbered in emission order."""
    return _read_nodes(spark, data_dir).select(
        "result_id", "path", "seq", "id", "tweet_source"
    )


def expand_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retweeted originals at any depth. Each has a lower ``seq`` than the post that retweets it."""
    return _select_embedded_posts(spark, data_dir, "r")


def expand_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quoted posts at any depth. Each has a higher ``seq`` than the post that quotes it."""
    return _select_embedded_posts(spark, data_dir, "q")


def post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's author ID, handle and name."""
    posts = _select_post_columns(
        spark,
        data_dir,
        author_id=fields.author_id(_post_column()),
        names=fields.author_names(_post_column()),
    )
    return posts.withColumns(
        {"author_handle": F.col("names.handle"), "author_name": F.col("names.name")}
    ).drop("names")


def post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's own text and text kind, before retweets are resolved to the original post's text."""
    return _select_post_columns(
        spark,
        data_dir,
        own_text=fields.own_text(_post_column()),
        text_kind=fields.text_kind(_post_column()),
        is_article=F.col("node.is_article"),
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's title and text, and whether the text is the full body or only the timeline preview."""
    posts = _select_post_columns(
        spark,
        data_dir,
        article=article(_post_column()),
        text=fields.own_text(_post_column()),
        is_complete=fields.text_kind(_post_column()) == "article_body",
    )
    return posts.filter(F.col("article").isNotNull()).select(
        "result_id", "path", "article.title", "text", "is_complete"
    )


def resolve_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's resolved text. For retweets, return the original post's text and ID."""
    text = fields.resolved_text(F.col("node"), _post_column())
    return _select_post_columns(
        spark, data_dir, retweet_tweet_id=F.col("node.retweet_tweet_id"), text=text
    )


def publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's publication time in epoch seconds, or 0 if the date cannot be parsed."""
    return _select_post_columns(
        spark, data_dir, publish_timestamp=fields.publish_timestamp(_post_column())
    )


def media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's media URLs, merged from ``entities`` and ``extended_entities``."""
    posts = _select_post_columns(
        spark, data_dir, media=fields.media_urls(_post_column())
    )
    return posts.withColumns(
        {
            "media": F.array_join("media", " "),
            "media_count": F.size("media").cast("long"),
        }
    )


def post_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's views, engagement counts, language, and reply and quote references."""
    return _select_post_columns(
        spark,
        data_dir,
        **fields.engagement(_post_column()),
        **fields.links(F.col("node"), _post_column())
    )


def tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tags: article, retweet, quote or plain tweet."""
    return _select_post_columns(
        spark,
        data_dir,
        tags=F.array_join(
            fields.tags(F.col("node"), _post_column(), F.lit(False)), ","
        ),
    )


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's source instance and ingestion time."""
    enriched_results = provenance.with_provenance(
        read_table(spark, data_dir, "post_results"),
        read_table(spark, data_dir, "collectors"),
    )
    return enriched_results.select("result_id", "source_instance", "ingested_at")


def scan_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable summary of every post in the saved timeline entries (one entry per file)."""
    posts = results.parse_saved_entries(read_table(spark, data_dir, "saved_entries"))
    return posts.select(
        "file_name",
        "seq",
        "post.id",
        "post.tweet_source",
        format_summary(_post_column()).alias("summary"),
    )
