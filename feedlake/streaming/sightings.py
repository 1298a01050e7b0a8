"""Streaming views of the catalogue, updated as sightings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from feedlake.functions.records import catalogue_fields, first_stored
from feedlake.functions.text import extract_tags
from feedlake.functions.times import DAY, micros, time_slot, utc_day
from feedlake.schemas import LONG, STRING, TIMESTAMP, struct_of
from feedlake.sources.keyed_table import KeyedTable
from feedlake.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    Schedule,
    deduplicate_stream,
    start,
)

_FIRST_SIGHTING_SCHEMA = struct_of(
    tweet_id=STRING,
    row_id=LONG,
    first_seen_at=TIMESTAMP,
    source_instance=STRING,
    tweet_source=STRING,
    sightings=LONG,
)
_TAG_COUNT_SCHEMA = struct_of(day=DateType(), tag=STRING, posts=LONG)


def first_sighting_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that records which instance first stored each post, and when."""
    return KeyedTable(spark, path, _FIRST_SIGHTING_SCHEMA, ["tweet_id"])


def start_first_sightings(
    catalogue: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Keep ``first_sighting_table`` up to date. The earliest sighting is kept, however late it arrives."""
    fields = F.struct(
        *catalogue_fields("row_id", "source_instance", "tweet_source"), "created_at"
    )
    posts = (
        catalogue.filter(F.col("created_at").isNotNull())
        .groupBy("tweet_id")
        .agg(first_stored(fields).alias("first"), F.count("*").alias("sightings"))
        .select("tweet_id", "first.*", "sightings")
        .withColumnRenamed("created_at", "first_seen_at")
    )
    return start(
        posts,
        lambda updates, _: table.upsert(updates),
        schedule,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )


def tag_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct post counts per day and hashtag or ticker."""
    return KeyedTable(spark, path, _TAG_COUNT_SCHEMA, ["day", "tag"])


def start_tag_counts(
    catalogue: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Keep ``tag_count_table`` up to date. With ``lateness``, a day is finalized at least that long after it ends."""
    midnight = F.timestamp_micros(time_slot("created_at", DAY) * micros(DAY)).alias(
        "midnight"
    )
    mentions = catalogue.filter(F.col("created_at").isNotNull()).select(
        midnight,
        "tweet_id",
        F.explode(extract_tags(F.col("tweet_data.text"))).alias("tag"),
    )
    counts = (
        deduplicate_stream(
            mentions, "midnight", None if lateness is None else lateness + DAY
        )
        .groupBy("midnight", "tag")
        .agg(F.count("*").alias("posts"))
        .withColumn("day", utc_day("midnight"))
    )
    return start(
        counts,
        lambda updates, _: table.upsert(updates),
        schedule,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )


def trending_tags(tag_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most mentioned tags for each day."""
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("posts"), "tag")
    )
    return tag_counts.select("day", rank.alias("place"), "tag", "posts").filter(
        F.col("place") <= top_n
    )
