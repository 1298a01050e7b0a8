"""Projections and aggregates over post records (``schemas.POST``) and the catalogue rows that contain them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.arrays import or_empty, record
from feedlake.functions.text import or_blank
from feedlake.functions.times import epoch_seconds, format_utc
from feedlake.schemas import PROVENANCE, METADATA, POST

PREVIEW_LENGTH = 100

# Format string for the four-line summary.
_SUMMARY = "[%s] @%s (%s) | %s\n%s %s\nMedia: %s | Tags: %s | Source: %s\nReplyTo: %s | Quote: %s | Retweet: %s"

_CATALOGUE_FIELDS = {
    "row_id": "id",
    **{name: f"tweet_data.{name}" for name in POST.names},
    **{name: f"tweet_data.metadata.{name}" for name in METADATA.names},
    **{name: f"machine_data.{name}" for name in PROVENANCE.names},
}


def catalogue_fields(*names: str) -> list[Column]:
    """Select catalogue fields, including nested ones, by short name. ``row_id`` maps to the row's own ``id``."""
    return [F.col(_CATALOGUE_FIELDS.get(name, name)).alias(name) for name in names]


def sighting_columns(origin_col: str) -> list[Column]:
    """Return a sighting's summary columns: its origin, main post fields, source instance and creation time."""
    tags = F.array_join("tweet_data.tags", ",").alias("tags")
    return [
        *catalogue_fields(origin_col, "seq", "tweet_id", "author_id", "text"),
        tags,
        *catalogue_fields("tweet_source", "source_instance", "created_at"),
    ]


def last_stored(value: Column) -> Column:
    """Aggregate to ``value`` from the latest row by ``created_at``, then ``id``, preferring non-null timestamps."""
    return F.max_by(value, F.struct("created_at", "id"))


def first_stored(value: Column) -> Column:
    """Aggregate to ``value`` from the earliest row by ``created_at``, then ``id``, preferring non-null timestamps."""
    return F.min_by(value, F.struct(F.col("created_at").isNull(), "created_at", "id"))


def envelope_columns(
    post: Column, source_instance: Column, received_at: Column
) -> list[Column]:
    """Build all catalogue columns except ``id`` for a post received by an instance."""
    return [
        post["id"].alias("tweet_id"),
        post.alias("tweet_data"),
        record(
            source_instance=source_instance, ingested_at=epoch_seconds(received_at)
        ).alias("machine_data"),
        received_at.alias("created_at"),
    ]


def flat_columns(post: Column) -> list[Column]:
    """Flatten a post into scalar columns: space-separated media, comma-separated tags and unnested metadata."""
    separators = {"media": " ", "tags": ","}
    post_columns = [
        (
            F.array_join(post[name], separators[name])
            if name in separators
            else post[name]
        ).alias(name)
        for name in POST.names
        if name != "metadata"
    ]
    metadata = post["metadata"]
    return post_columns + [metadata[name].alias(name) for name in METADATA.names]


def format_summary(post: Column) -> Column:
    """Format a human-readable four-line summary: author and date, text preview, media and tags, links."""
    text = or_blank(post["text"])
    published_at = post["publish_timestamp"]
    preview = F.concat(
        F.replace(F.substring(text, 1, PREVIEW_LENGTH), F.lit("\n"), F.lit(" ")),
        F.when(F.length(text) > PREVIEW_LENGTH, "...").otherwise(""),
    )

    def format_fields(*names: str) -> list[Column]:
        return [F.coalesce(post[name], F.lit("None")) for name in names]

    return F.format_string(
        _SUMMARY,
        *format_fields("id", "author_handle", "author_name"),
        F.when(published_at != 0, format_utc(published_at)).otherwise("N/A"),
        F.length(text),
        preview,
        F.size(or_empty(post["media"])),
        F.concat_ws(", ", post["tags"]),
        *format_fields(
            "tweet_source", "reply_to_id", "quote_tweet_id", "retweet_tweet_id"
        ),
    )
