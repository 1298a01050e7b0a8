"""Explicit schemas for the feed's JSON documents and for the tables.

Schema inference is avoided because it requires an extra scan and omits nested fields that are absent from a batch.
"""

import secrets

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct_of(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Feed JSON schemas, pruned to the fields that are read. Results can be nested and Spark has no recursive types,
# so results are kept as VARIANT. Each is cast to RESULT_OUTLINE to determine its position in the tree, and to
# RESULT when its fields are needed.

# Fields that contain an embedded result. A result nested too deeply for the parser is kept as raw text in
# FOLDED_FIELD instead, whose name is randomized so that it cannot collide with a key in the input.
RESULT_WRAPPER_FIELDS = ("quoted_status_result", "retweeted_status_result")
FOLDED_FIELD = f"folded_{secrets.token_hex(8)}"
RESULT_WRAPPER = struct_of(result=VARIANT, **{FOLDED_FIELD: STRING})

RESULT_OUTLINE = struct_of(
    __typename=STRING,
    reason=STRING,
    tweet=VARIANT,
    article=struct_of(article_results=struct_of(result=struct_of(title=STRING))),
    quoted_status_result=RESULT_WRAPPER,
    legacy=struct_of(
        id_str=STRING,
        in_reply_to_status_id_str=STRING,
        retweeted_status_result=RESULT_WRAPPER,
    ),
)

_NAMES = struct_of(screen_name=STRING, name=STRING)
_USER = struct_of(core=_NAMES, legacy=_NAMES, screen_name=STRING, name=STRING)
_MEDIA = struct_of(media=ArrayType(struct_of(media_url_https=STRING)))
_ARTICLE = struct_of(
    title=STRING,
    preview_text=STRING,
    content_state=struct_of(blocks=ArrayType(struct_of(text=STRING))),
)

RESULT = struct_of(
    views=struct_of(count=STRING),
    core=struct_of(user_results=struct_of(result=_USER)),
    article=struct_of(article_results=struct_of(result=_ARTICLE)),
    note_tweet=struct_of(note_tweet_results=struct_of(result=struct_of(text=STRING))),
    legacy=struct_of(
        user_id_str=STRING,
        created_at=STRING,
        full_text=STRING,
        lang=STRING,
        quoted_status_id_str=STRING,
        is_quote_status=BOOLEAN,
        favorite_count=LONG,
        retweet_count=LONG,
        reply_count=LONG,
        quote_count=LONG,
        bookmark_count=LONG,
        retweeted_status_result=struct_of(result=struct_of(__typename=STRING)),
        entities=_MEDIA,
        extended_entities=_MEDIA,
    ),
)

# tweet_results is a map so that an empty object can be distinguished from one that only lacks the "result" key.
_CONTENT = struct_of(itemType=STRING, tweet_results=MapType(STRING, VARIANT))
_ITEM = struct_of(itemContent=_CONTENT)

ENTRY = struct_of(
    entryId=STRING,
    item=_ITEM,
    content=struct_of(
        entryType=STRING,
        value=STRING,
        itemContent=_CONTENT,
        items=ArrayType(struct_of(item=_ITEM)),
    ),
)
INSTRUCTION = struct_of(
    type=STRING, entries=ArrayType(ENTRY), moduleItems=ArrayType(ENTRY)
)

# Minimal instruction schema for classifying entries and reading cursors, so the parser can skip the results.
INSTRUCTION_OUTLINE = struct_of(
    type=STRING,
    entries=ArrayType(
        struct_of(entryId=STRING, content=struct_of(entryType=STRING, value=STRING))
    ),
)

# The post record and its storage envelope.

ENGAGEMENT_COUNTS = (
    "favorite_count",
    "retweet_count",
    "reply_count",
    "quote_count",
    "bookmark_count",
)
LINK_FIELDS = {
    "replies": "reply_to_id",
    "quotes": "quote_tweet_id",
    "retweets": "retweet_tweet_id",
}
TIMELINE_SOURCES = ("timeline", "timeline_conversation")
POST_SOURCES = (*TIMELINE_SOURCES, "detail", "retweet", "quote")

METADATA = struct_of(
    views=STRING,
    **dict.fromkeys(ENGAGEMENT_COUNTS, LONG),
    lang=STRING,
    retweeted_status_id=STRING,
)
POST = struct_of(
    id=STRING,
    text=STRING,
    author_id=STRING,
    author_handle=STRING,
    author_name=STRING,
    publish_timestamp=LONG,
    received_timestamp=DOUBLE,
    media=ArrayType(STRING),
    reply_to_id=STRING,
    quote_tweet_id=STRING,
    retweet_tweet_id=STRING,
    tags=ArrayType(STRING),
    tweet_source=STRING,
    metadata=METADATA,
)
PROVENANCE = struct_of(source_instance=STRING, ingested_at=DOUBLE)

# Table schemas.

RESPONSES = struct_of(
    response_id=LONG,
    kind=STRING,
    source_instance=STRING,
    received_at=TIMESTAMP,
    focal_id=STRING,
    body=STRING,
)
POST_RESULTS = struct_of(
    result_id=LONG,
    collector_id=LONG,
    tweet_source=STRING,
    received_at=TIMESTAMP,
    body=STRING,
)
SAVED_ENTRIES = struct_of(file_name=STRING, saved_at=TIMESTAMP, body=STRING)
CATALOGUE = struct_of(
    id=LONG,
    tweet_id=STRING,
    tweet_data=POST,
    machine_data=PROVENANCE,
    created_at=TIMESTAMP,
)
CATALOGUE_DUMP = struct_of(
    id=LONG,
    tweet_id=STRING,
    tweet_data=STRING,
    machine_data=STRING,
    created_at=TIMESTAMP,
)
POST_LOOKUPS = struct_of(lookup_id=LONG, tweet_id=STRING, asked_at=TIMESTAMP)
REQUEST_LOG = struct_of(
    request_id=LONG,
    attempt=INT,
    collector_id=LONG,
    endpoint=STRING,
    started_at=TIMESTAMP,
    status_code=INT,
    duration_s=DOUBLE,
    size_bytes=LONG,
)
SERVICE_LOG = struct_of(run_id=LONG, line_no=LONG, collector_id=LONG, line=STRING)
COLLECTORS = struct_of(
    collector_id=LONG, machine_id=STRING, account_name=STRING, region=STRING
)

TABLES = {
    "responses": RESPONSES,
    "post_results": POST_RESULTS,
    "saved_entries": SAVED_ENTRIES,
    "catalogue": CATALOGUE,
    "catalogue_dump": CATALOGUE_DUMP,
    "post_lookups": POST_LOOKUPS,
    "request_log": REQUEST_LOG,
    "service_log": SERVICE_LOG,
    "collectors": COLLECTORS,
}
