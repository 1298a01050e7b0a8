"""Builders for feed documents and table rows. All posts, names and ids are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.schemas import PROVENANCE, METADATA, TABLES

START = datetime(2026, 3, 26, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``."""
    return START + timedelta(**offset)


def result(
    post_id,
    author="1",
    text=None,
    retweets=None,
    quotes=None,
    reply_to=None,
    legacy=None,
    **members,
) -> dict:
    """Build a valid post result."""
    fields = {
        "id_str": post_id,
        "user_id_str": author,
        "full_text": f"text {post_id}" if text is None else text,
    }
    if retweets is not None:
        fields["retweeted_status_result"] = {"result": retweets}
    if quotes is not None:
        fields["is_quote_status"] = True
        members["quoted_status_result"] = {"result": quotes}
    if reply_to is not None:
        fields["in_reply_to_status_id_str"] = reply_to
    return {"__typename": "Tweet", "legacy": fields | (legacy or {}), **members}


def article(post_id, author="1", **content) -> dict:
    return result(post_id, author, article={"article_results": {"result": content}})


def visibility_wrapper(inner) -> dict:
    return {"__typename": "TweetWithVisibilityResults", "tweet": inner}


def member(raw_result, item_type="TimelineTweet") -> dict:
    return {
        "item": {
            "itemContent": {
                "itemType": item_type,
                "tweet_results": {"result": raw_result},
            }
        }
    }


def post_entry(raw_result, entry_id="tweet-0") -> dict:
    return {
        "entryId": entry_id,
        "content": {"entryType": "TimelineTimelineItem", **member(raw_result)["item"]},
    }


def module_entry(*members, entry_id="home-conversation-0") -> dict:
    return {
        "entryId": entry_id,
        "content": {"entryType": "TimelineTimelineModule", "items": list(members)},
    }


def cursor_entry(direction, value) -> dict:
    return {
        "entryId": f"cursor-{direction}-0",
        "content": {"entryType": "TimelineTimelineCursor", "value": value},
    }


def add_entries(*entries) -> dict:
    return {"type": "TimelineAddEntries", "entries": list(entries)}


def page_body(*instructions, root="home_timeline_urt") -> dict:
    return {"data": {"home": {root: {"instructions": list(instructions)}}}}


def detail_body(*instructions) -> dict:
    return {
        "data": {
            "threaded_conversation_with_injections_v2": {
                "instructions": list(instructions)
            }
        }
    }


def response(
    response_id, body, received_at=START, instance="box-a", focal_id=None, kind=None
) -> dict:
    """Build a row of the responses table. Passing ``focal_id`` makes it a detail response."""
    return {
        "response_id": response_id,
        "kind": kind or ("timeline" if focal_id is None else "detail"),
        "source_instance": instance,
        "received_at": received_at,
        "focal_id": focal_id,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def page(response_id, *results, **envelope) -> dict:
    """Build a timeline page with one entry per result."""
    return response(
        response_id, page_body(add_entries(*map(post_entry, results))), **envelope
    )


def detail(response_id, focal_id, *results, **envelope) -> dict:
    """Build a detail response with one entry per result."""
    return response(
        response_id,
        detail_body(add_entries(*map(post_entry, results))),
        focal_id=focal_id,
        **envelope,
    )


def sighting(row_id, tweet_id, created_at=START, **fields) -> dict:
    """Build a catalogue row from record, metadata and provenance fields, given by their unqualified names."""
    fields = {
        "id": tweet_id,
        "author_id": "1",
        "tweet_source": "timeline",
        "source_instance": "box-a",
    } | fields
    metadata = {name: fields.pop(name, None) for name in METADATA.names}
    provenance = {name: fields.pop(name, None) for name in PROVENANCE.names}
    record = {"metadata": metadata} | fields
    return {
        "id": row_id,
        "tweet_id": tweet_id,
        "tweet_data": record,
        "machine_data": provenance,
        "created_at": created_at,
    }


def attempt(
    request_id,
    started_at,
    status_code=200,
    attempt=1,
    collector_id=1,
    endpoint="TweetDetail",
    **fields,
) -> dict:
    """Build a request log row."""
    key = {
        "request_id": request_id,
        "attempt": attempt,
        "collector_id": collector_id,
        "endpoint": endpoint,
    }
    return {**key, "started_at": started_at, "status_code": status_code, **fields}


def _to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, using the named input table's schema."""
    return spark.createDataFrame(_to_arrow(table, rows), TABLES[table])


def new_sightings(
    spark: SparkSession, response_id: int, count: int, created_at=START
) -> DataFrame:
    """Build ``count`` sightings for one response, without catalogue-assigned ids."""
    template_df = create_df(spark, "catalogue", [sighting(0, "p", created_at)]).drop(
        "id"
    )
    seq = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    return template_df.withColumns(
        {"response_id": F.lit(response_id).cast("long"), "seq": seq}
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    """Write the rows to a single Parquet file, using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)
    return str(path)
