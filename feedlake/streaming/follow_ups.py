"""Match candidates to prompt detail responses from the same instance, as an incremental outer join of two streams.

Spark's stream-stream outer join needs a watermark, and would drop pages and details that arrive days late. Instead,
both sides are appended to an event table, and each batch recomputes the join for only the time slots it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.arrays import record
from feedlake.functions.responses import DETAIL, TIMELINE
from feedlake.functions.times import hours_around, micros, micros_between, time_slot
from feedlake.operators.candidates import with_candidates
from feedlake.operators.responses import filter_by_kind, parse_nodes
from feedlake.operators.skew import salt_both_sides
from feedlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from feedlake.sources.day_table import DayTable, count_by_hour
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.scratch import materialize
from feedlake.streaming.runner import Schedule, cached, start

MATCH_WINDOW = timedelta(minutes=10)

_EVENT_SCHEMA = struct_of(
    response_id=LONG,
    candidate_id=STRING,
    source_instance=STRING,
    at=TIMESTAMP,
    is_detail=BOOLEAN,
)
_MATCH_SCHEMA = struct_of(
    response_id=LONG, candidate_id=STRING, detail_response_id=LONG, wait_us=LONG
)
_BUCKET_KEYS = ["source_instance", "candidate_id", "slot"]


def event_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of all candidate and detail response events seen so far."""
    return DayTable(spark, path, _EVENT_SCHEMA, "at", ["response_id", "candidate_id"])


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of matched (candidate, detail response) pairs. An unmatched candidate has one row with nulls."""
    return KeyedTable(
        spark,
        path,
        _MATCH_SCHEMA,
        ["response_id", "candidate_id", "detail_response_id"],
    )


def _extract_events(responses: DataFrame) -> DataFrame:
    """Extract one event per candidate on a page, and one per detail response for its focal post."""
    is_detail = F.col("kind") == DETAIL
    # Detail bodies aren't needed here. Nulling them lets details pass through the page parser at no cost.
    as_pages = filter_by_kind(responses, TIMELINE, DETAIL).withColumns(
        {
            "is_detail": is_detail,
            "body": F.when(~is_detail, F.col("body")),
            "kind": F.lit(TIMELINE),
        }
    )
    post_ids = F.when(F.col("is_detail"), F.array("focal_id")).otherwise(
        F.col("candidates.candidate_id")
    )
    events = with_candidates(parse_nodes(as_pages, TIMELINE)).withColumn(
        "candidate_id", F.explode_outer(post_ids)
    )
    return (
        events.filter(F.col("candidate_id") != "")
        .withColumnRenamed("received_at", "at")
        .select(_EVENT_SCHEMA.names)
    )


def _assign_buckets(events: DataFrame) -> DataFrame:
    """Assign each candidate to its own time slot, and each detail to every slot whose candidates it could match."""
    slot = time_slot("at", MATCH_WINDOW)
    return events.withColumn(
        "slot", F.explode(F.sequence(slot - F.col("is_detail").cast("long"), slot))
    )


def _compute_match_changes(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the matches in buckets with new events, plus each candidate's null row, flagged ``is_void`` if matched.

    A bucket covers one post on one instance for ten minutes, so even a viral post is spread over thousands of buckets.
    Both sides of the join are salted to handle skew within a bucket.
    """
    affected = _assign_buckets(stored).join(
        _assign_buckets(new_events).select(_BUCKET_KEYS).distinct(),
        _BUCKET_KEYS,
        "left_semi",
    )
    salted = salt_both_sides(
        materialize(affected), _BUCKET_KEYS, ~F.col("is_detail"), "response_id"
    )
    pages = salted.filter(~F.col("is_detail")).alias("page")
    details = salted.filter("is_detail").alias("answer")
    wait_us = micros_between("page.at", "answer.at")
    key_conditions = (
        F.col(f"page.{name}") == F.col(f"answer.{name}")
        for name in [*_BUCKET_KEYS, "salt"]
    )
    pairs = pages.join(
        details, [*key_conditions, wait_us.between(0, micros(MATCH_WINDOW))], "left"
    )
    is_matched = F.col("answer.at").isNotNull()
    match_row = record(
        detail_response_id=F.col("answer.response_id"),
        wait_us=wait_us,
        is_void=F.lit(False),
    )
    null_row = record(
        detail_response_id=F.lit(None), wait_us=F.lit(None), is_void=is_matched
    )
    rows = F.inline(
        F.when(is_matched, F.array(match_row, null_row)).otherwise(F.array(null_row))
    )
    changes = pairs.select("page.response_id", "page.candidate_id", rows)
    return changes.groupBy(*_MATCH_SCHEMA.names).agg(F.max("is_void").alias("is_void"))


def start_follow_ups(
    responses: DataFrame, events: DayTable, matches: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Keep ``match_table`` up to date, regardless of arrival order or lateness."""

    def join_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as new_events:
            hourly_counts = count_by_hour(new_events, "at")
            events.append(new_events, hourly_counts)
            nearby_events = events.read(
                hours_around(hourly_counts, before=MATCH_WINDOW, after=MATCH_WINDOW)
            )
            matches.upsert(
                _compute_match_changes(nearby_events, new_events),
                delete=F.col("is_void"),
            )

    return start(_extract_events(responses), join_batch, schedule)
