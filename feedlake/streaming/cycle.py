"""The continuous feedback cycle, in which stored details suppress later requests from all instances.

All decisions use event time, as if responses were processed one at a time, with pages first on ties. Responses that
arrive in that order therefore produce the same result regardless of batch size.

Each micro-batch goes through these idempotent steps:

1. Buffer its detail responses, because the page that triggered a request may itself arrive late.
2. Assign each candidate on its pages a final decision: ``fresh`` if a detail row for the post was stored in the
   preceding 72 hours, ``shared`` if the post was requested in that window, otherwise ``requested``.
3. Match each open request to the first buffered response for its post received within the following 72 hours.
4. Store the posts from the pages and the matched responses.
5. Remove answered requests from the work queue, ``Store.unmatched``, and add new ones.

Details and requests from the last 72 hours, across all runs, are kept as keyed state; see the ``memory`` module.
"""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from feedlake.functions.responses import DETAIL, TIMELINE
from feedlake.functions.times import hours_around
from feedlake.jobs.ingest import parse_responses, sizes_by_hour
from feedlake.jobs.store import CANDIDATE_FIELDS, CANDIDATE_KEY, Store
from feedlake.operators import fetches
from feedlake.operators import responses as stages
from feedlake.operators.candidates import (
    CANDIDATE_COLUMNS,
    DETAIL_TTL,
    explode_candidates,
    filter_detail_rows,
    mark_uncovered,
)
from feedlake.operators.skew import in_one_task
from feedlake.schemas import INT, LONG, POST, STRING, TIMESTAMP, struct_of
from feedlake.session import run_concurrently
from feedlake.sources import skipping
from feedlake.sources.day_table import DayTable
from feedlake.sources.layout import HourCounts
from feedlake.sources.scratch import materialize, materialize_with_metrics, scratch_path
from feedlake.streaming.memory import (
    ALLOWED_LATENESS,
    EventSource,
    EventState,
    StateLookup,
)
from feedlake.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    Schedule,
    share_via_shuffle,
    start,
)

log = logging.getLogger(__name__)

# A response must not suppress a candidate with the same timestamp, which may be the request that triggered it.
_ONE_MICROSECOND = timedelta(microseconds=1)

# Evicting state older than the watermark can wait until the next batch with input.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_DECISION_SCHEMA = struct_of(**CANDIDATE_FIELDS, decision=STRING)
_ANSWER_SCHEMA = struct_of(
    **CANDIDATE_FIELDS, detail_response_id=LONG, answered_at=TIMESTAMP
)
_BUFFERED_DETAIL_SCHEMA = struct_of(
    response_id=LONG,
    kind=STRING,
    source_instance=STRING,
    received_at=TIMESTAMP,
    focal_id=STRING,
    kept=ArrayType(struct_of(seq=INT, post=POST)),
)


class CycleStore(Store):
    """A ``Store`` with additional tables for the cycle: ``decisions``, buffered details (``held``) and ``answers``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.decisions = DayTable(
            spark,
            f"{path}/decisions",
            _DECISION_SCHEMA,
            "requested_at",
            CANDIDATE_KEY,
            "candidate_id",
        )
        self.held = DayTable(
            spark,
            f"{path}/held",
            _BUFFERED_DETAIL_SCHEMA,
            "received_at",
            ["response_id"],
            sort_by="focal_id",
        )
        self.answers = DayTable(
            spark, f"{path}/answers", _ANSWER_SCHEMA, "requested_at", CANDIDATE_KEY
        )

    def history(self) -> DataFrame:
        """Return every candidate with its decision and, if it was requested and answered, its detail response."""
        answers_df = self.answers.read().select(
            *CANDIDATE_KEY, "detail_response_id", "answered_at"
        )
        return self.decisions.read().join(answers_df, CANDIDATE_KEY, "left")


def _get_buffered_responses(held: DataFrame, posts: DataFrame) -> tuple[DataFrame, int]:
    """Return the buffered responses for ``posts`` and their count. ``detailed`` lists the IDs each would store."""
    detail_ids = F.filter("kept.post", lambda post: post["tweet_source"] == DETAIL)[
        "id"
    ].alias("detailed")
    matched_df = held.join(posts.toDF("focal_id").distinct(), "focal_id", "left_semi")
    responses_df, metrics = materialize_with_metrics(
        matched_df.select("response_id", "focal_id", "received_at", detail_ids)
    )
    return responses_df, metrics["rows"]


def _decide_candidates(
    undecided_df: DataFrame,
    count: int,
    open_requests_df: DataFrame,
    responses_df: DataFrame,
    response_count: int,
) -> DataFrame:
    """Assign decisions to candidates already checked against the store, taking open requests into account.

    Requests determine which responses are stored, and those suppress later requests, including for other posts. The
    two are computed alternately, initially assuming that every response is stored, until the selection converges.
    Causes always precede their effects, so each iteration is correct up to a later time and the fixed point is unique.
    """
    coalesce_if_small = partial(in_one_task, most_rows=count + response_count)
    undecided_df = coalesce_if_small(undecided_df)
    responses_df = coalesce_if_small(responses_df)
    selection_df = responses_df.withColumn("is_stored", F.lit(True))
    while True:
        stored_df = (
            coalesce_if_small(selection_df)
            .filter("is_stored")
            .select(F.explode("detailed"), F.col("received_at") + _ONE_MICROSECOND)
        )
        marked_df = mark_uncovered(
            undecided_df,
            stored_df,
            "is_still_pending",
            count,
            DETAIL_TTL - _ONE_MICROSECOND,
        )
        is_pending = F.col("is_pending") & F.col("is_still_pending")
        by_post_df = fetches.select_fetches_by_post(
            marked_df.filter(is_pending & F.col("is_unrequested")), count
        )
        requests_df = coalesce_if_small(by_post_df).select(
            "candidate_id", F.inline("fetches")
        )
        answers_df = fetches.join_timely_responses(
            coalesce_if_small(requests_df.unionByName(open_requests_df)),
            responses_df,
            response_count,
        )
        matched_ids_df = answers_df.select(
            F.col("detail_response_id").alias("taken")
        ).distinct()
        updated_df = coalesce_if_small(selection_df).join(
            matched_ids_df, F.col("response_id") == F.col("taken"), "left"
        )
        updated_df = updated_df.withColumns(
            {"was_stored": F.col("is_stored"), "is_stored": F.col("taken").isNotNull()}
        )
        selection_df, metrics = materialize_with_metrics(
            updated_df.drop("taken"),
            changes=F.count_if(F.col("is_stored") != F.col("was_stored")),
        )
        if not metrics["changes"]:
            requested_df = requests_df.select(
                *CANDIDATE_KEY, F.lit(True).alias("is_requested")
            )
            decision = (
                F.when(~is_pending, "fresh")
                .when(F.col("is_requested"), "requested")
                .otherwise("shared")
            )
            return marked_df.join(requested_df, CANDIDATE_KEY, "left").withColumn(
                "decision", decision
            )


def _select_requests(decisions_df: DataFrame) -> DataFrame:
    return decisions_df.filter(F.col("decision") == "requested").select(
        CANDIDATE_COLUMNS
    )


def _get_event_sources(store: CycleStore) -> dict[str, EventSource]:
    return {
        "details": EventSource(
            store.catalogue,
            lambda df: filter_detail_rows(df).select("tweet_id", "created_at"),
        ),
        "requests": EventSource(
            store.decisions,
            lambda df: _select_requests(df).select("candidate_id", "requested_at"),
        ),
    }


def _get_undecided_candidates(
    parsed: DataFrame, hours: HourCounts, store: CycleStore, **events: DataFrame
) -> tuple[DataFrame, int]:
    """Return the batch's undecided candidates and their count, flagging those not covered by each set of ``events``."""
    marked_df = explode_candidates(parsed).join(
        store.decisions.read(hours), CANDIDATE_KEY, "left_anti"
    )
    for flag_col, events_df in events.items():
        marked_df = mark_uncovered(marked_df, events_df, flag_col, sum(hours.values()))
    undecided_df, metrics = materialize_with_metrics(marked_df)
    return undecided_df, metrics["rows"]


def run_batch(
    parsed: DataFrame, store: CycleStore, state: EventState, lookup: StateLookup
) -> int:
    """Process one deduplicated batch of ``parse_responses`` output and return the number of sightings inserted."""
    details_df = stages.filter_by_kind(parsed, DETAIL)
    detail_response_ids = F.when(F.col("kind") == DETAIL, F.array("response_id"))
    hourly_counts = sizes_by_hour(
        parsed.withColumn("details", detail_response_ids),
        "rejects",
        "candidates",
        "details",
    )
    page_hours = hourly_counts["candidates"]
    detail_hours = hourly_counts["details"]
    posts_df = parsed.select(F.explode("candidates.candidate_id").alias("post")).union(
        details_df.select("focal_id")
    )
    is_small_batch = (
        sum(page_hours.values()) + sum(detail_hours.values()) <= skipping.FEW_IDS
    )
    post_ids = (
        skipping.collect_pushdown_ids(posts_df, "post") if is_small_batch else None
    )

    def buffer_details() -> tuple[DataFrame, DataFrame, int]:
        store.held.append(details_df, detail_hours)
        buffered_df = store.held.read(
            hours_around(page_hours, after=DETAIL_TTL) | set(detail_hours)
        )
        buffered_df = buffered_df.filter(
            skipping.build_pushdown_filter("focal_id", post_ids)
        )
        return buffered_df, *_get_buffered_responses(buffered_df, posts_df)

    # Read this batch's requests back from the store, because an earlier attempt may already have written them.
    def read_batch_requests() -> DataFrame:
        batch_requests_df = _select_requests(store.decisions.read(page_hours)).join(
            parsed, "response_id", "left_semi"
        )
        return batch_requests_df.withColumn("is_own", F.lit(True))

    def read_open_requests() -> DataFrame:
        unmatched_df = store.unmatched.read().filter(
            skipping.build_pushdown_filter("candidate_id", post_ids)
        )
        relevant_df = unmatched_df.join(
            posts_df.toDF("candidate_id").distinct(), "candidate_id", "left_semi"
        )
        return materialize(
            read_batch_requests().unionByName(relevant_df, allowMissingColumns=True)
        )

    def get_recent_events(kind: str) -> DataFrame:
        return state.events(kind, lookup, page_hours).filter(
            skipping.build_pushdown_filter("post", post_ids)
        )

    (
        (buffered_df, responses_df, response_count),
        (undecided_df, undecided_count),
        open_requests_df,
        _,
    ) = run_concurrently(
        store.spark,
        buffer_details,
        lambda: _get_undecided_candidates(
            parsed,
            page_hours,
            store,
            is_pending=get_recent_events("details"),
            is_unrequested=get_recent_events("requests"),
        ),
        read_open_requests,
        lambda: store.rejects.append(
            stages.explode_rejects(parsed), hourly_counts["rejects"]
        ),
    )

    if undecided_count:
        decisions_df = _decide_candidates(
            undecided_df,
            undecided_count,
            open_requests_df.drop("reasons", "is_own"),
            responses_df,
            response_count,
        )
        store.decisions.append(decisions_df, page_hours)
    requests_df = (
        read_batch_requests()
        .unionByName(open_requests_df)
        .groupBy(*CANDIDATE_COLUMNS)
        .agg(F.max("is_own").alias("is_own"))
    )
    answers_df = materialize(
        fetches.join_timely_responses(requests_df, responses_df, response_count)
    )

    matched_ids_df = answers_df.select(
        F.col("detail_response_id").alias("response_id")
    ).distinct()
    pages_df = stages.filter_by_kind(parsed, TIMELINE).select(buffered_df.columns)
    to_store_df = pages_df.unionByName(
        buffered_df.join(matched_ids_df, "response_id", "left_semi")
    )
    inserted_count, _ = run_concurrently(
        store.spark,
        lambda: store.catalogue.add_sightings(stages.explode_sightings(to_store_df)),
        lambda: store.answers.append(answers_df),
    )
    # Write other runs' requests only to close them; otherwise this could reopen one that was answered concurrently.
    outcomes_df = requests_df.join(
        answers_df.select(*CANDIDATE_KEY, "answered_at"), CANDIDATE_KEY, "left"
    )
    is_answered = F.isnotnull("answered_at")
    store.unmatched.upsert(
        outcomes_df.filter(F.col("is_own") | is_answered), delete=is_answered
    )
    return inserted_count


def _stage_batch(batch: DataFrame, spark: SparkSession) -> tuple[DataFrame, dict]:
    """Deduplicate and stage a batch. Return it as read by ``spark``, with its ``responses`` count and ``slots``.

    Adaptive query execution is disabled in the batch's own session, as in any stateful stream. In that session, each of
    the cycle's many small shuffles would run one task per state partition.
    """
    path = scratch_path(spark, "batch")
    observation = Observation()
    aggregates = F.count("response_id").alias("responses"), F.collect_set(
        "memory.slot"
    ).alias("slots")
    batch.dropDuplicates(["response_id", "memory"]).observe(
        observation, *aggregates
    ).write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path), observation.get


def start_cycle(
    responses: DataFrame,
    store: CycleStore,
    schedule: Schedule,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start the cycle on a stream of responses. Late data is never dropped; see ``EventState`` for ``lateness``."""
    state = EventState(_get_event_sources(store), schedule, lateness)
    parsed_stream = share_via_shuffle(parse_responses(responses))
    lookup_keys_df = parsed_stream.select(
        F.explode_outer("candidates.candidate_id"), "received_at"
    ).dropna()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        staged_df, metrics = _stage_batch(batch, store.spark)
        if metrics["responses"]:
            parsed = staged_df.filter(F.isnotnull("response_id")).drop("memory")
            inserted_count = run_batch(
                parsed,
                store,
                state,
                state.recall(staged_df, metrics["slots"], batch_id),
            )
            log.info("batch %d: %d rows inserted", batch_id, inserted_count)
        state.finish_batch()

    combined_stream = parsed_stream.unionByName(
        state.answers(lookup_keys_df), allowMissingColumns=True
    )
    return start(
        combined_stream,
        process_batch,
        schedule,
        "update",
        ROCKSDB_STATE_SETTINGS | _DISABLE_NO_DATA_BATCHES,
    )
