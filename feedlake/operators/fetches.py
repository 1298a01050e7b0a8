"""Match pending candidates to their captured detail responses and schedule fetches."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.arrays import last
from feedlake.functions.times import micros, micros_between
from feedlake.operators import detail, skew
from feedlake.operators.candidates import DETAIL_TTL
from feedlake.operators.sequences import Ordering, as_of_join, with_previous
from feedlake.operators.skew import lookup_join
from feedlake.sources.scratch import materialize_with_metrics

# Maximum requests per post in one pass of build_fetch_schedule. Spark applies limits up to 1000 before the shuffle.
REQUESTS_PER_PASS = 500


def aggregate_pending_posts(pending: DataFrame) -> DataFrame:
    """Return the page count and earliest request time of each pending post, keyed by ``focal_id``."""
    return pending.groupBy(F.col("candidate_id").alias("focal_id")).agg(
        F.count("*").alias("pending_pages"),
        F.min("requested_at").alias("first_requested_at"),
    )


def match_details(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the detail responses whose focal post is pending on any page, regardless of instance or time."""
    matched = lookup_join(
        detail.extract_headers(responses),
        aggregate_pending_posts(pending),
        ["focal_id"],
        "response_id",
    )
    return matched.select(
        "response_id", "focal_id", "pending_pages", "first_requested_at"
    )


def with_detail_responses(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``detail_response_id`` and ``answered_at``: the post's first detail response at or after ``requested_at``."""
    responses = headers.select(
        F.col("focal_id").alias("candidate_id"), "received_at", "response_id"
    )
    return as_of_join(
        requests, responses, "candidate_id", "requested_at", "received_at", forward=True
    ).select(
        *requests.columns,
        F.col("nearest.response_id").alias("detail_response_id"),
        F.col("nearest.received_at").alias("answered_at"),
    )


def join_timely_responses(
    requests: DataFrame,
    headers: DataFrame,
    header_count: int,
    ttl: timedelta = DETAIL_TTL,
) -> DataFrame:
    """Like ``with_detail_responses``, but return only the requests that got a response within ``ttl``.

    Expects few requests per post, as produced by ``select_fetches_by_post``. A post may have any number of responses.
    """
    responses = headers.select(
        F.col("focal_id").alias("candidate_id"),
        F.col("response_id").alias("detail_response_id"),
        F.col("received_at").alias("answered_at"),
    )
    pairs = lookup_join(
        responses,
        requests,
        ["candidate_id"],
        "detail_response_id",
        fact_rows=header_count,
    )
    within_ttl = pairs.filter(
        micros_between("requested_at", "answered_at").between(0, micros(ttl) - 1)
    )
    first = within_ttl.groupBy(*requests.columns).agg(
        F.min(F.struct("answered_at", "detail_response_id")).alias("first")
    )
    return first.select(
        *requests.columns, "first.detail_response_id", "first.answered_at"
    )


def compute_wait_times(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute how long each pending candidate waited for its detail response, or null if none has arrived."""
    wait_time = micros_between("requested_at", "answered_at").alias("wait_us")
    joined = with_detail_responses(pending, detail.extract_headers(responses))
    return joined.select("response_id", "candidate_id", "detail_response_id", wait_time)


def redundant_details(responses: DataFrame, ttl: timedelta = DETAIL_TTL) -> DataFrame:
    """Return the detail fetches received within ``ttl`` of the previous fetch of the same post."""
    ordering = Ordering.by_time(["focal_id"], "received_at", "response_id")
    paired = with_previous(
        detail.extract_headers(responses),
        ordering,
        "response_id",
        "received_at",
        "source_instance",
    )
    return paired.select(
        "response_id",
        "focal_id",
        F.col("previous.response_id").alias("previous_response_id"),
        micros_between("previous.received_at", "received_at").alias("gap_us"),
        (F.col("previous.source_instance") == F.col("source_instance")).alias(
            "same_instance"
        ),
    ).filter(F.col("gap_us") < micros(ttl))


def _resolve_fetches(requests: DataFrame, ttl: timedelta) -> DataFrame:
    """Collect each post's requests into a sorted ``queue``, which must fit in one task, and select its ``fetches``."""

    def append_if_uncovered(acc: Column, request: Column) -> Column:
        is_covered = micros_between(
            last(acc)["requested_at"], request["requested_at"]
        ) < micros(ttl)
        return F.when(is_covered, acc).otherwise(F.concat(acc, F.array(request)))

    queue = F.sort_array(F.collect_list(F.struct("requested_at", "response_id"))).alias(
        "queue"
    )
    fetches = F.aggregate("queue", F.slice("queue", 1, 0), append_if_uncovered)
    return requests.groupBy("candidate_id").agg(queue).withColumn("fetches", fetches)


def _resolve_earliest_fetches(requests: DataFrame, ttl: timedelta) -> DataFrame:
    """Select the ``fetches`` among each post's earliest requests. ``has_more`` flags posts at the per-pass limit."""
    row_number = F.row_number().over(
        Window.partitionBy("candidate_id").orderBy("requested_at", "response_id")
    )
    earliest = requests.withColumn("turn", row_number).filter(
        F.col("turn") <= REQUESTS_PER_PASS
    )
    return (
        _resolve_fetches(earliest, ttl)
        .withColumn("has_more", F.size("queue") == REQUESTS_PER_PASS)
        .drop("queue")
    )


def select_fetches_by_post(
    requests: DataFrame, request_count: int, ttl: timedelta = DETAIL_TTL
) -> DataFrame:
    """Return ``(candidate_id, fetches)``: the requests not covered by an earlier fetch within ``ttl``.

    A post may span several output rows. Each decision depends on the previous one, so a pass resolves the earliest
    requests of every post. Only posts with more requests enter another pass, excluding those already covered. Each pass
    advances by at least ``ttl``, so the time span of the data bounds both the number of passes and the fetches per
    post. If all requests fit in one task, as in most micro-batches, they are resolved at once with no extra Spark job.
    """
    if request_count <= skew.TASK_ROWS:
        return _resolve_fetches(requests, ttl).drop("queue")
    pass_results, remaining = [], requests
    while True:
        earliest = _resolve_earliest_fetches(remaining, ttl)
        resolved, metrics = materialize_with_metrics(
            earliest, unfinished=F.count_if("has_more")
        )
        pass_results.append(resolved.drop("has_more"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.unionByName, pass_results)
        unfinished = resolved.filter("has_more").select(
            "candidate_id", last("fetches")["requested_at"].alias("fetched_at")
        )
        remaining = lookup_join(
            requests,
            unfinished,
            ["candidate_id"],
            "response_id",
            fact_rows=request_count,
        ).filter(micros_between("fetched_at", "requested_at") >= micros(ttl))


def build_fetch_schedule(pending: DataFrame, ttl: timedelta = DETAIL_TTL) -> DataFrame:
    """Build one schedule for all instances: a request is fetched unless its post was already fetched within ``ttl``."""
    requests, metrics = materialize_with_metrics(
        pending.select("response_id", "candidate_id", "requested_at")
    )
    all_fetches = F.sort_array(F.flatten(F.collect_list("fetches"))).alias("fetches")
    fetches = (
        select_fetches_by_post(requests, metrics["rows"], ttl)
        .groupBy("candidate_id")
        .agg(all_fetches)
    )
    request = F.struct("requested_at", "response_id")
    covered_by = last(F.filter("fetches", lambda fetch: fetch <= request))[
        "response_id"
    ]
    return (
        lookup_join(
            requests,
            fetches,
            ["candidate_id"],
            "response_id",
            fact_rows=metrics["rows"],
        )
        .withColumn("covered_by", covered_by)
        .withColumn("is_fetched", F.col("covered_by") == F.col("response_id"))
        .select("response_id", "candidate_id", "is_fetched", "covered_by")
    )
