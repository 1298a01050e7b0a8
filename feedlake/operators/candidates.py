"""Find timeline posts that need a detail response, and check whether any instance has fetched one recently."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import count_where, let, record
from feedlake.functions.fields import as_post, tags
from feedlake.functions.responses import TIMELINE
from feedlake.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    hours_around,
    micros,
    micros_between,
    time_slot,
)
from feedlake.operators import skew
from feedlake.operators.responses import once, parse_nodes
from feedlake.operators.sequences import as_of_join
from feedlake.sources import skipping
from feedlake.sources.scratch import materialize_with_metrics

DETAIL_TTL = timedelta(hours=72)
CANDIDATE_COLUMNS = ["response_id", "candidate_id", "reasons", "requested_at"]


def _article_ids() -> Column:
    return F.filter("nodes", lambda node: node["is_article"])["id"]


def _is_tail(node: Column) -> Column:
    return node["is_tail"] & (node["path"] == "")


def _tail_ids() -> Column:
    return F.filter("nodes", _is_tail)["id"]


def _missing_parent_ids() -> Column:
    return F.array_except(
        F.filter("nodes.reply_to_id", lambda parent_id: parent_id != ""), "nodes.id"
    )


def with_candidates(parsed: DataFrame) -> DataFrame:
    """Add ``candidates``, an array of ``struct(candidate_id, reasons)`` built from ``nodes``; null for detail responses.

    Timelines show only the preview of an article and the end of a long conversation, and often omit a reply's parent.
    Each of these cases is a reason to fetch a detail response.
    """
    ids_by_reason = {
        "article": _article_ids(),
        "conversation_tail": _tail_ids(),
        "missing_parent": _missing_parent_ids(),
    }

    def build_candidates(ids: Column) -> Column:
        def build_candidate(post_id: Column) -> Column:
            reasons = (
                F.when(F.array_contains(ids[reason], post_id), reason)
                for reason in sorted(ids_by_reason)
            )
            return record(candidate_id=post_id, reasons=F.concat_ws(",", *reasons))

        return F.transform(
            F.array_distinct(F.concat(*(ids[reason] for reason in ids_by_reason))),
            build_candidate,
        )

    return parsed.withColumn(
        "candidates",
        F.when(
            F.col("kind") == TIMELINE, let(record(**ids_by_reason), build_candidates)
        ),
    )


def parse_candidates(responses: DataFrame) -> DataFrame:
    """Return each received timeline page with its ``candidates``."""
    return with_candidates(parse_nodes(responses, TIMELINE)).select(
        "response_id", "received_at", "candidates"
    )


def explode_candidates(pages: DataFrame) -> DataFrame:
    """Explode already deduplicated pages into one row per candidate, with ``CANDIDATE_COLUMNS``."""
    return pages.select(
        "response_id",
        F.inline("candidates"),
        F.col("received_at").alias("requested_at"),
    )


def detail_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per page and post that needs a detail response, with the reasons."""
    return explode_candidates(
        once(parse_candidates(responses), "received_at", "candidates")
    )


def find_missing_parents(responses: DataFrame) -> DataFrame:
    """Return the replies whose parent is not on the same page."""
    links = F.transform(
        "nodes",
        lambda node, seq: record(
            seq=seq, id=node["id"], reply_to_id=node["reply_to_id"]
        ),
    )
    orphans = let(
        _missing_parent_ids(),
        lambda ids: F.filter(
            links, lambda link: F.array_contains(ids, link["reply_to_id"])
        ),
    )
    return once(parse_nodes(responses, TIMELINE), orphans.alias("orphans")).select(
        "response_id", F.inline("orphans")
    )


def find_tagged_candidates(responses: DataFrame) -> DataFrame:
    """Return the post observations whose tags require a detail response."""

    def build_tagged_candidate(node: Column, seq: Column) -> Column:
        joined_tags = F.array_join(
            tags(node, as_post(node["result"]), _is_tail(node)), ","
        )
        return F.when(
            node["is_article"] | _is_tail(node),
            record(seq=seq, id=node["id"], tags=joined_tags),
        )

    tagged = F.array_compact(F.transform("nodes", build_tagged_candidate)).alias(
        "tagged"
    )
    return once(parse_nodes(responses, TIMELINE), tagged).select(
        "response_id", F.inline("tagged")
    )


def filter_detail_rows(catalogue: DataFrame) -> DataFrame:
    """Return timestamped catalogue rows from detail responses, focal or not, excluding embedded posts."""
    return catalogue.filter(
        (F.col("tweet_data.tweet_source") == "detail") & F.col("created_at").isNotNull()
    )


def get_fresh_hours(as_of: datetime, ttl: timedelta = DETAIL_TTL) -> set[int]:
    """Return the catalogue hours that may contain detail rows still fresh at ``as_of``."""
    return hours_around([(as_utc(as_of) - EPOCH) // HOUR], before=ttl)


def recent_details(
    catalogue: DataFrame, as_of: datetime, ttl: timedelta = DETAIL_TTL
) -> DataFrame:
    """Return the detail rows that are fresh at ``as_of``. A row exactly ``ttl`` old has expired."""
    created_at = F.col("created_at")
    now = as_utc(as_of)
    return filter_detail_rows(catalogue).filter(
        (created_at > F.lit(now - ttl)) & (created_at <= F.lit(now))
    )


def mark_uncovered(
    candidates: DataFrame,
    events: DataFrame,
    output_col: str,
    candidate_count: int,
    ttl: timedelta = DETAIL_TTL,
) -> DataFrame:
    """Add ``output_col``, true if the post has no event in the ``ttl`` window ending at ``requested_at``.

    ``events`` holds ``(post id, time)`` rows. With time bucketed into slots of length ``ttl``, a request's window
    spans the end of the previous slot and the start of its own. Only the last event of the previous slot and the first
    of its own matter, so the range join becomes a lookup into a table that is aggregated map-side, regardless of how
    many events a post has.
    """
    events = events.toDF("candidate_id", "at")
    event_time = F.col("at")
    event_slot = time_slot("at", ttl)
    is_event_slot = F.col("slot") == event_slot
    boundary_events = (
        events.withColumn("slot", F.explode(F.array(event_slot, event_slot + 1)))
        .groupBy("candidate_id", "slot")
        .agg(
            F.min(F.when(is_event_slot, event_time)).alias("first_in_slot"),
            F.max(F.when(~is_event_slot, event_time)).alias("last_before_slot"),
        )
    )
    bucketed = candidates.withColumn("slot", time_slot("requested_at", ttl))
    joined = skew.lookup_join(
        bucketed,
        boundary_events,
        ["candidate_id", "slot"],
        "response_id",
        "left",
        candidate_count,
    )
    is_covered = (F.col("first_in_slot") <= F.col("requested_at")) | (
        micros_between("last_before_slot", "requested_at") < micros(ttl)
    )
    return joined.select(
        *candidates.columns, (~is_covered.eqNullSafe(True)).alias(output_col)
    )


def mark_pending(
    candidates: DataFrame,
    catalogue: DataFrame,
    ttl: timedelta = DETAIL_TTL,
    candidate_count: int | None = None,
) -> DataFrame:
    """Add ``is_pending``, true if no detail row for the post was stored in the ``ttl`` window ending at ``requested_at``.

    If ``candidate_count`` is omitted, the candidates are materialized and counted first to avoid reparsing their pages.
    """
    if candidate_count is None:
        candidates, counts = materialize_with_metrics(candidates)
        candidate_count = counts["rows"]
    details = filter_detail_rows(catalogue).select(
        F.col("tweet_id").alias("candidate_id"), "created_at"
    )
    if candidate_count <= skipping.FEW_IDS:
        details = details.filter(
            skipping.build_pushdown_filter(
                "candidate_id",
                skipping.collect_pushdown_ids(candidates, "candidate_id"),
            )
        )
    elif candidate_count <= skew.BROADCAST_ROWS:
        details = details.join(
            F.broadcast(candidates.select("candidate_id")), "candidate_id", "left_semi"
        )
    return mark_uncovered(candidates, details, "is_pending", candidate_count, ttl)


def find_pending_details(
    responses: DataFrame, catalogue: DataFrame, ttl: timedelta = DETAIL_TTL
) -> DataFrame:
    """Return the candidates for which no instance fetched a detail response within ``ttl`` before their page arrived."""
    return (
        mark_pending(detail_candidates(responses), catalogue, ttl)
        .filter("is_pending")
        .drop("is_pending")
    )


def has_detail(
    lookups: DataFrame, catalogue: DataFrame, ttl: timedelta = DETAIL_TTL
) -> DataFrame:
    """For each lookup, return the time of the post's latest detail row as of ``asked_at`` and whether it was fresh."""
    id_filter = skipping.build_pushdown_filter(
        "tweet_id", skipping.collect_pushdown_ids(lookups, "tweet_id")
    )
    details = (
        filter_detail_rows(catalogue)
        .filter(id_filter)
        .select("tweet_id", "created_at")
        .distinct()
    )
    last_detail_at = F.col("nearest.created_at")
    return as_of_join(lookups, details, "tweet_id", "asked_at", "created_at").select(
        "lookup_id",
        (micros_between(last_detail_at, "asked_at") < micros(ttl))
        .eqNullSafe(True)
        .alias("has_detail"),
        last_detail_at.alias("last_detail_at"),
    )


def _outcome_counts() -> list[Column]:
    is_candidate = F.col("candidate_id").isNotNull()
    return [
        F.count_if(is_candidate & F.col("is_pending")).alias("to_fetch"),
        F.count_if(is_candidate & ~F.col("is_pending")).alias("skipped"),
    ]


def count_detail_outcomes(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each page with candidates, count those to fetch and those skipped because a fresh detail row exists."""
    return (
        mark_pending(detail_candidates(responses), catalogue)
        .groupBy("response_id")
        .agg(*_outcome_counts())
    )


def candidate_stats(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count replies, articles, conversation tails and candidate outcomes per page, including empty pages."""
    counters = {
        "replies": count_where(
            F.col("nodes.reply_to_id"), lambda parent_id: parent_id != ""
        ),
        "articles": F.size(_article_ids()).cast("long"),
        "tails": F.size(_tail_ids()).cast("long"),
    }
    pages = with_candidates(parse_nodes(responses, TIMELINE)).withColumns(counters)
    candidates = once(pages, "received_at", "candidates", *counters).select(
        "response_id",
        *counters,
        F.inline_outer("candidates"),
        F.col("received_at").alias("requested_at")
    )
    flagged = mark_pending(candidates, catalogue)
    return flagged.groupBy("response_id", *counters).agg(
        F.count("candidate_id").alias("candidates"), *_outcome_counts()
    )
