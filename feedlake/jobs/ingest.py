"""Ingest captured responses and individual results into the catalogue."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.records import envelope_columns
from feedlake.functions.responses import DETAIL, TIMELINE, rejects
from feedlake.functions.times import HOUR, hours_around, time_slot
from feedlake.jobs.store import CANDIDATE_FIELDS, CatalogueReader, Store
from feedlake.operators import candidates, detail
from feedlake.operators import responses as stages
from feedlake.operators.provenance import with_provenance
from feedlake.operators.results import normalize_results
from feedlake.operators.skew import lookup_join, small_lookup_join
from feedlake.session import run_concurrently
from feedlake.sources.layout import HourCounts
from feedlake.sources.scratch import materialize, materialize_with_metrics
from feedlake.sources.tables import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleReport:
    """Counts of rows that a cycle added to each table; all 0 when a completed cycle is rerun."""

    rows_inserted: int
    rejects: int
    candidates: int


@dataclass(frozen=True)
class AppendReport:
    """Counts of posts inserted and of posts routed to the unattributed table because they have no source instance."""

    rows_inserted: int
    rows_set_aside: int


def parse_responses(
    responses: DataFrame, *kinds: str, is_wanted: Column | None = None
) -> DataFrame:
    """Parse delivered responses of ``kinds`` (both by default), replacing ``body`` with the columns ingestion needs.

    Responses excluded by ``is_wanted`` still produce rejects, but their results are not expanded or built into records.
    """
    kinds = kinds or (TIMELINE, DETAIL)
    header_cols = [name for name in responses.columns if name != "body"]
    parsed = stages.parse_nodes(responses, *kinds, is_wanted=is_wanted)
    threads = stages.with_threads(candidates.with_candidates(parsed))
    return threads.select(
        *header_cols, "kept", "candidates", rejects(*kinds).alias("rejects")
    )


def sizes_by_hour(parsed: DataFrame, *array_cols: str) -> dict[str, HourCounts]:
    """Count the elements of each of ``array_cols`` per hour, omitting hours with none."""
    totals = (F.sum(F.array_size(name)).alias(name) for name in array_cols)
    hourly_rows = (
        parsed.groupBy(time_slot("received_at", HOUR).alias("hour"))
        .agg(*totals)
        .collect()
    )
    return {
        name: {row["hour"]: row[name] for row in hourly_rows if row[name]}
        for name in array_cols
    }


def flag_pending_candidates(
    parsed: DataFrame, hours: HourCounts, read_catalogue: CatalogueReader
) -> DataFrame:
    """Return candidates with ``is_pending``, reading only the catalogue hours that may contain an unexpired detail."""
    history = read_catalogue(hours_around(hours, before=candidates.DETAIL_TTL))
    return candidates.mark_pending(
        candidates.explode_candidates(parsed),
        history,
        candidate_count=sum(hours.values()),
    )


def _stage_distinct_responses(
    parsed: DataFrame,
) -> tuple[DataFrame, dict[str, HourCounts]]:
    deduplicated = materialize(parsed.dropDuplicates(["response_id"]))
    return deduplicated, sizes_by_hour(deduplicated, "kept", "rejects", "candidates")


def run_cycle(
    responses: DataFrame, store: Store, seed: DataFrame | None = None
) -> CycleReport:
    """Ingest posts from all timeline pages and from the detail responses that match a pending candidate.

    Pending candidates with no match remain in ``store.unmatched`` and are retried in later cycles. If given, the
    ``seed`` catalogue is loaded while the pages are parsed. Each body is parsed once: the pages first, then the detail
    responses once it is known which of them are needed.

    Candidate statuses are persisted before any post and never updated. A rerun reads them back, so its outcome is not
    affected by details written in the first attempt or by rows that retention has since deleted.
    """
    (pages, page_counts), _ = run_concurrently(
        store.spark,
        lambda: _stage_distinct_responses(parse_responses(responses, TIMELINE)),
        lambda: seed is not None and store.catalogue.load(seed),
    )
    hours = page_counts["candidates"]
    candidate_count = store.candidates.append(
        flag_pending_candidates(pages, hours, store.catalogue.read), hours
    )
    batch_pending = (
        store.candidates.read(hours)
        .filter("is_pending")
        .join(pages, "response_id", "left_semi")
    )
    all_pending = batch_pending.withColumnRenamed("is_pending", "is_own").unionByName(
        store.unmatched.read(), allowMissingColumns=True
    )
    pending, metrics = materialize_with_metrics(
        all_pending.groupBy(*CANDIDATE_FIELDS).agg(F.max("is_own").alias("is_own"))
    )

    pending_ids = pending.select(
        F.col("candidate_id").alias("focal_id"), F.lit(True).alias("is_wanted")
    ).distinct()
    flagged = small_lookup_join(
        stages.filter_by_kind(responses, DETAIL),
        pending_ids,
        ["focal_id"],
        "response_id",
        "left",
        metrics["rows"],
    )
    details, detail_counts = _stage_distinct_responses(
        parse_responses(flagged, DETAIL, is_wanted=F.col("is_wanted"))
    )
    parsed = pages.unionByName(details.drop("is_wanted"))
    total_counts = {
        name: Counter(page_counts[name]) + Counter(detail_counts[name])
        for name in ("kept", "rejects")
    }
    inserted_count, rejected_count = run_concurrently(
        store.spark,
        lambda: store.catalogue.add_sightings(
            stages.explode_sightings(parsed), counts=total_counts["kept"]
        ),
        lambda: store.rejects.append(
            stages.explode_rejects(parsed), total_counts["rejects"]
        ),
    )

    captured_ids = detail.extract_headers(details).select(
        F.col("focal_id").alias("candidate_id"), F.lit(True).alias("is_answered")
    )
    match_status = lookup_join(
        pending,
        captured_ids.distinct(),
        ["candidate_id"],
        "response_id",
        "left",
        metrics["rows"],
    )
    # Only write deletes for other runs' candidates; upserting them could reinsert one that was matched concurrently.
    store.unmatched.upsert(
        match_status.filter("is_own OR is_answered"),
        delete=F.col("is_answered").isNotNull(),
    )

    report = CycleReport(inserted_count, rejected_count, candidate_count)
    log.info("cycle finished: %s", report)
    return report


def ingest(
    spark: SparkSession,
    responses_path: str,
    store_path: str,
    seed_path: str | None = None,
) -> CycleReport:
    """Run one ingestion cycle on a Parquet table of responses, optionally seeding the catalogue from ``seed_path``."""
    seed = read_parquet(spark, seed_path, "catalogue") if seed_path else None
    return run_cycle(
        read_parquet(spark, responses_path, "responses"), Store(spark, store_path), seed
    )


def append_results(
    post_results: DataFrame, collectors: DataFrame, store: Store
) -> AppendReport:
    """Append the posts from a batch of individual results, attributed to the instance that captured them."""
    posts = normalize_results(post_results).select(*store.unattributed.schema.names)
    enriched = materialize(with_provenance(posts, collectors))
    instance = F.col("source_instance")
    sightings = enriched.filter(instance.isNotNull()).select(
        *envelope_columns(F.col("post"), instance, F.col("received_at")),
        "result_id",
        "seq"
    )
    return AppendReport(
        rows_inserted=store.catalogue.add_sightings(sightings, origin="result_id"),
        rows_set_aside=store.unattributed.append(enriched.filter(instance.isNull())),
    )
