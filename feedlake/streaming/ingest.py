"""Streaming ingestion of responses into the catalogue.

These streams are stateless. A redelivered response is deduplicated against the stored rows for its hour, so duplicates
may arrive arbitrarily late.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.jobs.ingest import flag_pending_candidates, parse_responses, sizes_by_hour
from feedlake.jobs.store import CANDIDATE_FIELDS, CANDIDATE_KEY, CatalogueReader, Store
from feedlake.operators import responses as stages
from feedlake.operators.candidates import parse_candidates
from feedlake.schemas import struct_of
from feedlake.session import run_concurrently
from feedlake.sources.day_table import DayTable
from feedlake.streaming.runner import Schedule, cached, start

log = logging.getLogger(__name__)


def _log_batch(batch_id: int, rows_inserted: int) -> None:
    log.info("batch %d: %d rows inserted", batch_id, rows_inserted)


def start_ingest(
    responses: DataFrame,
    store: Store,
    schedule: Schedule,
    report: Callable[[int, int], None] = _log_batch,
) -> StreamingQuery:
    """Append the posts and rejects of all pages and details, calling ``report(batch_id, rows_inserted)`` per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.dropDuplicates(["response_id"])) as parsed:
            hourly_counts = sizes_by_hour(parsed, "kept", "rejects")
            rows_inserted, _ = run_concurrently(
                store.spark,
                lambda: store.catalogue.add_sightings(
                    stages.explode_sightings(parsed), counts=hourly_counts["kept"]
                ),
                lambda: store.rejects.append(
                    stages.explode_rejects(parsed), hourly_counts["rejects"]
                ),
            )
        report(batch_id, rows_inserted)

    return start(parse_responses(responses).drop("candidates"), write_batch, schedule)


def queue_table(spark: SparkSession, path: str) -> DayTable:
    """Return the queue table that ``start_pending_details`` appends to."""
    return DayTable(
        spark, path, struct_of(**CANDIDATE_FIELDS), "requested_at", CANDIDATE_KEY
    )


def start_pending_details(
    responses: DataFrame,
    read_catalogue: CatalogueReader,
    queue: DayTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Enqueue the candidates on incoming pages that have no fresh detail in the catalogue when their batch runs."""

    def enqueue_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.dropDuplicates(["response_id"])) as pages:
            hourly_counts = sizes_by_hour(pages, "candidates")["candidates"]
            queue.append(
                flag_pending_candidates(pages, hourly_counts, read_catalogue).filter(
                    "is_pending"
                ),
                hourly_counts,
            )

    return start(parse_candidates(responses), enqueue_batch, schedule)
