"""Jobs run by each instance of a fleet. Instances share only storage paths and do not know the fleet size."""

import logging
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from feedlake.functions.responses import DETAIL, TIMELINE
from feedlake.functions.times import within_hours
from feedlake.jobs.ingest import parse_responses, sizes_by_hour
from feedlake.jobs.work_list import WorkList
from feedlake.operators import responses as stages
from feedlake.session import run_concurrently
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.layout import HourCounts
from feedlake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

BATCHES = 3


@dataclass(frozen=True)
class InstanceReport:
    """Number of catalogue rows and work list requests added by a run. Both are zero when rerunning a completed run."""

    rows_inserted: int
    requests: int


def _split_into_batches(
    parsed: DataFrame, num_batches: int, *array_cols: str
) -> list[tuple[DataFrame, dict[str, HourCounts]]]:
    """Deduplicate responses and split them into consecutive whole-hour batches, each with its ``sizes_by_hour``."""
    deduplicated = materialize(
        stages.once(parsed, "source_instance", "received_at", *array_cols)
    )
    sizes = sizes_by_hour(deduplicated, *array_cols)
    hours = sorted(set().union(*sizes.values()))
    batches = []
    for start, end in pairwise(
        sorted({len(hours) * i // num_batches for i in range(num_batches + 1)})
    ):
        batch_hours = set(hours[start:end])
        batch_sizes = {
            name: {hour: n for hour, n in sizes[name].items() if hour in batch_hours}
            for name in array_cols
        }
        batches.append(
            (deduplicated.filter(within_hours("received_at", batch_hours)), batch_sizes)
        )
    return batches


def append_responses(
    responses: DataFrame, catalogue_path: str, batches: int = BATCHES
) -> int:
    """Append the posts from timeline and detail responses to a shared catalogue and return the inserted row count.

    Each batch is visible to all readers once committed. An interrupted run is safe to rerun.
    """
    catalogue = Catalogue(responses.sparkSession, catalogue_path)
    with scratch_scope(catalogue.spark):
        inserted = sum(
            catalogue.add_sightings(
                stages.explode_sightings(batch), counts=sizes["kept"]
            )
            for batch, sizes in _split_into_batches(
                stages.parse_threads(responses, TIMELINE, DETAIL), batches, "kept"
            )
        )
    log.info("writer finished: %d rows inserted", inserted)
    return inserted


def update_work_list(
    responses: DataFrame,
    catalogue_path: str,
    work_list_path: str,
    batches: int = BATCHES,
) -> InstanceReport:
    """Add timeline candidates to a shared ``WorkList`` and append the posts from detail responses to its catalogue.

    Each batch is visible to all readers once committed. An interrupted run is safe to rerun.
    """
    spark = responses.sparkSession
    work_list = WorkList(spark, work_list_path, Catalogue(spark, catalogue_path))
    inserted = 0
    enqueued = 0
    pages = parse_responses(responses, TIMELINE).drop("kept")
    parsed = pages.unionByName(
        parse_responses(responses, DETAIL), allowMissingColumns=True
    )
    with scratch_scope(spark):
        for batch, sizes in _split_into_batches(parsed, batches, "kept", "candidates"):
            row_count, request_count = run_concurrently(
                spark,
                partial(
                    work_list.catalogue.add_sightings,
                    stages.explode_sightings(batch),
                    counts=sizes["kept"],
                ),
                partial(work_list.enter, batch, sizes["candidates"]),
            )
            inserted, enqueued = inserted + row_count, enqueued + request_count
    log.info("run finished: %d rows inserted, %d requests entered", inserted, enqueued)
    return InstanceReport(inserted, enqueued)
