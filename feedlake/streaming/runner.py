"""Helpers for running ``foreachBatch`` streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.skew import deduplicate_within_batches
from feedlake.session import is_single_process
from feedlake.sources.scratch import scratch_scope

# Keep state that grows with the data on executor disks, and checkpoint only its changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval. Without ``every``, it uses the ``availableNow`` trigger.

    ``upkeep`` is a maintenance callback invoked after each batch, as part of the stream's own run.
    """

    checkpoint: str
    every: timedelta | None = None
    upkeep: Callable[[], None] | None = None


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session, so that a starting stream inherits them."""
    if is_single_process(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            **settings,
        }
    with _START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several sinks. Lost blocks are recomputed from its source files."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def share_via_shuffle(df: DataFrame) -> DataFrame:
    """Add a shuffle so that the branches of one query reuse an expensive stream instead of recomputing it.

    A stream cannot be cached, but its branches reuse an identical exchange. Partitioning by every column prevents
    per-branch column pruning, and including the source partition id keeps duplicate rows from causing skew.
    Columns are re-aliased afterwards, or the first branch of a union would keep aliases that the others lose.
    """
    return df.repartition(F.spark_partition_id(), *df.columns).toDF(*df.columns)


def deduplicate_stream(
    df: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Drop duplicate rows from a stream, both within and across batches.

    If ``lateness`` is set, a watermark evicts state and drops rows that far behind the latest ``time_col`` value.
    """
    deduplicated = deduplicate_within_batches(df)
    if lateness is not None:
        deduplicated = deduplicated.withWatermark(
            time_col, f"{int(lateness.total_seconds())} seconds"
        )
    return deduplicated.dropDuplicates()


def start(
    df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch(batch, batch_id)``. Restarts replay an unfinished batch with the same id."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            on_batch(batch, batch_id)
            if schedule.upkeep:
                schedule.upkeep()

    # Batches are processed on a Spark thread, which needs the caller's context to be part of the same run.
    interval = schedule.every
    caller_context = copy_context()
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval.total_seconds()} seconds"}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", schedule.checkpoint
    )
    with _temporary_defaults(df.sparkSession, settings or {}):
        return (
            writer.trigger(**trigger)
            .foreachBatch(partial(caller_context.run, process_batch))
            .start()
        )
