"""End-to-end service run: ingestion, retention and row count reconciliation."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.records import catalogue_fields
from feedlake.jobs.ingest import run_cycle
from feedlake.jobs.store import Store
from feedlake.sources import upkeep
from feedlake.sources.catalogue import Catalogue, retention_cutoff
from feedlake.sources.scratch import materialize
from feedlake.sources.tables import read_parquet

log = logging.getLogger(__name__)

MAINTENANCE_INTERVAL = timedelta(hours=1)


@dataclass(frozen=True)
class ServiceSettings:
    """Input and output paths, the reference time for retention, and an optional seed catalogue."""

    responses_path: str
    store_path: str
    as_of: datetime
    seed_path: str | None = None

    def __post_init__(self):
        required = {
            "responses_path": self.responses_path,
            "store_path": self.store_path,
            "as_of": self.as_of,
        }
        if missing := [
            name for name, value in required.items() if not str(value or "").strip()
        ]:
            raise ValueError(f"missing required settings: {', '.join(missing)}")


def run_retention(
    spark: SparkSession, catalogue_path: str, as_of: datetime
) -> upkeep.ExpiryResult:
    """Expire catalogue rows that are more than 30 days old at ``as_of`` and return the expired row counts."""
    return Catalogue(spark, catalogue_path).apply_retention(as_of)


def run_compaction(
    spark: SparkSession, catalogue_path: str, as_of: datetime
) -> upkeep.CompactionResult:
    """Compact the catalogue's small files for hours that have ended by ``as_of`` and return compaction metrics."""
    compaction = upkeep.compact(Catalogue(spark, catalogue_path), as_of)
    log.info("compacted %s: %s", catalogue_path, compaction)
    return compaction


def periodic_maintenance(
    store: Store,
    retention: bool = True,
    interval: timedelta = MAINTENANCE_INTERVAL,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> Callable[[], None]:
    """Return a streaming callback that runs retention (if enabled) and compaction at most once per ``interval``."""
    last_run_at = None

    def run_if_due() -> None:
        nonlocal last_run_at
        now = clock()
        if last_run_at is None or now - last_run_at >= interval:
            if retention:
                log.info("expired rows: %s", store.apply_retention(now))
            log.info("compacted: %s", store.compact(now))
            last_run_at = now

    return run_if_due


def run_service(spark: SparkSession, settings: ServiceSettings) -> DataFrame:
    """Run ingestion, then retention, and return row counts per instance: before, inserted, deleted, retired and after.

    Every count is read from storage, before or after retention, so ``rows_after`` can be reconciled with the others.
    See ``upkeep.ExpiryResult`` for the difference between deleted and retired rows.
    """
    store = Store(spark, settings.store_path)
    catalogue, (instance,) = store.catalogue, catalogue_fields("source_instance")
    responses = read_parquet(spark, settings.responses_path, "responses")
    if settings.seed_path:
        catalogue.load(read_parquet(spark, settings.seed_path, "catalogue"))

    def count_by(df: DataFrame, key: Column | str, **conditions: Column) -> DataFrame:
        return df.groupBy(key).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )

    is_new = F.col("id") > catalogue.last_id()
    is_deleted = F.col("is_deleted")
    run_cycle(responses, store)
    while True:
        plan = upkeep.RetentionPlan(catalogue, retention_cutoff(settings.as_of))
        ingested = count_by(
            catalogue.read(snapshot=plan.start),
            instance,
            rows_before=~is_new,
            rows_inserted=is_new,
        )
        expiring_rows = plan.fates(instance)
        expired = count_by(
            expiring_rows,
            "source_instance",
            rows_deleted=is_deleted,
            rows_retired=~is_deleted,
        )
        counts = materialize(ingested.unionByName(expired, allowMissingColumns=True))
        if plan.apply():
            break
    remaining = materialize(
        count_by(catalogue.read(), instance, rows_after=F.lit(True))
    )
    counts = counts.unionByName(remaining, allowMissingColumns=True).fillna(0)
    return counts.groupBy("source_instance").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
