"""The catalogue table: an append-only log with one row per sighting of a post, shared by any number of instances."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.times import DAY, HOUR, as_utc, hours_of, time_slot
from feedlake.schemas import CATALOGUE, INT, LONG, struct_of
from feedlake.sources import upkeep
from feedlake.sources.commits import CommitLog
from feedlake.sources.day_table import DayTable
from feedlake.sources.layout import HourCounts, Layout
from feedlake.sources.skipping import build_pushdown_filter

log = logging.getLogger(__name__)

RETENTION = timedelta(days=30)

# Lineage columns: a sighting's source response or single result, and its position among that document's posts.
ORIGIN = struct_of(response_id=LONG, result_id=LONG, seq=INT)
STORED_CATALOGUE = StructType(CATALOGUE.fields + ORIGIN.fields)

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def retention_cutoff(as_of: datetime, retention: timedelta = RETENTION) -> datetime:
    """Return the earliest ``created_at`` that is still retained at ``as_of``."""
    return as_utc(as_of) - retention


class Catalogue(DayTable):
    """Sightings clustered by hour of ``created_at``, with data skipping on ``tweet_id``. Created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, STORED_CATALOGUE, "created_at", key=["id"], sort_by="tweet_id"
        )
        self.reservations = CommitLog(spark, f"{self.path}/_ids")

    def read_days(self, start: date, end: date) -> DataFrame:
        """Read only the rows for the UTC days from ``start`` to ``end`` inclusive, pruning files for other days."""
        return self.read(
            hours_of(start + offset * DAY for offset in range((end - start).days + 1))
        )

    def sightings_of(self, post_ids: list[str]) -> DataFrame:
        """Return all sightings of a small set of posts, skipping files and Parquet pages with no matches."""
        return self.read().filter(build_pushdown_filter("tweet_id", post_ids))

    def load(self, rows: DataFrame) -> int:
        """Import rows from an existing catalogue, preserving their IDs and skipping those already stored.

        Call this before adding sightings, whose IDs continue from the current maximum.
        """
        hourly_stats = (
            rows.groupBy(time_slot("created_at", HOUR))
            .agg(F.count("*"), F.max("id"))
            .collect()
        )
        max_id = max((hour_max_id for _, _, hour_max_id in hourly_stats), default=0)
        self._reserve(lambda last_id: max_id if max_id > last_id else None)
        return self.append(
            _with_origin_columns(rows), {hour: count for hour, count, _ in hourly_stats}
        )

    def add_sightings(
        self,
        sightings: DataFrame,
        origin: str = "response_id",
        counts: HourCounts | None = None,
    ) -> int:
        """Append new sightings with generated IDs and return the number inserted.

        Sightings are keyed by ``origin`` and ``seq``. Those already stored by any writer are skipped; there is no
        deduplication by post ID. If given, ``counts`` must be an upper bound on the row counts.
        """
        inserted = self._append(
            _with_origin_columns(sightings), [origin, "seq"], counts, self._numbered
        )
        log.info("%d rows inserted into %s", inserted, self.path)
        return inserted

    def apply_retention(
        self, as_of: datetime, retention: timedelta = RETENTION
    ) -> upkeep.ExpiryResult:
        """Expire rows stored more than ``retention`` before ``as_of``."""
        expiry = upkeep.expire(self, retention_cutoff(as_of, retention))
        log.info(
            "%d expired rows deleted from %s, and %d retired",
            expiry.deleted,
            self.path,
            expiry.retired,
        )
        return expiry

    def last_id(self) -> int:
        """Return the ID high-water mark: no stored ID exceeds it, and appends started later assign only higher IDs."""
        return self._last_id_at(self.reservations.last_version())

    def _last_id_at(self, version: int) -> int:
        if version >= 0:
            return self.reservations.entry(version)["last_id"]
        stored_files = self.snapshot().files
        return (
            (self.scan(stored_files).agg(F.max("id")).first()[0] or 0)
            if stored_files
            else 0
        )

    def _reserve(self, get_upper_bound: Callable[[int], int | None]) -> int | None:
        """Reserve IDs up to ``get_upper_bound(last_reserved_id)`` and return that bound. None reserves nothing."""

        def build_entry(version: int) -> dict | None:
            last_id = get_upper_bound(self._last_id_at(version))
            return None if last_id is None else {"last_id": last_id}

        return (self.reservations.record(build_entry) or {}).get("last_id")

    def _numbered(self, partitioned_df: DataFrame, layout: Layout) -> DataFrame:
        """Assign IDs from a reserved range, interleaved across partitions. IDs are unordered and may have gaps."""
        num_tasks = len(layout.files)
        num_ids = sum(layout.counts.values()) * num_tasks
        max_id = self._reserve(lambda last_id: last_id + num_ids)
        position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        with_ids = partitioned_df.withColumn(
            "id", max_id - num_ids + 1 + position * num_tasks + F.spark_partition_id()
        )
        overflow_error = F.raise_error(
            "there are more sightings than were counted, and no ids for them"
        )
        return with_ids.withColumn(
            "id", F.when(F.col("id") <= max_id, F.col("id")).otherwise(overflow_error)
        )


def _with_origin_columns(rows: DataFrame) -> DataFrame:
    missing_fields = (field for field in ORIGIN if field.name not in rows.columns)
    return rows.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )
