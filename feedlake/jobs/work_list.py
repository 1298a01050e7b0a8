"""A work list of posts that still need a detail response, shared by all instances."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.functions.times import as_utc, micros, micros_between
from feedlake.jobs.store import request_table
from feedlake.operators.candidates import (
    DETAIL_TTL,
    filter_detail_rows,
    get_fresh_hours,
)
from feedlake.operators.skew import lookup_join
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.layout import HourCounts
from feedlake.sources.skipping import build_pushdown_filter

# Nearly every page produces a request, so an instance with no requests for this long is considered down.
INACTIVITY_TIMEOUT = timedelta(hours=6)


def _failover_instance(post_id: Column, instances: list[str]) -> Column:
    """Select an instance by rendezvous hashing on the post id. Returns null if there are no instances."""

    def score_instance(name: Column) -> Column:
        return record(weight=F.md5(F.concat_ws(" ", name, post_id)), name=name)

    return F.array_max(
        F.transform(F.lit(instances).cast("array<string>"), score_instance)
    )["name"]


class WorkList:
    """A persistent work list that independent runs can update concurrently.

    Writes are append-only: requests go here and detail rows go to the ``catalogue``. Request status is derived from
    both at read time, so runs never overwrite each other and it does not matter whether a request or the detail that
    closes it was written first.
    """

    def __init__(self, spark: SparkSession, path: str, catalogue: Catalogue):
        self.requests = request_table(spark, path)
        self.catalogue = catalogue

    def enter(self, pages: DataFrame, counts: HourCounts | None = None) -> int:
        """Append the ``candidates`` of parsed, deduplicated pages as requests and return the number of new ones."""
        requested_at = F.col("received_at").alias("requested_at")
        requests = pages.select(
            "response_id", "source_instance", requested_at, F.inline("candidates")
        )
        return self.requests.append(requests, counts)

    def read(
        self, post_ids: list[str] | None = None, ttl: timedelta = DETAIL_TTL
    ) -> DataFrame:
        """Return one row per requested post, optionally filtered to a small list of ``post_ids``.

        Each row has the number of ``requests`` and the time of the latest detail, ``last_detail_at``. ``open_requests``
        counts those made at least ``ttl`` after that time, or all of them if there is no detail. ``due_since`` and
        ``due_instance`` come from the earliest open request, with ties broken by the lowest response id.
        """
        requests = self.requests.read().filter(
            build_pushdown_filter("candidate_id", post_ids)
        )
        details = filter_detail_rows(
            self.catalogue.read().filter(build_pushdown_filter("tweet_id", post_ids))
        )
        last_details = (
            details.groupBy("tweet_id")
            .agg(F.max("created_at"))
            .toDF("candidate_id", "last_detail_at")
        )
        is_open = F.isnull("last_detail_at") | (
            micros_between("last_detail_at", "requested_at") >= micros(ttl)
        )
        earliest = F.min(
            F.when(is_open, F.struct("requested_at", "response_id", "source_instance"))
        )
        return (
            lookup_join(requests, last_details, ["candidate_id"], "response_id", "left")
            .groupBy("candidate_id")
            .agg(
                F.count("*").alias("requests"),
                F.max("last_detail_at").alias("last_detail_at"),
                F.count_if(is_open).alias("open_requests"),
                earliest["requested_at"].alias("due_since"),
                earliest["source_instance"].alias("due_instance"),
            )
        )

    def due(self, instance: str | None = None) -> DataFrame:
        """Return the posts with an open request, optionally only those that ``instance`` should fetch."""
        due_instance = F.col("due_instance")
        return self.read().filter(
            due_instance.isNotNull() if instance is None else due_instance == instance
        )

    def active_instances(
        self, as_of: datetime, timeout: timedelta = INACTIVITY_TIMEOUT
    ) -> list[str]:
        """List instances with a request less than ``timeout`` before ``as_of``. The result is bounded by fleet size."""
        age = micros_between("requested_at", F.lit(as_utc(as_of)))
        recent = self.requests.read(get_fresh_hours(as_of, timeout)).filter(
            age.between(0, micros(timeout) - 1)
        )
        return sorted(
            name
            for (name,) in recent.select("source_instance")
            .dropna()
            .distinct()
            .collect()
        )

    def assignments(
        self, as_of: datetime, timeout: timedelta = INACTIVITY_TIMEOUT
    ) -> DataFrame:
        """Return the ``due`` rows with an ``assigned_to`` column, failing over from instances that are down.

        A post stays with its ``due_instance`` while that is in ``active_instances``; otherwise it is reassigned by
        rendezvous hashing on its id. All instances compute the same balanced assignment without coordination, and an
        instance joining or leaving never moves a post between two others. If none is active, nothing is assigned.
        """
        active = self.active_instances(as_of, timeout)
        owner = F.col("due_instance")
        assigned = F.when(owner.isin(active), owner).otherwise(
            _failover_instance(F.col("candidate_id"), active)
        )
        return self.due().withColumn("assigned_to", assigned)
