"""Maintain the current state of each post incrementally from new catalogue appends."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.analytics.posts import latest_posts
from feedlake.operators import skew
from feedlake.schemas import CATALOGUE, LONG, TIMESTAMP, struct_of
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.scratch import materialize_with_metrics, scratch_scope
from feedlake.sources.subscriptions import COMMITS_PER_BATCH, Subscription

log = logging.getLogger(__name__)

_STATE = StructType(
    CATALOGUE.fields + struct_of(sightings=LONG, first_seen_at=TIMESTAMP).fields
)


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each post's latest catalogue row, ``sightings`` count and ``first_seen_at`` timestamp."""
    return KeyedTable(spark, path.rstrip("/"), _STATE, ["tweet_id"])


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per post. The merge is order-independent, so appends can arrive in any order."""
    aggregates = {
        "sightings": F.sum("sightings"),
        "first_seen_at": F.min("first_seen_at"),
    }
    latest = latest_posts(
        states, "row_id", "tweet_data", "machine_data", "created_at", **aggregates
    )
    return latest.withColumnRenamed("row_id", "id")


def refresh(
    spark: SparkSession,
    catalogue_path: str,
    path: str,
    commits_per_batch: int = COMMITS_PER_BATCH,
) -> int:
    """Merge sightings added since the last refresh into the ``state_table`` at ``path`` and return their count.

    Reads only the new sightings and upserts only the affected posts. Each sighting is counted exactly once, even if
    refreshes are interrupted or run concurrently. A post stays in the table after its sightings have expired.
    """
    table = state_table(spark, path)

    @scratch_scope(spark)
    def upsert_batch(batch: DataFrame, version: int) -> int:
        new_states = batch.withColumns(
            {"sightings": F.lit(1), "first_seen_at": F.col("created_at")}
        )
        changes, metrics = materialize_with_metrics(
            _merge_states(new_states), sightings=F.sum("sightings")
        )
        post_ids = changes.select("tweet_id").hint(
            "broadcast" if metrics["rows"] <= skew.BROADCAST_ROWS else "merge"
        )
        existing = table.read().join(post_ids, "tweet_id", "left_semi")
        is_applied = metrics["rows"] and table.upsert_once(
            _merge_states(changes.unionByName(existing)), version
        )
        return metrics["sightings"] if is_applied else 0

    merged = Subscription(
        Catalogue(spark, catalogue_path), f"{table.path}/_progress"
    ).catch_up(upsert_batch, commits_per_batch)
    log.info("%d sightings folded into %s", merged, table.path)
    return merged
