"""Import catalogue dumps exported by other sites."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.analytics.posts import latest_posts
from feedlake.schemas import (
    CATALOGUE,
    LONG,
    PROVENANCE,
    POST,
    STRING,
    TIMESTAMP,
    struct_of,
)
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.interchange import parse_dump
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.scratch import materialize_with_metrics

_QUARANTINED = struct_of(
    id=LONG,
    status=STRING,
    tweet_id=STRING,
    created_at=TIMESTAMP,
    raw_tweet_data=STRING,
    raw_machine_data=STRING,
)
_CURRENT_POST = struct_of(
    tweet_id=STRING,
    tweet_data=POST,
    machine_data=PROVENANCE,
    created_at=TIMESTAMP,
    action=STRING,
)


@dataclass(frozen=True)
class ImportReport:
    """Counts of dump rows that were newly loaded and that failed validation."""

    rows_loaded: int
    rows_quarantined: int


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of dump rows that failed validation, with their status and raw text."""
    return KeyedTable(spark, path, _QUARANTINED, ["id"])


def current_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each post's latest sighting. ``action`` records whether it was kept, inserted or updated."""
    return KeyedTable(spark, path, _CURRENT_POST, ["tweet_id"])


def _validate_dump(dump: DataFrame, quarantine: KeyedTable) -> tuple[DataFrame, int]:
    is_valid = F.col("status") == "ok"
    parsed, metrics = materialize_with_metrics(
        parse_dump(dump), bad=F.count_if(~is_valid)
    )
    quarantine.upsert(parsed.filter(~is_valid))
    return parsed.filter(is_valid).select(*CATALOGUE.names), metrics["bad"]


def _get_latest_sightings(catalogue: DataFrame) -> DataFrame:
    return latest_posts(catalogue, "tweet_data", "machine_data", "created_at")


def import_dump(
    dump: DataFrame, target: Catalogue, quarantine: KeyedTable
) -> ImportReport:
    """Load a dump's valid rows into a typed catalogue. Source ids are preserved, so use a separate target per site."""
    valid_rows, invalid_count = _validate_dump(dump, quarantine)
    return ImportReport(target.load(valid_rows), invalid_count)


def init_current_posts(catalogue: DataFrame, target: KeyedTable) -> None:
    """Initialize the current posts table from a catalogue. Do nothing if it is already initialized."""
    if target.last_version() < 0:
        target.upsert(
            _get_latest_sightings(catalogue).withColumn("action", F.lit("kept"))
        )


def merge_dump(dump: DataFrame, target: KeyedTable, quarantine: KeyedTable) -> None:
    """Upsert the dump's posts that are new or have a strictly later ``created_at``. Only those rows are written."""
    valid_rows, _ = _validate_dump(dump, quarantine)
    # Wrap the timestamp in a struct so that null compares as earliest and is distinguishable from an unmatched row.
    existing = target.read().select("tweet_id", F.struct("created_at").alias("held"))
    action = F.when(F.col("held").isNull(), "inserted").when(
        F.struct("created_at") > F.col("held"), "updated"
    )
    target.upsert(
        _get_latest_sightings(valid_rows)
        .join(existing, "tweet_id", "left")
        .withColumn("action", action)
        .dropna(subset=["action"])
    )
