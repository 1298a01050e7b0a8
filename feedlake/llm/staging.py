"""Intermediate tables staged in the shared checkpoint directory, and joins that pick a strategy by row count."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import skew
from feedlake.sources.scratch import (
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from feedlake.sources.tables import save_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StagedTable:
    """A DataFrame materialized to shared storage, with the row count and aggregates collected during the write."""

    rows: DataFrame
    count: int
    totals: dict

    def select(self, *columns: Column | str) -> Self:
        """Project the given columns, keeping the row count and totals."""
        return replace(self, rows=self.rows.select(*columns))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files as soon as each action ends instead of waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def stage(rows: DataFrame, **totals: Column) -> StagedTable:
    """Materialize ``rows`` to shared storage so they survive executor loss, and free their shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        materialized_df, metrics = materialize_with_metrics(rows, **totals)
    return StagedTable(
        materialized_df, metrics["rows"], {name: metrics[name] or 0 for name in totals}
    )


def stage_with_row_ids(
    rows: DataFrame, id_column: str, **totals: Column
) -> StagedTable:
    """Stage ``rows`` with a unique ID in ``id_column``. IDs are stable because they are read back from storage."""
    return stage(rows.withColumn(id_column, F.monotonically_increasing_id()), **totals)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it staged."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark), shuffle_cleanup(spark):
        return save_table(compute(), path)


def skew_aware_join(
    facts: DataFrame, lookup: StagedTable, on: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table: broadcast it if it has few rows, otherwise shuffle and salt the hot keys."""
    if lookup.count <= skew.BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup.rows), on, how)
    return skew.lookup_join(facts, lookup.rows, [on], salt_by, how)
