"""Distributed prefix sums over a global sort order, without moving the table or any group into a single partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import skew_aware_join, stage


def with_prefix_sums(
    rows: DataFrame, order_by: list[str | Column], **weights: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each named weight: its total over all preceding rows, sorted by ``order_by``.

    Weights must be non-null, non-negative longs or doubles. ``rows`` is read twice, so it should be cheap to compute.
    Rows are range-partitioned and summed within each partition; partitions exchange only totals, one row per task.
    """
    names = list(weights)
    weighted = rows.withColumns(
        {f"_{name}": weight for name, weight in weights.items()}
    )
    partitioned = weighted.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                weight = batch[f"_{name}"].to_numpy()
                batch = batch.append_column(
                    name, pa.array(running_totals[name] + np.cumsum(weight) - weight)
                )
                running_totals[name] += weight.sum()
            yield batch

    schema = partitioned.withColumns({name: F.col(f"_{name}") for name in names}).schema
    local_sums = stage(partitioned.mapInArrow(accumulate, schema)).rows
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = local_sums.groupBy("_range").agg(
        *(F.sum(f"_{name}").alias(name) for name in names)
    )
    offsets = partition_totals.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(f"_offset_{name}")
            for name in names
        ),
    )
    return local_sums.join(F.broadcast(offsets), "_range").select(
        *rows.columns,
        *((F.col(name) + F.col(f"_offset_{name}")).alias(name) for name in names),
    )


def with_row_index(
    rows: DataFrame, order_by: list[str | Column], name: str
) -> DataFrame:
    """Add a contiguous, zero-based row index that follows ``order_by``."""
    return with_prefix_sums(rows, order_by, **{name: F.lit(1).cast("long")})


def with_grouped_prefix_sum(
    rows: DataFrame,
    group_col: str,
    order_by: list[str | Column],
    name: str,
    weight: Column,
) -> DataFrame:
    """Apply ``with_prefix_sums`` to one weight within each group. Groups may be huge; their keys must not be null."""
    global_sums = with_prefix_sums(rows, [group_col, *order_by], **{name: weight})
    group_starts = global_sums.groupBy(group_col).agg(
        F.min(name).alias("_start"), F.count("*").alias("_rows")
    )
    multi_row_starts = stage(group_starts.filter(F.col("_rows") > 1).drop("_rows"))
    joined = skew_aware_join(global_sums, multi_row_starts, group_col, name, "left")
    return joined.select(
        *rows.columns, F.coalesce(F.col(name) - F.col("_start"), F.lit(0)).alias(name)
    )
