"""Skew-resistant window operations that avoid sending all of a key's rows to one task.

A plain window partitioned by post, instance or log file processes each key in a single task. Here each key's rows are
split into consecutive slices. Windows run within each slice, and only one or two rows per slice are combined to carry
state across slice boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlake.functions.times import floor_div, micros, time_slot
from feedlake.operators.skew import has_skewed_group, get_shuffle_partitions
from feedlake.sources.scratch import materialize

SLICE_WIDTH = timedelta(minutes=10)

_MERGE_FUNCTIONS = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda local, prefix: F.coalesce(local + prefix, local, prefix),
}


@dataclass(frozen=True)
class Ordering:
    """A total ``order`` of each key's rows, and a ``slice`` number that is non-decreasing in that order.

    ``is_bounded`` means that slices are small regardless of the data distribution.
    """

    keys: list[str]
    slice: Column
    order: list[str | Column]
    is_bounded: bool = False

    @classmethod
    def by_time(cls, keys: list[str], time_col: str, *tiebreakers: str) -> "Ordering":
        """Order by a timestamp and then by ``tiebreakers``."""
        return cls(keys, time_slot(time_col, SLICE_WIDTH), [time_col, *tiebreakers])

    @classmethod
    def by_number(
        cls, keys: list[str], number: Column, slice_size: int = 10_000
    ) -> "Ordering":
        """Order by an integer that is unique within its key."""
        return cls(keys, floor_div(number, slice_size), [number], is_bounded=True)

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, "_slice"]

    def cut(self, df: DataFrame, outline: DataFrame | None = None) -> DataFrame:
        """Assign each row to a slice in the ``_slice`` column.

        If any slice is skewed, fall back to equal-sized range partitions. This costs an extra shuffle, and the result
        must be materialized because the range boundaries are sampled. If ``df`` is expensive to compute, pass an
        ``outline`` with only the key and order columns to run the skew check on instead.
        """
        # A nullable slice would get a null check on only one side of a self-join, preventing shuffle reuse.
        sliced = df.withColumn("_slice", F.coalesce(self.slice, F.lit(0)))
        skew_input = (
            sliced if outline is None else outline.withColumn("_slice", self.slice)
        )
        if self.is_bounded or not has_skewed_group(
            skew_input, self.slice_key, self.order
        ):
            return sliced
        repartitioned = df.repartitionByRange(
            get_shuffle_partitions(df), *self.keys, *self.order
        )
        return materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))

    def within_slice(self) -> WindowSpec:
        """Return an ordered window over the rows of each slice."""
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return an ordered window over each key's slices, for DataFrames with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def edges(self, is_boundary: Column) -> WindowSpec:
        """Return an ordered window over each key's slice boundary rows. Other rows stay partitioned by slice."""
        return Window.partitionBy(
            *self.keys, F.when(~is_boundary, F.col("_slice"))
        ).orderBy(*self.order)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_last(window: WindowSpec) -> Column:
    return F.lead(F.lit(True)).over(window).isNull()


def with_previous(
    df: DataFrame, ordering: Ordering, *columns: str, outline: DataFrame | None = None
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, null for its first row."""
    lagged = F.lag(F.struct(*columns))
    window = ordering.within_slice()
    local = ordering.cut(df, outline).withColumns(
        {"previous": lagged.over(window), "_closes": _is_last(window)}
    )
    # Among the boundary rows, each slice's first row directly follows the last row of the previous slice.
    boundary_window = ordering.edges(F.col("previous").isNull() | F.col("_closes"))
    return local.select(
        *df.columns,
        F.coalesce("previous", lagged.over(boundary_window)).alias("previous"),
    )


def with_running(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the running ``F.max``, ``F.min`` or ``F.sum`` of ``value`` per key, including the current row.

    Keys must not be null.
    """
    sliced = ordering.cut(df)
    slice_key = ordering.slice_key
    totals = sliced.groupBy(*slice_key).agg(agg_func(value).alias("_total"))
    prefixes = totals.select(
        *slice_key,
        agg_func("_total")
        .over(_preceding_frame(ordering.across_slices()))
        .alias("_carried"),
    )
    local = sliced.withColumn(
        output_col, agg_func(value).over(_cumulative_frame(ordering.within_slice()))
    )
    combined = _MERGE_FUNCTIONS[agg_func](F.col(output_col), F.col("_carried"))
    return local.join(prefixes, slice_key).select(
        *df.columns, combined.alias(output_col)
    )


def with_run_numbers(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``run_no``: a 1-based number per key for each run of consecutive rows with equal ``columns``.

    Neither keys nor ``columns`` may be null.
    """
    slice_window = ordering.within_slice()
    key_window = ordering.across_slices()
    slice_key = ordering.slice_key
    value = F.struct(*columns)
    previous = F.struct(
        *(F.lag(name).over(slice_window).alias(name) for name in columns)
    )
    local = (
        ordering.cut(df)
        .withColumn("_starts", value != previous)
        .withColumn("_run", F.count_if("_starts").over(_cumulative_frame(slice_window)))
    )
    slices = local.groupBy(*slice_key).agg(
        F.min_by(value, "_run").alias("_first"),
        F.max_by(value, "_run").alias("_last"),
        F.max("_run").alias("_runs"),
    )
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(key_window)).cast("long")
    )
    offsets = slices.withColumn("_new_runs", F.col("_runs") - continues_run).select(
        *slice_key,
        (F.sum("_new_runs").over(_cumulative_frame(key_window)) - F.col("_runs")).alias(
            "_offset"
        ),
    )
    return local.join(offsets, slice_key).select(
        *df.columns, (F.col("_offset") + F.col("_run")).alias("run_no")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """Add ``nearest`` to each probe: a struct of the latest event with the same key at or before its time, or null.

    With ``forward``, match the earliest event at or after its time. Ties are broken by the other event columns, taking
    the greatest, or the least with ``forward``. Null keys and times never match.
    """
    agg_func, sign = (F.min, -1) if forward else (F.max, 1)
    event = F.struct(
        event_time, *(name for name in events.columns if name not in (key, event_time))
    )
    probe = F.struct(*probes.columns)
    is_probe = F.col("_probe").isNotNull()
    is_last = F.col("_closes")
    # A probe with a null time gets a null key so that it matches no event, and a hash-based time to avoid skew.
    probe_rows = probes.select(
        F.when(F.col(probe_time).isNotNull(), F.col(key)).alias("_key"),
        F.coalesce(
            sign * F.unix_micros(probe_time), F.shiftright(F.xxhash64(probe), 22)
        ).alias("_at"),
        probe.alias("_probe"),
    )
    event_rows = events.dropna(subset=[key, event_time]).select(
        F.col(key).alias("_key"),
        (sign * F.unix_micros(event_time)).alias("_at"),
        event.alias("_event"),
    )
    order = ["_at", is_probe, F.hash("_probe", "_event")]
    ordering = Ordering(["_key"], floor_div(F.col("_at"), micros(SLICE_WIDTH)), order)
    window = ordering.within_slice()
    return (
        ordering.cut(probe_rows.unionByName(event_rows, allowMissingColumns=True))
        .withColumns(
            {
                "_near": agg_func("_event").over(_cumulative_frame(window)),
                "_closes": _is_last(window),
            }
        )
        .filter(is_probe | is_last)
        .withColumn(
            "_carried",
            F.when(
                is_last,
                agg_func("_near").over(_preceding_frame(ordering.edges(is_last))),
            ),
        )
        .withColumn(
            "nearest",
            F.coalesce(
                "_near",
                agg_func("_carried").over(Window.partitionBy(*ordering.slice_key)),
            ),
        )
        .filter(is_probe)
        .select("_probe.*", "nearest")
    )
