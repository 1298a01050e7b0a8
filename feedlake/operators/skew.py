"""Mitigate shuffle skew when a hot key, such as a viral post, accounts for much of a table."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row counts that fit comfortably in one task and, for narrow rows, in a broadcast.
TASK_ROWS = 50_000
BROADCAST_ROWS = 500_000

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

# Any key outside the most frequent HOT_KEYS holds less than 1 / HOT_KEYS of the rows, and is joined unsalted.
HOT_KEYS = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_skewed_group(
    rows: DataFrame, group: list[str], sample_by: list[str | Column]
) -> bool:
    """Return whether any group exceeds both ``TASK_ROWS`` and the average row count per shuffle partition.

    Group sizes are estimated by sampling on a hash of ``sample_by``. Spark pushes this filter down to the scan, so
    expensive intermediate steps run only on the sample.
    """
    sample_modulus = max(TASK_ROWS // 100, 1)
    sizes = (
        rows.filter(F.pmod(F.xxhash64(*sample_by), F.lit(sample_modulus)) == 0)
        .groupBy(*group)
        .count()
    )
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and largest > max(
        TASK_ROWS / sample_modulus, total / get_shuffle_partitions(rows)
    )


def in_one_task(rows: DataFrame, most_rows: int) -> DataFrame:
    """Coalesce to one partition if the table is known to be small, so that joins and aggregations need no shuffle."""
    return rows.coalesce(1).hint("merge") if most_rows <= TASK_ROWS else rows


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` does no map-side deduplication and would send all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema.toNullable())


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
    fact_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key, salting hot keys. Both tables may be large.

    The join keys of ``facts`` are counted first. Rows with a hot key, including null, are salted by a hash of the
    ``spread_by`` column, and the matching dimension row is replicated for each salt. Pass ``fact_rows`` (the row count
    or an upper bound) to skip the count when ``facts`` is too small to have hot keys.
    """
    if fact_rows is not None and fact_rows <= TASK_ROWS:
        return facts.join(dimension, on, how)

    rows_per_salt = TASK_ROWS / SALTS_PER_TASK
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(facts)
    key_counts = (
        facts.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_salt)
    )
    hot_keys = (
        key_counts.orderBy(F.desc("_rows"), *on)
        .limit(HOT_KEYS)
        .select(
            *(F.col(name).alias(f"_hot_{name}") for name in on),
            F.least(F.ceil(F.col("_rows") / rows_per_salt), F.lit(max_salts)).alias(
                "_salts"
            ),
        )
    )
    is_hot_key = [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in on]
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_facts = facts.join(F.broadcast(hot_keys), is_hot_key, "left").select(
        *facts.columns, F.pmod(F.xxhash64(spread_by), salt_count).alias("_salt")
    )
    replicated_dimension = dimension.join(
        F.broadcast(hot_keys), is_hot_key, "left"
    ).select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt"),
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")


def small_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    spread_by: str,
    how: str,
    dimension_rows: int | None = None,
) -> DataFrame:
    """Broadcast-join a dimension that is usually small, falling back to ``lookup_join`` if it has too many rows.

    Pass ``dimension_rows`` (the row count or an upper bound) to skip counting the dimension.
    """
    if (
        dimension.count() if dimension_rows is None else dimension_rows
    ) <= BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), on, how)
    return lookup_join(facts, dimension, on, spread_by, how)


def salt_both_sides(
    rows: DataFrame, on: list[str], is_left: Column, spread_by: str
) -> DataFrame:
    """Add ``salt`` for a many-to-many join of the ``is_left`` rows with the rest, limiting the pairs per salt.

    Each side of a hot key is split into buckets by a hash of ``spread_by``, and a salt identifies one bucket from each
    side. Rows are replicated for each bucket of the other side, so every pair still matches exactly once.
    """
    bucket_size = math.isqrt(TASK_ROWS)
    buckets = {
        name: F.ceil(F.count_if(side) / bucket_size)
        for name, side in (("_left", is_left), ("_right", ~is_left))
    }
    bucket_counts = rows.groupBy(*on).agg(
        *(count.alias(name) for name, count in buckets.items())
    )
    salt_count = F.greatest("_left", F.lit(1)) * F.greatest("_right", F.lit(1))
    hot_keys = (
        bucket_counts.filter(salt_count > 1)
        .orderBy(salt_count.desc(), *on)
        .limit(HOT_KEYS)
    )

    def get_bucket_count(use_left: Column) -> Column:
        return F.greatest(
            F.when(use_left, F.col("_left")).otherwise(F.col("_right")), F.lit(1)
        )

    replicated = rows.join(F.broadcast(hot_keys), on, "left")
    replicated = replicated.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), get_bucket_count(~is_left) - 1))
    )
    own_bucket = F.pmod(F.xxhash64(spread_by), get_bucket_count(is_left))
    salt = F.when(is_left, F.array(own_bucket, "_other")).otherwise(
        F.array("_other", own_bucket)
    )
    # Set the partition count explicitly: AQE sizes partitions by bytes, but a few rows can produce many pairs.
    return replicated.select(*rows.columns, salt.alias("salt")).repartition(
        get_shuffle_partitions(rows), *on, "salt"
    )
