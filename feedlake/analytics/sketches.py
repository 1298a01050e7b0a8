"""Approximate analytics from small, mergeable sketches, for queries that should not rescan the catalogue.

Each ``*_sketches`` function and ``build_detail_filter`` builds a summary table to be persisted; a companion function
queries it.
"""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.fleet import PERCENTILES, attributed_sightings
from feedlake.analytics.requests import distinct_attempts, is_success
from feedlake.functions.arrays import record
from feedlake.functions.text import UNKNOWN, null_if_unknown
from feedlake.functions.times import utc_day
from feedlake.operators.candidates import recent_details
from feedlake.operators.skew import get_shuffle_partitions, small_lookup_join

# HyperLogLog and theta sketches both hold 2**14 entries, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# Blocked Bloom filter: each id maps to one 64-bit word. These values give a false positive rate of about 0.5 percent.
IDS_PER_WORD = 4
BITS_PER_ID = 6


def _known_author() -> Column:
    return null_if_unknown(F.col("tweet_data.author_id"))


def daily_sketches(catalogue: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``posts`` and ``authors`` for each day."""
    return (
        catalogue.filter(F.col("created_at").isNotNull())
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("tweet_id"), SKETCH_BITS).alias("posts"),
            F.hll_sketch_agg(_known_author(), SKETCH_BITS).alias("authors"),
        )
    )


def daily_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts and authors per day and over a trailing 7-day window, from ``daily_sketches``."""
    is_window_end = F.col("day") == F.col("week_end")

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))

    return (
        sketches.withColumn(
            "week_end",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("week_end")
        .agg(
            F.max("day").alias("day"),
            *(
                estimate_distinct(F.when(is_window_end, F.col(name))).alias(name)
                for name in ("posts", "authors")
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_7d")
                for name in ("posts", "authors")
            ),
        )
        .filter(is_window_end)
        .drop("week_end")
    )


def instance_sketches(catalogue: DataFrame) -> DataFrame:
    """Build a theta sketch of ``posts`` for each instance. Unlike HyperLogLog, theta sketches support intersection."""
    posts_sketch = F.theta_sketch_agg(F.xxhash64("tweet_id"), SKETCH_BITS).alias(
        "posts"
    )
    return attributed_sightings(catalogue).groupBy("source_instance").agg(posts_sketch)


def instance_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of each pair of instances, from ``instance_sketches``."""
    instance_names = F.lit(
        [name for (name,) in sketches.select("source_instance").collect()]
    ).cast("array<string>")
    instance_a = F.explode(
        F.filter(instance_names, lambda name: name < F.col("instance_b"))
    )
    pairs = (
        sketches.toDF("instance_b", "b")
        .withColumn("instance_a", instance_a)
        .repartition(get_shuffle_partitions(sketches))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        pairs.join(sketches.toDF("instance_a", "a"), "instance_a")
        .withColumn("union_posts", union_size)
        .withColumn(
            "jaccard", F.least(intersection_size / F.col("union_posts"), F.lit(1.0))
        )
        .select("instance_a", "instance_b", "union_posts", "jaccard")
    )


def region_latency(
    request_log: DataFrame, collectors: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate latency percentiles of successful requests by region and endpoint, with rank error 1 / ``accuracy``."""
    attempts = distinct_attempts(
        request_log.filter(
            is_success(F.col("status_code")) & F.col("duration_s").isNotNull()
        )
    )
    regions = collectors.select("collector_id", "region")
    with_region = small_lookup_join(
        attempts, regions, ["collector_id"], "request_id", "left"
    )
    quantiles = F.percentile_approx(
        "duration_s", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return with_region.groupBy(
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"), "endpoint"
    ).agg(
        F.count("*").alias("attempts"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def heavy_hitters(catalogue: DataFrame, share: float = 0.002) -> DataFrame:
    """Find posts and authors that account for at least ``share`` of all rows, in one pass with frequent-items sketches.

    Every key that reaches ``share`` is returned, and none below half of it: the count error is under a quarter of
    ``share``, and the threshold lies midway. Per-task sketches are merged in two stages, so no task merges them all.
    """
    keys = {"post": F.col("tweet_id"), "author": _known_author()}
    top_k = F.lit(math.ceil(2 / share) + 1)
    max_tracked = F.lit(math.ceil(16 / share))
    partial_sketches = (
        catalogue.withColumns({**keys, "group": F.spark_partition_id() % 256})
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", F.col(kind), max_tracked
                ).alias(kind)
                for kind in keys
            ),
        )
    )
    by_kind = F.inline(
        F.array(*(record(key_kind=F.lit(kind), sketch=F.col(kind)) for kind in keys))
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    return (
        partial_sketches.select("rows", by_kind)
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_estimate", merged, top_k).alias("top"),
        )
        .select("key_kind", "rows", F.inline("top"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= 0.75 * share * F.col("rows"))
        )
        .select(
            "key_kind",
            F.col("item").alias("key_id"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _bloom_position(num_words: int) -> list[Column]:
    """Return the Bloom filter word index and bit mask for ``tweet_id``."""
    bit_hash = F.xxhash64("tweet_id", F.lit("bits"))
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(BITS_PER_ID)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return [
        F.pmod(F.xxhash64("tweet_id"), F.lit(num_words)).alias("word_no"),
        mask.alias("mask"),
    ]


def build_detail_filter(catalogue: DataFrame, as_of: datetime) -> DataFrame:
    """Build a Bloom filter of the posts with a fresh detail, as rows of ``(word_no, bits, words)``.

    The filter is a table, so it can be built and probed in parallel at any size.
    """
    fresh_ids = recent_details(catalogue, as_of).select("tweet_id")
    num_words = (
        fresh_ids.agg(F.approx_count_distinct("tweet_id")).first()[0] // IDS_PER_WORD
        + 1
    )
    bloom_filter = (
        fresh_ids.select(_bloom_position(num_words))
        .groupBy("word_no")
        .agg(F.bit_or("mask").alias("bits"))
    )
    return bloom_filter.withColumn("words", F.lit(num_words).cast("long"))


def probe_detail_filter(bloom_filter: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ``maybe_fresh`` for each distinct ``tweet_id`` in ``lookups``.

    False positives are rare, and there are no false negatives.
    """
    size_row = bloom_filter.select("words").first()
    probes = (
        lookups.select("tweet_id")
        .dropna()
        .distinct()
        .select("*", *_bloom_position(size_row[0] if size_row else 1))
    )
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probes.join(bloom_filter, "word_no", "left").select(
        "tweet_id", all_bits_set.alias("maybe_fresh")
    )
