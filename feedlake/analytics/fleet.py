"""Reports on each collector instance's contribution to the shared catalogue.

Fleet size is independent of data volume. Once sightings are aggregated to one row per post and instance, every
per-post group is small, so viral posts do not cause skew.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.records import catalogue_fields, first_stored
from feedlake.functions.times import utc_day
from feedlake.operators.sequences import Ordering, with_running
from feedlake.operators.skew import lookup_join
from feedlake.schemas import TIMELINE_SOURCES
from feedlake.sources.catalogue import retention_cutoff
from feedlake.sources.scratch import materialize, materialize_with_metrics

PERCENTILES = (50, 90, 99)

_COVER_STEP = pa.struct(
    {
        "step": "int32",
        "source_instance": "string",
        "new_posts": "int64",
        "covered_posts": "int64",
    }
)


def _timeline_sightings(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter(F.col("tweet_data.tweet_source").isin(*TIMELINE_SOURCES))


def attributed_sightings(catalogue: DataFrame) -> DataFrame:
    """Select ``source_instance``, ``tweet_id``, ``created_at`` and ``id`` for sightings with a non-null instance."""
    sightings = catalogue.select(
        *catalogue_fields("source_instance"), "tweet_id", "created_at", "id"
    )
    return sightings.filter(F.col("source_instance").isNotNull())


def _instances_by_post(catalogue: DataFrame) -> DataFrame:
    """Return one row per post with the sorted array of ``instances`` that stored it."""
    instances = F.sort_array(F.collect_set("source_instance")).alias("instances")
    return (
        attributed_sightings(catalogue)
        .groupBy("tweet_id")
        .agg(instances)
        .select("instances")
    )


def insert_counts(catalogue: DataFrame, as_of: datetime) -> DataFrame:
    """Count inserted rows, insert batches, and rows past retention at ``as_of``, per instance and day."""
    batches = catalogue.groupBy(*catalogue_fields("source_instance", "created_at")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("tweet_data.tweet_source") == "detail").alias("detail_rows"),
    )
    expired_count = F.when(
        F.col("created_at") < F.lit(retention_cutoff(as_of)), F.col("rows")
    ).otherwise(0)
    return batches.groupBy("source_instance", utc_day("created_at").alias("day")).agg(
        F.sum("rows").alias("rows_inserted"),
        F.sum("detail_rows").alias("detail_rows"),
        F.count("*").alias("batches"),
        F.max("rows").alias("largest_batch"),
        F.sum(expired_count).alias("rows_expired"),
    )


def coverage(catalogue: DataFrame) -> DataFrame:
    """Return each instance's total, first-seen and exclusive post counts, and its share of all posts."""
    post_instances = (
        attributed_sightings(catalogue)
        .groupBy("tweet_id", "source_instance")
        .agg(
            F.count("*").alias("sightings"),
            first_stored(F.struct("created_at", "id")).alias("first"),
        )
        .select("tweet_id", "source_instance", "sightings", "first.*")
    )
    post_window = Window.partitionBy("tweet_id")
    per_instance = (
        post_instances.withColumns(
            {
                "witnesses": F.count("*").over(post_window),
                "first_id": first_stored(F.col("id")).over(post_window),
            }
        )
        .groupBy("source_instance")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("posts"),
            F.count_if(F.col("witnesses") == 1).alias("exclusive_posts"),
            F.count_if(F.col("id") == F.col("first_id")).alias("first_posts"),
        )
    )
    # Each post is seen first by exactly one instance, so first_posts sums to the distinct post count.
    per_instance, metrics = materialize_with_metrics(
        per_instance, posts=F.sum("first_posts")
    )
    return per_instance.withColumn("coverage", F.col("posts") / metrics["posts"])


def overlap(catalogue: DataFrame) -> DataFrame:
    """Compute the shared post count and Jaccard similarity for each pair of instances with a post in common.

    The counts are the Gram matrix of the post-by-instance incidence matrix. Tasks compute a partial matrix per batch
    and Spark sums them, which avoids exploding each post into instance pairs.
    """

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            instance_lists = batch["instances"]
            names = instance_lists.flatten().dictionary_encode()
            incidence = np.zeros((len(instance_lists), len(names.dictionary)))
            incidence[
                np.repeat(
                    np.arange(len(instance_lists)), instance_lists.value_lengths()
                ),
                names.indices,
            ] = 1
            gram = incidence.T @ incidence
            i, j = np.nonzero(np.triu(gram))
            arrays = [
                names.dictionary.take(i),
                names.dictionary.take(j),
                gram[i, j].astype(np.int64),
            ]
            yield pa.record_batch(arrays, ["a", "b", "posts"])

    pair_counts = (
        _instances_by_post(catalogue)
        .mapInArrow(compute_gram_matrices, "a string, b string, posts long")
        .groupBy(
            F.least("a", "b").alias("instance_a"),
            F.greatest("a", "b").alias("instance_b"),
        )
        .agg(F.sum("posts").alias("shared_posts"))
    )
    shared = F.col("shared_posts")
    is_diagonal = F.col("instance_a") == F.col("instance_b")
    size_a, size_b = (
        F.max(F.when(is_diagonal, shared)).over(Window.partitionBy(side))
        for side in ("instance_a", "instance_b")
    )
    return pair_counts.withColumn(
        "jaccard", shared / (size_a + size_b - shared)
    ).filter(~is_diagonal)


def select_covering_instances(
    catalogue: DataFrame, max_instances: int = 10
) -> DataFrame:
    """Select up to ``max_instances`` by greedy set cover, each adding the most uncovered timeline posts."""
    uncovered = materialize(
        _instances_by_post(_timeline_sightings(catalogue)).groupBy("instances").count()
    )
    steps, covered_count = [], 0
    for step in range(1, max_instances + 1):
        by_instance = uncovered.select(
            F.explode("instances").alias("name"), "count"
        ).groupBy("name")
        best = (
            by_instance.agg(F.sum("count").alias("gain"))
            .orderBy(F.desc("gain"), "name")
            .first()
        )
        if best is None:
            break
        covered_count += best["gain"]
        steps.append((step, best["name"], best["gain"], covered_count))
        uncovered = uncovered.filter(~F.array_contains("instances", best["name"]))
    return catalogue.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(steps, _COVER_STEP))
    )


def detection_delay(catalogue: DataFrame) -> DataFrame:
    """Compute the daily mean and exact percentiles of the delay from publication to first timeline sighting.

    Percentiles come from a cumulative histogram with one-second buckets, so no task holds all of a day's delays.
    """
    sightings = _timeline_sightings(catalogue).select(
        "id", *catalogue_fields("tweet_id", "created_at", "publish_timestamp")
    )
    first_sightings = (
        sightings.filter(
            F.col("created_at").isNotNull() & (F.col("publish_timestamp") > 0)
        )
        .groupBy("tweet_id")
        .agg(first_stored(F.struct("created_at", "publish_timestamp")).alias("first"))
    )
    delay = F.unix_seconds("first.created_at") - F.col("first.publish_timestamp")
    day = utc_day("first.created_at").alias("day")
    histogram, metrics = materialize_with_metrics(
        first_sightings.groupBy(day, delay.alias("delay")).count()
    )
    cumulative = with_running(
        histogram,
        Ordering.by_number(["day"], F.col("delay")),
        "reached",
        F.sum,
        F.col("count"),
    )
    totals = histogram.groupBy("day").agg(F.sum("count").alias("posts"))
    total_delay = F.sum(F.col("delay").cast("decimal(19,0)") * F.col("count")).cast(
        "double"
    )
    percentiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("posts") * percent, F.col("delay"))
        ).alias(f"p{percent}_seconds")
        for percent in PERCENTILES
    )
    return (
        lookup_join(cumulative, totals, ["day"], "delay", fact_rows=metrics["rows"])
        .groupBy("day", "posts")
        .agg((total_delay / F.col("posts")).alias("mean_seconds"), *percentiles)
    )
