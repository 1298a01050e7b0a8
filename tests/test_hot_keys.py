"""Tests that skew-safe operators match standard joins and windows and distribute hot keys across partitions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.operators import sequences, skew
from tests.builders import at
from tests.compare import collect_dicts, collect_tuples


@pytest.fixture(params=["steady", "burst"])
def rows(request, spark, monkeypatch):
    """Build skewed data in which half of the rows share one key.

    In the burst case, most rows also share one timestamp, so time bucketing cannot split them.
    """
    rng, minutes = random.Random(3), list(range(90))
    if request.param == "burst":
        minutes += [45] * 300
        monkeypatch.setattr(skew, "TASK_ROWS", 3)
    values = [
        (
            n,
            rng.choice(["hot"] * 5 + list("abcde")),
            at(minutes=rng.choice(minutes)),
            rng.choice([None, 1, 1, 2, 7]),
        )
        for n in range(400)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*values, strict=True)), ["id", "key", "time", "value"])
    )


@pytest.fixture
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _ordering():
    return sequences.Ordering.by_time(["key"], "time", "id")


def _reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


def _count_hot_key_tasks(df) -> int:
    rows_with_task = collect_dicts(df.withColumn("task", F.spark_partition_id()))
    return len({row["task"] for row in rows_with_task if row["key"] == "hot"})


def test_with_previous_matches_lag(rows):
    actual = sequences.with_previous(rows, _ordering(), "id", "value")
    expected = rows.select(
        "id",
        F.lag("id").over(_reference_window()).alias("a"),
        F.lag("value").over(_reference_window()),
    )
    assert collect_tuples(
        actual, "id", F.col("previous.id").alias("a"), "previous.value"
    ) == collect_tuples(expected)


@pytest.mark.parametrize("aggregate", [F.max, F.min, F.sum])
def test_running_aggregate(rows, aggregate):
    actual = sequences.with_running(
        rows, _ordering(), "so_far", aggregate, F.col("value") * F.col("id")
    )
    expected = rows.select(
        "id", aggregate(F.col("value") * F.col("id")).over(_reference_window())
    )
    assert collect_tuples(actual, "id", "so_far") == collect_tuples(expected)


def test_run_numbers(rows):
    is_null = F.col("value").isNull()
    run_starts_df = rows.withColumn(
        "starts", ~is_null.eqNullSafe(F.lag(is_null).over(_reference_window()))
    )
    expected = run_starts_df.select(
        "id", F.count_if("starts").over(_reference_window())
    )
    actual = sequences.with_run_numbers(
        rows.withColumn("is_null", is_null), _ordering(), "is_null"
    )
    assert collect_tuples(actual, "id", "run_no") == collect_tuples(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(rows, forward):
    events = rows.filter("value = 7 and id % 3 = 0").select("key", "time", "id")
    probes = rows.withColumn("time", F.when(F.col("value").isNotNull(), F.col("time")))
    event_rows = collect_tuples(events)

    def find_nearest_event_id(key, time):
        matches = [
            (t, n)
            for k, t, n in event_rows
            if k == key and time and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(matches, default=(None, None))[1]

    expected = [
        (n, find_nearest_event_id(key, time))
        for n, key, time in collect_tuples(probes, "id", "key", "time")
    ]
    joined = sequences.as_of_join(probes, events, "key", "time", "time", forward)
    assert collect_tuples(joined, "id", F.col("nearest.id").alias("event")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew.lookup_join, skew.small_lookup_join])
def test_lookup_join_matches_standard_join(
    spark, rows, everything_is_hot, monkeypatch, join, how
):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    facts = rows.withColumn("key", F.when(F.col("value").isNotNull(), F.col("key")))
    dimension = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    assert collect_tuples(join(facts, dimension, ["key"], "id", how)) == collect_tuples(
        facts.join(dimension, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(
    rows, everything_is_hot, plain_shuffles
):
    dimension = rows.groupBy("key").count()
    assert _count_hot_key_tasks(rows.join(dimension, "key")) == 1
    assert _count_hot_key_tasks(skew.lookup_join(rows, dimension, ["key"], "id")) >= 5
    assert _count_hot_key_tasks(sequences.with_previous(rows, _ordering(), "id")) >= 4


def test_deduplicate_within_batches_removes_only_duplicates(rows):
    input_df = rows.select("key", "time", "value").coalesce(1)
    assert collect_tuples(skew.deduplicate_within_batches(input_df)) == collect_tuples(
        input_df.distinct()
    )
