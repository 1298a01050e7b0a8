import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import tiles
from feedlake.llm.batches import split_by_bytes, split_words
from feedlake.llm.ordering import with_grouped_prefix_sum
from feedlake.llm.union_find import union_find
from tests.compare import collect_tuples
from tests.llm.corpora import edge_case_documents, words


def test_byte_limited_batches_match_regex_tokenization():
    texts = [row[1] for row in edge_case_documents()]
    batches = list(
        split_by_bytes([pa.record_batch({"text": texts})], "text", limit=500)
    )
    tokenized = [split_words(batch["text"], lower=True) for batch in batches]
    assert len(batches) > 3
    assert [count for batch in tokenized for count in batch.counts] == [
        len(words(text)) for text in texts
    ]
    actual = [
        word.decode()
        for batch in tokenized
        for word in batch.distinct.take(batch.codes).to_pylist()
    ]
    assert actual == [word for text in texts for word in words(text, lower=True)]


def test_prefix_sum_carries_across_range_partitions(spark, uncoalesced):
    df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 289, F.lit(0)).alias("group")
    )
    result_df = with_grouped_prefix_sum(df, "group", ["id"], "before", F.col("id"))
    assert [row[1] for row in collect_tuples(result_df, "id", "before")] == [
        0,
        *accumulate(range(289)),
        *[0] * 10,
    ]


def test_union_find_merges_long_shuffled_chains(spark):
    nodes = random.Random(1).sample(range(200), 200)
    chains = nodes[:150], nodes[150:]
    edges = [
        pair for chain in chains for pair in zip(chain, chain[1:], strict=False)
    ] + [(500, 500)]
    forest = union_find(spark.createDataFrame(edges, "a long, b long"))
    assert collect_tuples(forest.rows) == sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "LARGE_SIDE", 10)
    df = spark.range(201).select(
        "id", (F.col("id") == 200).alias("group"), (F.col("id") % 2 == 0).alias("probe")
    )
    sides = (
        F.collect_list(F.when(F.col("probe") == is_probe, F.col("id")))
        for is_probe in (True, False)
    )
    tile_sides = [
        row[-2:]
        for row in tiles.replicate_to_tiles(df, "id")
        .groupBy(*tiles.TILE_KEY)
        .agg(*sides)
        .collect()
    ]
    pair_counts = Counter(
        (a, b)
        for probe_ids, build_ids in tile_sides
        for a in probe_ids
        for b in build_ids
    )
    assert len(pair_counts) == pair_counts.total() == 100 * 100
    assert max(len(side) for tile in tile_sides for side in tile) <= 20


def test_large_group_tiles_are_partitioned_evenly_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tiles, "LARGE_SIDE", 100)
    df = spark.range(800).select(
        "id", F.lit(1).alias("group"), (F.col("id") % 2 == 0).alias("probe")
    )
    partition_ids_df = (
        tiles.group_by_tile(tiles.replicate_to_tiles(df, "id"))
        .count()
        .select(F.spark_partition_id())
    )
    assert collect_tuples(partition_ids_df) == sorted(zip([*range(8)] * 2))
