import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from feedlake.llm import queries, sharding
from tests.compare import collect_tuples
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assign_bins_picks_feasible_bin_with_highest_dot_product():
    capacities = np.array([[5, 9, 1], [5, 1, 9], [1, 99, 99]])
    assert sharding.assign_bins(
        np.array([[2, 0, 3], [2, 3, 0], [1, 1, 1], [9, 1, 1]]), capacities
    ).tolist() == [1, 0, 2, 0]


def test_balances_all_loads_across_lanes_and_splits_only_oversized_groups(
    spark, uncoalesced
):
    rng = random.Random(1)
    unique_texts = [
        random_text(seed, rng.randint(5, 90)).replace(" ", rng.choice(" _"))
        for seed in range(1500)
    ]
    texts = (
        unique_texts
        + unique_texts[:50] * 3
        + [random_text(7000, 50)] * 100
        + [random_text(7001, 50).replace(" ", "_", 25)] * 900
    )
    assigned_df = sharding.assign_shards(
        table(spark, make_documents(texts)), 8, lane_groups=400
    )
    actual = collect_tuples(assigned_df, "doc_id", "size", "shard", "slot")

    loads = np.zeros((8, 3))
    shards_by_text = defaultdict(set)
    for text, (_, size, shard, _) in zip(texts, actual, strict=True):
        loads[shard] += size, len(words(text)), 1
        shards_by_text[text].add(shard)
    # A shard containing only duplicates of one text inherits that text's ratio of bytes, tokens and rows.
    mixed_loads = loads[
        sorted(set().union(*(shards_by_text[text] for text in unique_texts)))
    ]
    assert len(mixed_loads) == 6 and len(shards_by_text[texts[-1]]) == 3
    assert np.abs(loads[:, 0] / loads[:, 0].mean() - 1).max() < 0.01
    assert (
        np.abs(mixed_loads / mixed_loads.mean(axis=0) - 1).max(axis=0)
        < [0.01, 0.1, 0.1]
    ).all()
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert_contiguous_slots([row[2:] for row in actual])
    reassigned_df = sharding.assign_shards(
        table(spark, make_documents(texts)[::-1], partitions=5), 8, lane_groups=400
    )
    assert collect_tuples(reassigned_df, "doc_id", "size", "shard", "slot") == actual


def test_query_assignments_match_greedy_reference(spark, tmp_path):
    texts = [" ".join(["x" * (1 + seed % 7)] * (20 + seed)) for seed in range(150)]
    table(spark, make_documents(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    loads = [(len(text) + 16, len(words(text)), 1) for text in texts]
    totals = [sum(column) for column in zip(*loads, strict=True)]
    actual = collect_tuples(
        queries.balanced_shards(spark, str(tmp_path)), "doc_id", "shard"
    )

    # Documents whose dominant demand is row count all tie, so only the others have a defined assignment order.
    demands = [
        [value / total for value, total in zip(load, totals, strict=True)]
        for load in loads
    ]
    assignment_order = sorted(
        (n for n in range(150) if max(demands[n]) > 1 / 150),
        key=lambda n: -max(demands[n]),
    )
    capacities = [[1 / queries.NUM_SHARDS] * 3 for _ in range(queries.NUM_SHARDS)]
    for doc_id in assignment_order:
        demand, chosen = demands[doc_id], capacities[actual[doc_id][1]]

        def score(capacity: list[float], demand=demand) -> float:
            return sum(
                max(free, 0) * required
                for free, required in zip(capacity, demand, strict=True)
            )

        feasible = [capacity for capacity in capacities if capacity[0] >= demand[0]]
        assert (
            score(chosen) == pytest.approx(max(map(score, feasible)))
            if feasible
            else chosen[0] == max(capacities)[0]
        )
        chosen[:] = (
            free - required for free, required in zip(chosen, demand, strict=True)
        )
    assert len(assignment_order) > 1.5 * queries.NUM_SHARDS


def test_group_just_over_shard_capacity_spans_two_shards(spark):
    texts = [f"{n:04d}" for n in range(899)] + ["copy"] * 101
    duplicates_df = sharding.assign_shards(
        table(spark, make_documents(texts)), 10
    ).filter("doc_id >= 899")
    assert collect_tuples(duplicates_df.groupBy("shard").count(), "count") == [
        (1,),
        (100,),
    ]


def test_assigns_slot_to_every_edge_case_row(spark, tmp_path, everything_is_hot):
    table(spark, edge_case_documents()).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_tuples(
        queries.balanced_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in edge_case_documents()]
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_contiguous_slots([row[3:] for row in actual])


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = table(spark, edge_case_documents())
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot")
    ) == collect_tuples(docs)


def test_handles_empty_table(spark):
    assert sharding.assign_shards(table(spark, []), 4).collect() == []
