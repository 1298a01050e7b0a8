import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from feedlake.llm import mixing, queries
from feedlake.llm.columns import word_count
from tests.compare import collect_tuples
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)


def reference_capped_targets(sizes: Counter) -> dict:
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in uncapped_weights.items()
                if scale * weight > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    return [
        (
            n,
            random_text(n, rng.randint(1, 60)),
            "en",
            rng.choice([*"aaaaabbccdZ", None]),
        )
        for n in range(1500)
    ]


def test_each_source_is_sampled_within_one_document_of_target(
    spark, tmp_path, everything_is_hot
):
    rows = make_corpus() + edge_case_documents()
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    targets = reference_capped_targets(sizes)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_tuples(queries.source_mix(spark, str(tmp_path)))

    assert [row[:2] for row in actual] == sort_rows(
        (row[0], len(words(row[1]))) for row in rows
    )
    for _, size, source_size, target, sampled_size, source in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_size in (0, size, 2 * size)
        sampled_sizes[source] += sampled_size
    assert sampled_sizes.total() <= 1.5 * sizes.total()
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_every_stream_prefix_follows_weights_regardless_of_partitioning(
    spark, uncoalesced
):
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("c", 0.0), ("absent", 9.0)], ["source", "weight"]
    )

    def collect_stream(rows: list[tuple], partitions: int) -> list[tuple]:
        mix = mixing.mix_sources(
            table(spark, rows, partitions=partitions),
            weights_df,
            budget_share=0.7,
            most_epochs=2,
        )
        return collect_tuples(
            mix.stream(), "position", "source", "text", "epoch", "size"
        )

    samples = collect_stream(make_corpus(), 3)
    assert samples == collect_stream(make_corpus()[::-1], 5)
    sizes = [len(words(sample[2])) for sample in samples]
    assert [sample[0] for sample in samples] == [0, *accumulate(sizes[:-1])]
    imbalances = accumulate(
        size * {"a": 1 / 3, "b": -1}[sample[1]]
        for sample, size in zip(samples, sizes, strict=True)
    )
    assert max(map(abs, imbalances)) <= 60
    epochs = [sample[3] for sample in samples if sample[1] == "a"]
    assert epochs == sorted(epochs) and epochs[-1] == 1
    assert {sample[4] for sample in samples} == {"extra"}


def test_stream_matches_weighted_fair_queue_truncated_at_budget(spark):
    rows, sizes = make_corpus()[:300], Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    docs_df = table(spark, rows)
    targets = reference_capped_targets(sizes)
    samples = []
    hash_cols = (
        F.xxhash64(
            F.xxhash64(F.lit(0), "doc_id"), word_count("text"), F.lit(n).cast("long")
        )
        for n in range(2)
    )
    sort_keys = {
        doc_id: hashes
        for doc_id, *hashes in collect_tuples(docs_df, "doc_id", *hash_cols)
    }
    for source, target in targets.items():
        sampled_size, doc_ids = 0, [
            doc_id for doc_id, *_, doc_source in rows if doc_source == source
        ]
        for epoch, _, doc_id in sorted(
            (epoch, sort_keys[doc_id][epoch], doc_id)
            for epoch in range(2)
            for doc_id in doc_ids
        ):
            if sampled_size < target:
                sampled_size += (size := len(words(rows[doc_id][1])))
                samples.append((sampled_size / target, doc_id, epoch, size))
    samples.sort()
    num_within_budget = sum(
        total <= 1.5 * sizes.total()
        for total in accumulate(sample[3] for sample in samples)
    )

    mix = mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df, queries.SOURCE_WEIGHTS), 1.5, 2
    )
    finish_times = {
        (doc_id, epoch): finish_time for finish_time, doc_id, epoch, _ in samples
    }
    actual = [
        finish_times[sample[1:]]
        for sample in collect_tuples(mix.stream(), "position", "doc_id", "epoch")
    ]
    assert actual == pytest.approx(
        [sample[0] for sample in samples[:num_within_budget]]
    )
    assert num_within_budget < len(samples)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_zero_usage(spark, texts):
    docs_df = table(spark, make_documents(texts))
    usage_df = mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df, [1])
    ).usage()
    assert collect_tuples(usage_df, "target", "taken") == [(0.0, 0)] * len(texts)
