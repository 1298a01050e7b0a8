import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import hmm, hmm_tables, queries
from feedlake.llm.lm_scoring import TrainingConfig, score_texts
from tests.compare import collect_tuples
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)


def test_likelihoods_and_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = hmm.Model(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2, 0], [1, 3, 3, 2, 0], [0], [3, 1, 0], [1, 0]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        transition_probs = [
            math.prod(model.transition[step] for step in pairwise(path))
            for path in paths
        ]
        joint = (
            np.array(
                [
                    model.start[path[0]] * model.emission[symbols, path].prod()
                    for path in paths
                ]
            )
            * transition_probs
        )
        likelihoods.append(math.log10(joint.sum()))
        for path, posterior in zip(paths, joint / joint.sum(), strict=True):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path + path), posterior)
    encoded = pa.array(
        [np.array(symbols, hmm.symbol_type(4)).tobytes() for symbols in sequences]
    )
    assert hmm.log10_likelihoods(model, encoded) == pytest.approx(likelihoods)
    assert hmm.expected_counts(model, encoded) == pytest.approx(counts)


def test_supports_symbol_ids_beyond_16_bits():
    emission = np.arange(1.0, 70_001)[:, None] / sum(range(70_001))
    encoded = pa.array([np.array([69_999, 0], hmm.symbol_type(70_000)).tobytes()])
    likelihoods = hmm.log10_likelihoods(
        hmm.Model(np.ones(1), np.ones((1, 1)), emission), encoded
    )
    assert likelihoods == pytest.approx(np.log10(emission[69_999] * emission[0]))


@pytest.mark.parametrize("broadcast_words", [20, 5000])
def test_unigram_baseline_is_exact_and_single_state_hmm_approximates_it(
    spark, broadcast_words
):
    rows = (
        make_documents(
            [f"{random_text(seed, 40)} The the unseen{seed}" for seed in range(30)]
        )
        + edge_case_documents()
    )
    tokens = [[*words(row[1], lower=True), None] for row in rows]
    held_out = [row[0] is not None and row[0] % 3 == 0 for row in rows]
    counts = Counter(
        token
        for text, is_held_out in zip(tokens, held_out, strict=True)
        if not is_held_out
        for token in text
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sort_rows(
        (
            row[0],
            is_held_out,
            len(text),
            sum(token in counts for token in text),
            counts.total(),
            base_score,
        )
        for row, text, is_held_out in zip(rows, tokens, held_out, strict=True)
        for base_score in [
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in text)
        ]
    )
    config = TrainingConfig(
        states=1, iterations=1, emitted_words=10, broadcast_words=broadcast_words
    )
    actual = collect_tuples(
        score_texts(table(spark, rows), F.col("doc_id") % 3 == 0, config)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert [row[6] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=0.02
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, everything_is_hot):
    docs_df = table(
        spark,
        make_documents(
            f"{random_text(seed % 9, 5 + seed)} {'long' * 20}" for seed in range(30)
        ),
    )
    small_config, large_config = (
        TrainingConfig(states=2, iterations=1, emitted_words=100, broadcast_words=limit)
        for limit in (100, 5000)
    )
    scores = [
        dict(
            collect_tuples(
                score_texts(docs_df, F.lit(False), config), "doc_id", "score"
            )
        )
        for config in (small_config, large_config)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_distributed_baum_welch_matches_local_training(spark):
    rng = np.random.default_rng(2)
    background = np.full(5, 0.2)
    encoded = pa.array(
        [
            rng.integers(0, 5, size).astype(hmm.symbol_type(5)).tobytes()
            for size in range(1, 40)
        ]
    )
    sequences_df = spark.createDataFrame(pa.table({"symbols": encoded})).repartition(4)
    expected = hmm.baum_welch(sequences_df, background, 3, 0, 0.6, 1)
    for _ in range(2):
        counts = sum(
            hmm.expected_counts(expected, encoded[n : n + 1])
            for n in range(len(encoded))
        )
        transitions = counts[:4] + 1 / 3
        emissions = counts[4:] + 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        expected = hmm.Model(
            transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
        )
    assert list(hmm.baum_welch(sequences_df, background, 3, 2, 0.6, 1)) == list(
        map(pytest.approx, expected)
    )


def test_single_state_hmm_with_full_vocabulary_matches_smoothed_unigram(
    spark, monkeypatch
):
    monkeypatch.setattr(hmm_tables, "BLOCK_TOKENS", 100)
    texts = [f"{random_text(seed % 7, seed)} {'long' * 20}" for seed in range(24)] + [
        None,
        "unseen",
    ]
    tokens = [[*words(text), None] for text in texts]
    counts = Counter(token for text in tokens[:-1] for token in text)
    vocab_size = len(counts) + 1

    def compute_probability(token) -> float:
        prior = vocab_size * (counts[token] + 0.5) / (counts.total() + 0.5 * vocab_size)
        return (counts[token] + prior) / (counts.total() + vocab_size)

    config = TrainingConfig(states=1, iterations=1, emitted_words=None)
    actual = collect_tuples(
        score_texts(table(spark, make_documents(texts)), F.col("doc_id") == 25, config),
        "doc_id",
        "score",
    )
    expected = [
        sum(math.log10(compute_probability(token)) for token in text) for text in tokens
    ]
    assert [score for _, score in actual] == pytest.approx(expected)


@pytest.mark.parametrize("emitted_words", [10, None])
def test_hmm_learns_word_order(spark, emitted_words):
    rng = random.Random(1)
    sentences = [
        [rng.choice(word_class) for word_class in ("abc", "xyz") * 20]
        for _ in range(100)
    ]
    texts = [
        " ".join(tokens)
        for tokens in [sentences[0], sorted(sentences[0]), *sentences[1:]]
    ]
    config = TrainingConfig(
        states=2, iterations=12, stickiness=0.25, emitted_words=emitted_words
    )
    scores_df = score_texts(
        table(spark, make_documents(texts), partitions=2), F.col("doc_id") < 2, config
    )
    (_, base_score, score), (_, reordered_base_score, reordered_score) = collect_tuples(
        scores_df, "doc_id", "base_score", "score"
    )[:2]
    assert base_score == pytest.approx(reordered_base_score)
    assert reordered_score < base_score < score - 10


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    actual = collect_tuples(
        queries.language_model_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "base_score",
        "score",
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id, is_held_out, *_ in actual
    )
    assert (
        np.mean(
            [
                score > base_score
                for _, is_held_out, base_score, score in actual
                if is_held_out
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_handles_empty_training_set(spark, texts):
    scores_df = score_texts(
        table(spark, make_documents(texts)), F.lit(True), TrainingConfig(iterations=1)
    )
    assert collect_tuples(scores_df) == [(0, True, 3, 0, 0, pytest.approx(0), 0)] * len(
        texts
    )
