import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import jaccard_join as module
from feedlake.llm import queries, statements, tiles
from feedlake.llm.jaccard_join import jaccard_join
from tests.compare import collect_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    min_component_id,
    brute_force_components,
    mutate_text,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text, lower=True)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_jaccard_join(rows: list[tuple], width: int = 5) -> list[tuple]:
    shingle_sets = [shingles(row[1], width) for row in rows]
    counts, components = brute_force_components(
        shingle_sets, lambda a, b: a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    )
    return sort_rows(
        (row[0], len(shingle_sets[n]), min_component_id(rows, components[n]), counts[n])
        for n, row in enumerate(rows)
    )


def make_corpus() -> list[tuple]:
    near_duplicates = [
        mutate_text(random_text(1, 90), seed, seed % 4) for seed in range(80)
    ]
    prefixes = [random_text(2, count) for count in range(1, 30)]
    sliding_windows = [
        " ".join(random_text(3, 200).split()[start : start + 60])
        for start in range(0, 120, 8)
    ]
    shared_prefix_texts = [
        f"{random_text(4, 60)} {random_text(seed, seed % 20)}"
        for seed in range(100, 140)
    ]
    normalization_cases = [
        "ONE",
        "one\n",
        "a  B c",
        "A b\tc",
        "x x x x x",
        "x x x x x x x",
        "É",
        "é",
    ]
    long_variants = [mutate_text(random_text(9007, 30_000), 1, 300)]
    return (
        make_documents(
            near_duplicates
            + prefixes
            + sliding_windows
            + shared_prefix_texts
            + normalization_cases
            + long_variants
        )
        + edge_case_documents()
    )


@pytest.mark.parametrize("boundary", [0, 20, 200])
def test_join_matches_brute_force_for_any_size_boundary(spark, boundary):
    assert collect_tuples(
        jaccard_join(table(spark, make_corpus()), boundary=boundary).by_document()
    ) == reference_jaccard_join(make_corpus())


def test_keeps_one_row_per_cluster_on_large_data_path(
    spark, monkeypatch, everything_is_hot
):
    monkeypatch.setattr(tiles, "LARGE_SIDE", 8)
    docs_df = table(spark, make_corpus())
    expected = reference_jaccard_join(make_corpus())
    joined = jaccard_join(docs_df)
    assert collect_tuples(joined.by_document()) == expected
    representative_ids = [row[:1] for row in expected if row[0] == row[2]]
    representative_ids.remove((9009,))
    assert joined.representatives().columns == docs_df.columns
    assert collect_tuples(joined.representatives(), "doc_id") == representative_ids


def test_size_boundary_separates_short_common_word_texts_from_long_texts(
    spark, monkeypatch
):
    boundaries = []
    original_size_boundary = module.size_boundary
    rng = random.Random(1)
    monkeypatch.setattr(
        module,
        "size_boundary",
        lambda *args: boundaries.append(original_size_boundary(*args)) or boundaries[0],
    )
    short_texts = [
        " ".join(rng.sample(words(random_text(1, 40)), 4)) for _ in range(900)
    ]
    rows = make_documents(
        short_texts + [mutate_text(random_text(2, 300), seed, 5) for seed in range(5)]
    )
    assert collect_tuples(
        jaccard_join(table(spark, rows), shingle_words=1).by_document()
    ) == reference_jaccard_join(rows, 1)
    assert boundaries == [4]


def test_intersection_sizes_are_exact_for_rare_and_common_shingles(monkeypatch):
    monkeypatch.setattr(module, "_DENSE_CELLS", 7 * 350)
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(30), 9) + rng.sample(range(30, 9000), 40))
        for _ in range(350)
    ]
    probe_side, build_side = (
        pa.table({"shared": [list(ids) for ids in side]})
        for side in (sets[:150], sets[150:])
    )
    assert np.array_equal(
        module._intersection_sizes(probe_side, build_side),
        [[len(a & b) for b in sets[150:]] for a in sets[:150]],
    )
    empty_side = probe_side.filter([False] * 150)
    assert (
        module._intersection_sizes(empty_side, build_side).size
        == module._intersection_sizes(probe_side, empty_side).size
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    joined = jaccard_join(table(spark, []))
    assert joined.by_document().collect() == joined.representatives().collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpora.query_duckdb(sample_dir, "documents", statements.SHINGLE_CLASSES)
    assert collect_tuples(queries.shingle_classes(spark, sample_dir)) == expected
