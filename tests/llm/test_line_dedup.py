from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.llm import line_dedup, queries, tiles
from feedlake.llm.minhash import LineSimilarity
from feedlake.llm.minhash_arrow import ArrowLineSimilarity
from tests.compare import collect_tuples
from tests.llm.corpora import (
    brute_force_components,
    mutate_text,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
)

EDGE_CASE_LINES = st.text("ab é語\0\U0001f600", max_size=40)


@pytest.fixture(
    params=[ArrowLineSimilarity(), LineSimilarity()], ids=["arrow", "built_in"]
)
def similarity(request) -> LineSimilarity:
    return request.param


def shingles(line: str, width: int = 8) -> set[str]:
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def collect_buckets(
    spark, similarity: LineSimilarity, lines: list[str]
) -> list[set[int]]:
    signatures_df = similarity.signatures(
        spark.createDataFrame(pa.table({"number": range(len(lines)), "line": lines}))
    )
    return [set(signature) - {None} for _, signature in collect_tuples(signatures_df)]


@settings(deadline=None)
@given(
    st.lists(st.tuples(EDGE_CASE_LINES, EDGE_CASE_LINES), max_size=8),
    st.integers(1, 9),
    st.integers(1, 100),
)
def test_arrow_verification_is_exact(pairs, width, threshold_pct):
    left = [line for line, _ in pairs]
    right = [line + suffix[:4] for line, suffix in pairs]
    shingle_sets = [
        (shingles(a, width), shingles(b, width))
        for a, b in zip(left, right, strict=True)
    ]
    matches = ArrowLineSimilarity(threshold_pct, width).verify(
        pa.array(left, pa.binary()), pa.array(right, pa.binary())
    )
    assert matches.tolist() == [
        100 * len(a & b) >= threshold_pct * len(a | b) for a, b in shingle_sets
    ]


@settings(deadline=None)
@given(st.lists(EDGE_CASE_LINES.map(str.encode) | st.binary(max_size=20), max_size=5))
def test_arrow_signatures_are_independent_of_batching(lines):
    sign = ArrowLineSimilarity().sign
    assert sign(pa.array(lines, pa.binary())).tolist() == [
        sign(pa.array([line]))[0].tolist() for line in lines
    ]


def test_signature_prefilter_requires_13_matching_slots(spark):
    def make_signature(matching_slots: int, bit: int) -> list[int]:
        return [
            sum(
                1 << 15 * row + bit
                for row in range(4)
                if 4 * band + row >= matching_slots
            )
            for band in range(8)
        ]

    cases = [
        (make_signature(num_slots, bit), num_slots >= 13)
        for num_slots in range(33)
        for bit in (0, 13, 14)
    ]
    cases += [([0] * bands + [None] * (8 - bands), bands > 3) for bands in range(9)]
    signatures_df = spark.createDataFrame(
        pa.table(
            {"number": range(len(cases)), "signature": [case[0] for case in cases]}
        )
    )
    pair = F.col("signature"), F.array_repeat(F.lit(0).cast("long"), 8)
    predicates = (
        (
            similarity.may_be_plausible(*map(similarity.sketch, pair))
            & similarity.is_plausible(*pair)
        ).alias(name)
        for name, similarity in (
            ("filtered", LineSimilarity()),
            ("unfiltered", LineSimilarity(least_agreement=0)),
        )
    )
    assert collect_tuples(signatures_df, "number", *predicates) == [
        (i, case[1], True) for i, case in enumerate(cases)
    ]


def test_repetitive_lines_get_full_signatures(spark, similarity):
    buckets = collect_buckets(
        spark,
        similarity,
        [
            f"{random_text(seed, 3)} " * repeats
            for seed in range(50)
            for repeats in (40, 900)
        ],
    )
    assert all(len(buckets[n] & buckets[n + 1]) >= 7 for n in range(0, 100, 2))


@pytest.mark.parametrize(("length", "changes"), [(12, 1), (45, 2), (450, 20)])
def test_lsh_finds_pairs_just_above_threshold_and_excludes_unrelated_lines(
    spark, similarity, length, changes
):
    pairs = [
        (
            random_text(seed, length),
            mutate_text(random_text(seed, length), seed + 5000, changes),
        )
        for seed in range(1500)
    ]
    similar_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) <= 0.87
    ]
    buckets = collect_buckets(
        spark, similarity, [line for pair in similar_pairs for line in pair]
    )
    assert len(similar_pairs) > 50
    assert sum(
        bool(buckets[2 * n] & buckets[2 * n + 1]) for n in range(len(similar_pairs))
    ) >= 0.97 * len(similar_pairs)
    assert not any(
        buckets[2 * n] & buckets[2 * n + 2] for n in range(len(similar_pairs) - 1)
    )


@pytest.mark.parametrize("large_data", [False, True])
def test_dedup_matches_brute_force_over_candidate_pairs(
    spark, similarity, request, monkeypatch, large_data
):
    if large_data:
        request.getfixturevalue("everything_is_hot")
        monkeypatch.setattr(tiles, "LARGE_SIDE", 8)
    near_duplicates = [
        mutate_text(random_text(1, 60), seed, seed % 6) for seed in range(200)
    ]
    sliding_windows = [
        " ".join(random_text(2, 200).split()[start : start + 50])
        for start in range(0, 100, 4)
    ]
    lines = (
        near_duplicates[::-1]
        + sliding_windows
        + [random_text(seed, 5) for seed in range(10, 40)]
    )
    buckets = collect_buckets(spark, similarity, lines)
    features = [(buckets[i], shingles(line)) for i, line in enumerate(lines)]
    _, components = brute_force_components(
        features, lambda a, b: a[0] & b[0] and jaccard(a[1], b[1]) >= 0.8
    )
    keep_mask = [i == min(component) for i, component in enumerate(components)]

    starts = range(0, len(lines), 5)
    docs_df = table(
        spark, make_documents("\n".join(lines[start : start + 5]) for start in starts)
    )
    result_df = line_dedup.dedup_lines(docs_df, similarity)
    assert 50 < sum(keep_mask) < 200
    assert [
        row[1:] for row in collect_tuples(result_df, "doc_id", "text", "removed_lines")
    ] == [
        (
            "\n".join(lines[start + n] for n in range(5) if keep_mask[start + n]),
            [n for n in range(5) if not keep_mask[start + n]],
        )
        for start in starts
    ]


@pytest.mark.parametrize("verifies_every_candidate", [False, True])
def test_dedup_has_high_recall_and_no_false_positives(
    spark, tmp_path, verifies_every_candidate
):
    lines = [
        mutate_text(random_text(seed % 150, 10 + seed % 150), seed, seed // 150 * 2)
        for seed in range(600)
    ]
    _, components = brute_force_components(
        [*map(shingles, lines)], lambda a, b: len(a & b) > 9 and jaccard(a, b) >= 0.8
    )
    expected = {
        divmod(i, 4) for i, component in enumerate(components) if i > min(component)
    }
    assert 200 < len(expected) < 420

    docs_df = table(
        spark,
        make_documents(
            "\n".join(lines[start : start + 4]) for start in range(0, 600, 4)
        ),
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    if verifies_every_candidate:
        result_df = line_dedup.dedup_lines(docs_df, LineSimilarity(least_agreement=0))
    else:
        result_df = queries.fuzzy_line_dedup(spark, str(tmp_path))
    removed = set(collect_tuples(result_df, "doc_id", F.explode("removed_lines")))
    assert removed <= expected and len(removed) >= 0.985 * len(expected)


def test_hashes_are_staged_without_dictionary_encoding(spark, monkeypatch):
    original_stage = line_dedup.stage
    column_chunks = []

    def stage_and_capture_metadata(df):
        staged = original_stage(df)
        for metadata in (
            pq.read_metadata(urlparse(path).path) for path in staged.rows.inputFiles()
        ):
            row_groups = map(metadata.row_group, range(metadata.num_row_groups))
            column_chunks.extend(
                row_group.column(i)
                for row_group in row_groups
                for i in range(metadata.num_columns)
            )
        return staged

    monkeypatch.setattr(line_dedup, "stage", stage_and_capture_metadata)
    docs_df = table(
        spark,
        make_documents(
            [f"{random_text(1, 80)}\n{mutate_text(random_text(1, 80), 2, 1)}"] * 50
        ),
    )
    assert collect_tuples(line_dedup.dedup_lines(docs_df), "removed_lines") == [
        ([0, 1],)
    ] * 49 + [([1],)]
    assert {
        chunk.has_dictionary_page
        for chunk in column_chunks
        if chunk.path_in_schema == "hash"
    } == {False}
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_handles_edge_case_documents(spark, similarity):
    long_line = random_text(9007, 30_000)
    rows = [
        *edge_case_documents(),
        *make_documents(
            ["ok\n\n \nok\nOk\n\nok.", f"new\n{mutate_text(long_line, 1, 100)}"], 9500
        ),
    ]
    docs_df = table(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    changed_texts = {9500: "ok\n\n \nOk\n\nok.", 9501: "new"}
    texts = [
        (row[0], changed_texts.get(row[0], row[1]))
        for row in rows
        if row[:2] != (None, random_text(9010, 70))
    ]
    deduped_df = line_dedup.keep_new_lines(docs_df, similarity)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in texts
    ]
    assert collect_tuples(
        deduped_df, "doc_id", "text", "n_chars", "removed"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, similarity):
    assert line_dedup.dedup_lines(table(spark, []), similarity).collect() == []
