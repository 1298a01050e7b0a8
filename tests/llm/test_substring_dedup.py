import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.llm import exchange, queries, substring_dedup, suffix_array
from feedlake.llm.anchors import Windows
from feedlake.llm.batches import from_binary
from feedlake.llm.substring_dedup import dedup_substrings, remove_duplicate_passages
from tests.compare import collect_tuples
from tests.llm.corpora import (
    mutate_text,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(bytes), max_size=6
)


def reference_substring_dedup(rows, length: int = 50) -> list[tuple]:
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank)
    expected = []
    for (doc_id, *_), (rank, text) in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [list(run.span()) for run in re.finditer(b"\1+", duplicate_mask)]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask, strict=True)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(expected)


def run_dedup(docs, *windows) -> list[tuple]:
    pairs = F.transform("spans", lambda span: F.array(span["start"], span["end"]))
    return collect_tuples(dedup_substrings(docs, *windows).withColumn("spans", pairs))


def make_corpus_with_duplicates() -> list[tuple]:
    base = random_text(1, 300)
    passage = random_text(2, 60)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *(
            f"{random_text(100 + seed, seed)} {passage} {random_text(200 + seed, 20)}"
            for seed in range(40)
        ),
        *(mutate_text(base, seed, seed) for seed in range(12)),
        *(
            base,
            base[:49],
            base[:50],
            base[-50:],
            base[100:150] + base[300:350],
            base[100:150] + "|" + base[300:350],
        ),
        *(digits[:30], digits[30:60], digits[:60], f"{random_text(3, 30)} " * 3),
        *(
            "x" * 49,
            "x" * 50,
            "x" * 300,
            "ab" * 200,
            "ba" * 30,
            "\0" * 70,
            "\0" * 55 + "a",
        ),
        *("é" + "一" * 20 + "丁", "ũ" + "一" * 20 + "丂"),
    ]
    return [*make_documents(texts), *edge_case_documents()]


@given(STRINGS)
def test_two_stage_sort_orders_all_suffixes(strings):
    data, bounds = from_binary(pa.array(strings * 2, pa.binary()))
    lengths = suffix_array.suffix_lengths(bounds)
    suffix_starts = suffix_array.build_suffix_array(data, bounds)
    suffixes = [
        data[start : start + lengths[start]].tobytes() for start in suffix_starts
    ]
    assert sorted(suffix_starts) == list(range(len(data)))
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert (
        suffix_array.build_lcp_array(data, lengths, suffix_starts).tolist()
        == expected_lcp
    )


def test_only_suffixes_smaller_than_their_successor_are_sorted_directly(monkeypatch):
    sort_inputs = []
    original_sort = suffix_array.sort_directly
    monkeypatch.setattr(
        suffix_array,
        "sort_directly",
        lambda *args: sort_inputs.extend(args[2]) or original_sort(*args),
    )
    suffix_starts = suffix_array.build_suffix_array(
        *from_binary(pa.array([b"mississippi"]))
    )
    assert (sort_inputs, suffix_starts.tolist()) == (
        [1, 4, 7],
        [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2],
    )


@given(STRINGS, st.integers(8, 12))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, anchor_bytes
):
    texts = [*strings, *(b"\2" + string * 4 for string in strings)]
    fragments = Windows(12, anchor_bytes).fragments(
        *from_binary(pa.array(texts, pa.binary()))
    )
    fragment_rows = zip(*fragments, strict=True)
    windows = [
        (row, start + offset, anchor)
        for row, start, count, anchor in fragment_rows
        for offset in range(count)
    ]
    expected = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]
    assert [window[:2] for window in windows] == expected
    anchors = {
        (texts[row][start : start + 12], anchor) for row, start, anchor in windows
    }
    assert len(anchors) == len(dict(anchors))


@pytest.mark.parametrize("windows", [Windows(), Windows(13, 8)])
def test_dedup_matches_brute_force_reference(spark, windows):
    assert run_dedup(
        table(spark, make_corpus_with_duplicates()), windows
    ) == reference_substring_dedup(make_corpus_with_duplicates(), windows.length)


@pytest.mark.parametrize("crowd, crowd_in_load", [(3, 1000), (1000, 2)])
def test_hot_anchors_and_multi_stage_shuffle_do_not_change_results(
    spark, monkeypatch, crowd, crowd_in_load
):
    overrides = {
        "CROWD": crowd,
        "CROWD_IN_LOAD": crowd_in_load,
        "BUCKET_ANCHORS": 1000,
        "BUCKET_FRAGMENTS": 100,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(substring_dedup, name, value)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    assert run_dedup(
        table(spark, make_corpus_with_duplicates())
    ) == reference_substring_dedup(make_corpus_with_duplicates())


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    def combine_and_measure_skew(map_output, combine) -> tuple[int, pa.Table]:
        keys, tables = zip(*map_output, strict=True)
        is_unkeyed, records = combine(pa.concat_tables(tables).combine_chunks())
        return np.unique_counts(np.concatenate(keys)[~is_unkeyed]).counts.max(), records

    texts = [
        f"{random_text(seed, 10)} {random_text(0, 30)} {random_text(10**6 + seed, 12)}".encode()
        for seed in range(1, 10_001)
    ]
    docs = pa.record_batch(
        {
            "rank": np.arange(len(texts)),
            "document": np.arange(len(texts)),
            "text": texts,
        }
    )
    anchors = substring_dedup._extract_anchors([docs], Windows())
    max_rows_per_key, anchors = combine_and_measure_skew(
        anchors, substring_dedup._flag_hot_anchors
    )
    assert max_rows_per_key < substring_dedup.CROWD_IN_LOAD
    shared_ranges = substring_dedup._group_ranges_by_document(
        substring_dedup._find_shared_windows(anchors)[1]
    )
    matched_docs = docs.take(shared_ranges["document"].to_numpy())
    ranges_with_text = shared_ranges.append_column(
        "rank", matched_docs["rank"]
    ).append_column("text", matched_docs["text"])
    fragments = substring_dedup._extract_fragments(
        substring_dedup._extract_passages(ranges_with_text.to_batches(), 50), Windows()
    )
    assert (
        combine_and_measure_skew(fragments, substring_dedup._strip_duplicate_text)[0]
        < substring_dedup.CROWD_IN_LOAD
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", "short"], [random_text(1, 50), random_text(2, 50)]]
)
def test_handles_tables_without_duplicates(spark, texts):
    assert run_dedup(table(spark, make_documents(texts))) == reference_substring_dedup(
        make_documents(texts)
    )


@pytest.mark.parametrize("least_percent", [0, 50])
def test_removes_only_characters_fully_inside_duplicate_spans(spark, least_percent):
    four_byte_texts = [
        "\U0001f600" * 14 + "\U0001f601",
        "\U0005f600" + "\U0001f600" * 13 + "\U0001f602",
    ]
    rows = [*make_corpus_with_duplicates(), *make_documents(four_byte_texts, 9000)]
    expected = []
    spans_by_doc = {
        (doc_id, size): spans
        for doc_id, size, spans, _ in reference_substring_dedup(rows)
    }
    for doc_id, text, *other_fields in rows:
        encoded = (text or "").encode()
        remaining = bytearray(encoded)
        for start, end in reversed(spans_by_doc[doc_id, len(encoded)]):
            remaining[start:end] = encoded[start:end].replace(
                encoded[start:end].decode(errors="ignore").encode(), b""
            )
        if 100 * len(remaining) >= least_percent * len(encoded):
            expected.append(
                (
                    doc_id,
                    text and remaining.decode(),
                    *other_fields,
                    None if text is None else len(remaining.decode()),
                )
            )
    docs = table(spark, rows).withColumn("n_chars", F.lit(-1))
    deduplicated_df = remove_duplicate_passages(docs, least_percent=least_percent)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(
        deduplicated_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == sort_rows(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_preserves_rows_in_tables_without_text(spark, texts):
    assert collect_tuples(
        remove_duplicate_passages(table(spark, make_documents(texts))), "text"
    ) == [(text,) for text in texts]


def test_query_matches_brute_force_reference(spark, sample_dir):
    rows = collect_tuples(queries.read_corpus(spark, sample_dir), "doc_id", "text")
    assert collect_tuples(queries.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_substring_dedup(rows)
    ]
