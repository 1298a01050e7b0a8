import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm import queries, statements
from feedlake.llm.infilling import (
    DEFAULT_INFILLING,
    Infilling,
    fill_in_middle,
    restore_texts,
    rearrange,
    restore,
)
from tests.compare import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    query_duckdb,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
)

TOKEN_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r".*\n|.+",
    "character": r"(?s).",
}


def reference_infill(
    text: str, first_draw: int, second_draw: int, form: str, settings: Infilling
) -> tuple:
    tokens = re.findall(TOKEN_PATTERNS[settings.unit], text)
    markers = settings.markers
    if form == "plain":
        return len(tokens), form, None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in (first_draw, second_draw))
    segments = [
        "".join(part) for part in (tokens[:start], tokens[start:end], tokens[end:])
    ]
    marked = {
        letter: marker + segment
        for letter, marker, segment in zip("pms", markers, segments, strict=True)
    }
    return (
        len(tokens),
        form,
        len(segments[0]),
        len(segments[1]),
        "".join(marked[letter] for letter in form),
    )


def expected_example(doc_id, text, settings: Infilling) -> tuple:
    text, digest = text or "", hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    first_draw, second_draw, infill_draw, form_draw = (
        int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)
    )
    is_plain = (
        not text
        or any(marker in text for marker in settings.markers)
        or infill_draw % 100 >= settings.percent
    )
    form = (
        "plain"
        if is_plain
        else "spm" if form_draw % 100 < settings.spm_percent else "psm"
    )
    return (
        doc_id,
        *reference_infill(text, first_draw, second_draw, form, settings),
        text,
    )


RANDOM_DRAWS = st.integers(0, 2**32 - 1)
TEXT = st.text("a<>é\U0001f600 \n\x0b\x00\x85", max_size=12)


@pytest.mark.parametrize("unit", TOKEN_PATTERNS)
@given(
    st.lists(
        st.tuples(
            TEXT, RANDOM_DRAWS, RANDOM_DRAWS, st.sampled_from(["plain", "psm", "spm"])
        ),
        min_size=1,
        max_size=6,
    )
)
def test_rearrange_matches_reference_and_round_trips(unit, rows):
    texts = pa.array([b"before", *(text.encode() for text, *_ in rows)]).slice(1)
    settings = Infilling(unit=unit)
    forms = np.array([form for *_, form in rows], object)
    rearranged = rearrange(texts, np.array([row[1:3] for row in rows]), forms, settings)
    decoded = pa.table(rearranged | {"output": rearranged["output"].cast(pa.string())})
    assert [tuple(row.values()) for row in decoded.to_pylist()] == [
        reference_infill(*row, settings) for row in rows
    ]
    assert restore_texts(rearranged["output"], forms, settings) == texts


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULT_INFILLING,
        Infilling(unit="line"),
        Infilling(100, 50, 7, ("<|pre|>", "«mid»", "<|suffix|>"), "character"),
    ],
)
def test_edge_case_documents_match_reference(spark, settings):
    edge_cases = ["a <S> b", "<P", "x <", "M> <S", " ", " lead", "trail \n"] * 6
    rows = [
        *edge_case_documents(),
        *make_documents(
            [*edge_cases, *(random_text(seed, seed) for seed in range(40))]
        ),
    ]
    actual = collect_tuples(
        restore(fill_in_middle(table(spark, rows), settings), settings)
    )
    assert actual == sort_rows(
        expected_example(doc_id, text, settings) for doc_id, text, *_ in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_malformed_examples_restore_to_null(spark):
    # Synthetic outputs; all but the first two are intentionally malformed.
    cases = [
        ("spm", "<S>c<P>a<M>b", "abc"),
        ("plain", "<S>", "<S>"),
        ("psm", "<S>c<P>a<M>b", None),
        ("psm", "x<P>a<S>c<M>b", None),
        ("spm", "<S>c<P>a", None),
        ("spm", "", None),
        ("plain", None, None),
        (None, "a", None),
    ]
    examples_df = table(
        spark,
        cases,
        pa.schema(dict.fromkeys(["form", "output", "restored"], pa.string())),
    )
    restored_df = restore(examples_df)
    assert restored_df.columns == ["form", "output", *CONFLICTING_COLUMNS, "restored"]
    assert collect_tuples(restored_df, "form", "output", "restored") == sort_rows(cases)


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>x", "<S>"), ("|p|", "|m|", "|s|"), ("", "<M>", "<S>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        Infilling(markers=markers)


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        Infilling(unit="sentence")


def test_empty_input_returns_no_rows(spark):
    assert restore(fill_in_middle(table(spark, []))).isEmpty()


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    examples_df = queries.infilling_examples(spark, sample_dir)
    assert collect_tuples(examples_df) == query_duckdb(
        sample_dir, "documents", statements.INFILLING_EXAMPLES
    )
    assert "Exchange" not in examples_df._jdf.queryExecution().executedPlan().toString()
