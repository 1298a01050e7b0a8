import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import queries, statements
from feedlake.llm.filter_audit import (
    COUNTS,
    DuplicateFilter,
    audit,
    rank_orders,
    standard_filters,
)
from tests.compare import collect_tuples
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def get_failed_filters(doc_id, text, rows) -> set[str]:
    text, tokens = text or "", words(text)
    is_duplicate = doc_id is not None and any(
        other_id is not None and other_id < doc_id and (other_text or "") == text
        for other_id, other_text, *_ in rows
    )
    failure_flags = (
        len(tokens) < 200,
        100 * len(set(tokens)) < 50 * len(tokens),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search("[#$%&*|]", text),
        is_duplicate,
    )
    return {name for name, failed in zip("ABCDE", failure_flags, strict=True) if failed}


def reference_filter_audit(rows, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    expected = []
    for part in {lang or "" for _, _, lang, _ in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text, rows))
            for doc_id, text, lang, _ in rows
            if (lang or "") == part
        ]
        steps, shapley_totals = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failures for _, failures in docs) - len(removed)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                exclusive = sum(failures == {name} for _, failures in docs)
                steps.append(
                    (
                        name,
                        (
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            redundant,
                            exclusive,
                            *removed_by_label,
                        ),
                    )
                )
                shapley_totals[name] += len(removed)
        expected += [
            (part, *counts, shapley_totals[name], name) for name, counts in steps
        ]
    return sort_rows(expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_counts_match_sequential_filtering_in_every_order(spark, request, is_large):
    if is_large:
        request.getfixturevalue("everything_is_hot")
    long_text = random_text(1, 200)
    half_distinct = " ".join(map(str, [*range(100)] * 2))
    borderline = [
        random_text(2, 199),
        half_distinct,
        "a b c " * 80,
        "AAA" + "a" * 97,
        "AAAA" + "é" * 96,
    ]
    rows = [
        *make_documents(
            [
                long_text,
                long_text,
                long_text.upper(),
                f"{long_text} #",
                f"{long_text} #",
                *borderline,
            ]
        ),
        *make_documents(
            [long_text, random_text(3, 300), "A|A A|A A|A"] * 4, first=100, lang="de"
        ),
        *make_documents([random_text(4, 250)], first=200, lang=""),
        *edge_case_documents(),
    ]
    labels = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(110)]
    labels += [
        (9009, 0, 1),
        (9009, 1, None),
        (None, 1, 1),
        (9000, None, None),
        (77777, 1, 1),
    ]
    audit_df = audit(
        table(spark, rows),
        standard_filters(),
        F.col("lang"),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert audit_df.dtypes == [
        ("part", "string"),
        ("filter_order", "string"),
        ("step", "int"),
        *((name, "bigint") for name in (*COUNTS, "shapley")),
        ("filter_name", "string"),
    ]
    assert collect_tuples(audit_df) == reference_filter_audit(rows, labels)


def test_custom_filters_run_without_labels_and_keep_rows_with_null_conditions(spark):
    docs_df = table(spark, make_documents(["a", "A", "bb", None])).withColumns(
        {"mask": F.lit("x"), "part": F.lit("x")}
    )
    filters = {"short": F.length("text") < 2, "seen": DuplicateFilter(F.lower("text"))}
    audit_df = audit(docs_df, filters, F.lit(None), separator=">")
    assert collect_tuples(
        audit_df,
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "shapley",
        "good_lost",
    ) == [
        ("seen>short", 1, 3, 1, 0, 1, 0),
        ("seen>short", 2, 2, 1, 1, 3, 0),
        ("short>seen", 1, 2, 2, 0, 3, 0),
        ("short>seen", 2, 2, 0, 1, 1, 0),
    ]


def test_ranks_filter_orders_by_execution_cost(spark):
    texts = ["xy"] * 5 + ["x"] + ["z"] * 3 + ["", None]
    costs = {"x": 1, "y": 1, "z": 1.5}

    def compute_cost(order: str) -> float:
        remaining, total_cost = [text or "" for text in texts], 0
        for name in order:
            remaining, total_cost = [
                text for text in remaining if name not in text
            ], total_cost + costs[name] * len(remaining)
        return total_cost

    audit_df = audit(
        table(spark, make_documents(texts)),
        {name: F.col("text").contains(name) for name in costs},
        F.lit(""),
    )
    by_cost = sorted(
        (compute_cost(order), order) for order in map("".join, permutations(costs))
    )
    ranked = collect_tuples(
        rank_orders(audit_df, {"z": 1.5}), "rank", "cost", "filter_order"
    )
    assert ranked == [(rank, *order) for rank, order in enumerate(by_cost, 1)]
    assert ranked[0] == (1, 20.5, "xzy")


def test_empty_input_returns_no_rows(spark):
    audit_df = audit(
        table(spark, []),
        standard_filters(),
        F.col("lang"),
        table(spark, [], LABEL_SCHEMA),
    )
    assert audit_df.isEmpty()
    assert rank_orders(audit_df, {}).isEmpty()


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit(table(spark, []), dict.fromkeys("ABCDEFGH", F.lit(True)), F.col("lang"))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        sample_dir, "documents labels", statements.FILTER_INTERACTIONS
    )
    assert collect_tuples(queries.filter_interactions(spark, sample_dir)) == expected
