import re
from collections import Counter

from feedlake.llm import quality, queries
from tests.compare import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_quality_signals_match_brute_force_reference(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        "a a a a",
        "a b",
        "a b c A b c",
        "x\n\nx\n \n \nx \nx",
        "#*$%&|<>@",
        random_text(3, 49),
        random_text(3, 50),
    ]
    rows = (
        make_documents(
            [
                *texts,
                half_repeated,
                half_repeated.replace(random_text(2, 30), random_text(2, 29)),
            ]
        )
        + edge_case_documents()
    )
    actual = collect_tuples(
        quality.assess_quality(table(spark, rows)),
        "doc_id",
        *quality.SIGNAL_COLUMNS[:5],
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert [
        (doc_id, kept)
        for doc_id, *_, base_failed, kept in actual
        if kept == base_failed
    ] == [(7, False)]


def test_filter_uses_group_thresholds_with_language_fallback(spark, everything_is_hot):
    def make_pipe_delimited_text(seed: int) -> str:
        return random_text(seed, 80).replace(" ", "| ", 40)

    def make_long_word_text(seed: int) -> str:
        return random_text(seed, 80).replace(" ", "ungen ")

    news = make_documents([random_text(seed, 80) for seed in range(100)], source="news")
    tables = make_documents(
        [make_pipe_delimited_text(seed) for seed in range(40)], 100, source="tables"
    )
    german = make_documents(
        [make_long_word_text(seed) for seed in range(40)], 200, "de", "news"
    )
    small_group_rows = [
        (300, make_long_word_text(300), "de", "blog"),
        (301, random_text(301, 80), "xx", "blog"),
    ]
    outliers = [
        (400, make_pipe_delimited_text(400), "en", "news"),
        (401, make_long_word_text(401), "en", "blog"),
        (402, make_pipe_delimited_text(402), "xx", None),
    ]
    docs = table(spark, news + tables + german + small_group_rows + outliers)
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df) == [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS))
        for row in news + tables + german + small_group_rows
    ]


def test_kept_flags_match_exact_quartiles_with_computed_and_prefitted_thresholds(
    spark, tmp_path
):
    texts = [
        random_text(seed, 100).replace(" ", "# ", seed % 9 if seed % 4 else seed // 8)
        for seed in range(401)
    ]
    symbol_ratios = [text.count("#") / 100 for text in texts]
    q1, median, q3 = (sorted(symbol_ratios)[index] for index in (100, 200, 300))
    threshold = median + 6 * max(2 * min(median - q1, q3 - median), 0.02)
    expected = [
        (doc_id, ratio <= threshold) for doc_id, ratio in enumerate(symbol_ratios)
    ]
    assert 300 < sum(kept for _, kept in expected) < 390

    table(spark, make_documents(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_tuples(queries.quality_rules(spark, str(tmp_path)), "doc_id", "kept")
        == expected
    )
    docs = queries.read_corpus(spark, str(tmp_path))
    assessed_subset_df = quality.assess_quality(
        docs.filter("doc_id % 4 = 0"), fitted=quality.fit(docs)
    )
    assert collect_tuples(assessed_subset_df, "doc_id", "kept") == expected[::4]


def test_handles_empty_table_and_null_or_short_texts(spark):
    assert quality.assess_quality(table(spark, [])).count() == 0
    assert collect_tuples(
        quality.assess_quality(table(spark, make_documents([None, "few words"]))),
        "kept",
    ) == [(False,), (False,)]


def test_rules_agree_with_quality_labels(spark, sample_dir):
    assessed_df = queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    labelled_df = assessed_df.join(
        queries.read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_tuples(labelled_df, "quality", "kept"))
    assert confusion_matrix[0, False] > 10 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
