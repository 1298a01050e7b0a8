from collections import Counter

import corpus_pipeline
from feedlake.llm.queries import load_word_pieces
from feedlake.llm.staging import stage
from feedlake.llm.token_counts import count_tokens
from tests.compare import collect_tuples
from tests.llm.corpora import (
    mutate_text,
    make_documents,
    edge_case_documents,
    random_text,
    table,
)


def test_each_stage_processes_previous_stage_output(spark):
    footer = random_text(500, 12)
    clean_texts = [f"{random_text(seed, 80)}\n{footer}" for seed in range(40)]
    low_quality = random_text(600, 80).replace(" ", "$$$ ")
    duplicate = clean_texts[3]
    whitespace_variant = random_text(5, 80).replace(" ", "\t")
    docs_df = table(
        spark,
        make_documents([*clean_texts, low_quality, duplicate, whitespace_variant])
        + edge_case_documents(),
    )
    columns, outputs = docs_df.columns, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, "")).rows
        assert docs_df.columns == columns
        outputs.append(collect_tuples(docs_df, "doc_id", "text"))
    filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        Counter(doc_id for doc_id, _ in rows) for rows in outputs
    )

    assert filtered_ids == Counter(
        [*range(40), 41, 42, 9007, 9009, 9009, 9010, 9010, None, None, -5]
    )
    assert filtered_ids - line_deduped_ids == Counter([41, None])
    assert [doc_id for doc_id, text in outputs[1] if footer in text] == [0]
    assert line_deduped_ids - doc_deduped_ids == Counter([42, 9009])
    assert set(outputs[3]) <= set(outputs[2]) and max(Counter(outputs[3]).values()) == 2
    packed = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, ""), "doc_id", "start", "n_tokens"
    )
    assert Counter(doc_id for doc_id, start, _ in packed if start == 0) == mixed_ids
    assert sum(row[2] for row in packed) == sum(
        row[2] for row in collect_tuples(count_tokens(docs_df, load_word_pieces()))
    )


def test_multiline_near_duplicates_are_removed_without_leaving_fragments(
    spark, tmp_path
):
    originals = [
        [random_text(100 * doc + line, 25) for line in range(30)] for doc in range(20)
    ]
    near_duplicates = [
        [mutate_text(line, n, 9 if n % 10 == 0 else 0) for n, line in enumerate(lines)]
        for lines in originals[:8]
    ]
    partial_duplicate = [*originals[9][:2], random_text(7777, 49)]
    docs = make_documents(
        map("\n".join, [*originals, *near_duplicates, partial_duplicate])
    )
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    ) == set(zip(range(20)))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
