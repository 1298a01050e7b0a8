"""Five-stage pipeline from raw documents to packed training sequences, materialized after each stage.

Each stage consumes the previous stage's output, processes texts of any length without truncation, and returns an empty
DataFrame for empty input. All but the last preserve the input columns, including extra columns of any name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import line_dedup, mixing, packing, quality
from feedlake.llm.jaccard_join import jaccard_join
from feedlake.llm.queries import (
    BUDGET_SHARE,
    MOST_EPOCHS,
    SOURCE_WEIGHTS,
    read_corpus,
    load_word_pieces,
)
from feedlake.llm.staging import materialize_and_clean_up

# Documents that retain a lower percentage of their characters after line dedup are near-duplicates with only fragments left.
MIN_RETAINED_PERCENT = 50


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, outlier bounds are inclusive, and
    duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per cluster of similar lines, and drop documents with too little text remaining.

    Null and empty texts have no lines to remove and are kept. Null ids sort last, ties on id are broken by text hash,
    and duplicate rows all get the same result.
    """
    min_words = quality.DEFAULT_POLICY.least_words
    return line_dedup.keep_new_lines(
        docs, least_words=min_words, least_percent=MIN_RETAINED_PERCENT
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null texts and texts with no words never match and are kept. Among duplicate rows, or rows that tie for the lowest
    id or have no id, only one is kept.
    """
    return jaccard_join(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero, one or two times.

    Null texts and texts with no words are never sampled. A null source counts as its own source, duplicate rows are
    sampled individually, and ties are broken by hash.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, BUDGET_SHARE, MOST_EPOCHS).stream(
        with_order=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's word-piece tokens into sequences, keeping repeat samples of a document in separate sequences.

    Null texts and texts with no words produce a row with no sequence. Null ids and sources pass through, duplicate rows
    are all packed, and ties are broken by hash.
    """
    return packing.pack_tokens(docs, load_word_pieces())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each as Parquet in the checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(apply_stage, spark, docs, sf_dir)
        )
    return docs
