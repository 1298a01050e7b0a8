"""Predefined queries that run each corpus operator with production settings on a full table in a data directory."""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import (
    embedding_dedup,
    filter_audit,
    infilling,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    warc,
)
from feedlake.llm.archive import Archive
from feedlake.llm.columns import word_count
from feedlake.llm.jaccard_join import jaccard_join
from feedlake.sources.scratch import scratch_path
from feedlake.sources.tables import table_path

NUM_SHARDS = 40
VOCABULARY_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_EPOCHS = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_word_pieces(vocab_path: str | None = None) -> Iterable[bytes]:
    """Load word pieces from a vocabulary file, by default ``VOCABULARY_FILE`` in the TOKENIZER_DIR directory."""
    if not vocab_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return token_counts.read_pieces(
        vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds for its language and source."""
    assessed = quality.assess_quality(read_corpus(spark, data_dir))
    return assessed.select(*assessed.drop("n_lines").columns, "n_lines")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the records back, and return their metadata."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.write(warc.build_page_records(read_corpus(spark, data_dir, "pages")))
    record_type = warc.get_header_field("header", "WARC-Type")
    payload = F.when(record_type == "revisit", F.col("payload")).otherwise(
        F.col("content")
    )
    return warc.parse_records(archive.read()).select(
        warc.parse_page_id(warc.get_header_field("header", "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length(payload).cast("long").alias("payload_bytes"),
        warc.digest(payload).alias("payload_digest"),
        record_type.alias("record_type"),
        warc.parse_page_id(warc.get_header_field("header", "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines, returning each document's text and its removed lines."""
    deduplicated = line_dedup.dedup_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count each document's tokens using the vocabulary from ``load_word_pieces``."""
    return token_counts.count_tokens(
        read_corpus(spark, data_dir), load_word_pieces(vocab_path)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one requires a full reshard."""
    return sharding.assign_shards(read_corpus(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Assign each document chunk a training sequence and word-piece offset, keeping near-duplicates apart."""
    return packing.pack_tokens(
        read_corpus(spark, data_dir), load_word_pieces(vocab_path)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mix samples from each document."""
    sizes = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    usage = mixing.mix_sources(
        sizes, weights, BUDGET_SHARE, MOST_EPOCHS, F.col("size")
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on five-word shingles, and its link count."""
    return jaccard_join(read_corpus(spark, data_dir)).by_document()


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster within its label, and its link count."""
    return embedding_dedup.near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a hidden Markov model trained on 80% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return lm_scoring.score_texts(read_corpus(spark, data_dir), held_out)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five standard filters removes at each step of all 120 permutations."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    return filter_audit.audit(
        docs, filter_audit.standard_filters(), F.col("lang"), labels
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates spans of 50+ bytes from an earlier one, with a digest of the rest."""
    return substring_dedup.dedup_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling format and split points, with digests of the example and the restored text."""
    examples = infilling.restore(infilling.fill_in_middle(read_corpus(spark, data_dir)))
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("output", "restored")}
    return examples.withColumns(digests).drop("output", "restored")
