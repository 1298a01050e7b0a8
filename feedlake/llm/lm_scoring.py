"""Score texts with a hidden Markov language model trained on the corpus, alongside a unigram baseline.

By default, states directly emit the most frequent words and the end-of-text token. All other words map to a single
"rare" symbol, within which each word has its smoothed relative frequency in the corpus. The model thus covers the whole
vocabulary, which remains a distributed table, while the broadcast data has a fixed size. ``hmm_tables`` implements the
more expensive alternative, in which states emit every word directly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import hmm_tables
from feedlake.llm.batches import as_lists, split_by_bytes, run_sums, split_words
from feedlake.llm.hmm import (
    Model,
    baum_welch,
    split_for_lattice,
    log10_likelihoods,
    symbol_type,
)
from feedlake.llm.staging import StagedTable, stage, stage_with_row_ids
from feedlake.operators.skew import lookup_join

_END, _RARE, _FIRST_WORD = 0, 1, 2
_SMOOTHING = 0.5

# The end-of-text token is counted as the empty word. Words over the length limit are joined instead of broadcast,
# regardless of frequency.
_END_WORD = b""
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters; see ``hmm.baum_welch``.

    The most frequent words, except very long ones, get their own emission symbols, using the lowest count threshold
    that selects at most ``emitted_words``. If it is None, every word gets one, regardless of length. Counts for at most
    ``broadcast_words`` words are broadcast and the rest are joined, which affects performance but not scores.
    """

    states: int = 8
    iterations: int = 4
    stickiness: float = 0.998
    emitted_words: int | None = 65_000
    broadcast_words: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if (self.emitted_words or 0) > self.broadcast_words:
            raise ValueError("emitted_words must be None or at most broadcast_words")

    def schedule(self) -> tuple[int, int, float, int]:
        """Return the arguments shared by both training implementations."""
        return self.states, self.iterations, self.stickiness, self.seed


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def _build_vocabulary(texts: DataFrame) -> StagedTable:
    """Stage ``(word, count)`` for every token, along with the total token and end-of-text counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            words = split_words(batch["text"], lower=True)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch({"word": [_END_WORD], "count": [batch.num_rows]})

    counts = texts.select("text").mapInArrow(count_words, "word binary, count long")
    end_count = F.sum(F.when(F.col("word") == _END_WORD, F.col("count")))
    return stage(
        counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        ends=end_count,
    )


def _get_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` top words by descending count. Tied words are included or excluded together."""
    eligible = vocabulary.filter(
        F.length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    by_count = (
        eligible.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = by_count["count"].to_numpy()[
        np.cumsum(by_count["words"].to_numpy()) <= limit
    ]
    frequent = eligible.filter(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    return (
        frequent.toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
        .combine_chunks()
    )


def _count_words_within_limit(counts: np.ndarray, limit: int) -> int:
    """Given ``counts`` from ``_get_frequent_words``, return how many words it would select with a lower ``limit``."""
    return len(counts) if len(counts) <= limit else int((counts > counts[limit]).sum())


def _encode_texts(
    texts: DataFrame, frequent_words: pa.Table, emitted_words: int
) -> DataFrame:
    """Encode each text as ``symbols``, with the score contributions of frequent words and a list of ``other_words``.

    Rows are sorted by length within partitions so that the sequences in a batch end at about the same step.
    """
    words_bc = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(words_bc.value["count"].to_numpy() + _SMOOTHING), 0.0
        )
        for batch in split_by_bytes(batches, "text"):
            words = split_words(batch["text"], lower=True)
            ranks = (
                pc.index_in(words.distinct, words_bc.value["word"])
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            is_other = ranks < 0
            is_rare = is_other | (ranks >= emitted_words)
            symbols = np.where(is_rare, _RARE, ranks + _FIRST_WORD).astype(
                symbol_type(_FIRST_WORD + emitted_words)
            )
            sequences = np.split(
                np.insert(symbols, np.cumsum(words.counts), _END),
                np.cumsum(words.counts + 1)[:-1],
            )
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": words.counts + 1,
                "symbols": [sequence.tobytes() for sequence in sequences],
                "n_rare": run_sums(is_rare, words.counts),
                "log_counts": run_sums(log_counts[ranks], words.counts),
                "rare_log_counts": run_sums(log_counts[ranks] * is_rare, words.counts),
                "other_words": as_lists(
                    words.distinct.take(words.codes[is_other]),
                    run_sums(is_other, words.counts),
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, held_out boolean, n_tokens long, symbols binary, n_rare long, "
        "log_counts double, rare_log_counts double, other_words array<binary>"
    )
    return stage_with_row_ids(
        texts.mapInArrow(encode_batches, schema).sortWithinPartitions("n_tokens"),
        "row_number",
    ).rows


def _aggregate_infrequent_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    occurrences = encoded.select("row_number", F.explode("other_words").alias("word"))
    return (
        lookup_join(occurrences, vocabulary, ["word"], "row_number", "left")
        .groupBy("row_number")
        .agg(
            F.count_if(F.isnull("count")).alias("n_unknown"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING)).alias(
                "other_log_counts"
            ),
        )
    )


def _with_likelihoods(encoded: DataFrame, model: Model) -> DataFrame:
    model_bc = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained_model = Model(*model_bc.value)
        for batch in split_for_lattice(batches, trained_model):
            likelihoods = pa.array(log10_likelihoods(trained_model, batch["symbols"]))
            yield batch.drop_columns("symbols").append_column("likelihood", likelihoods)

    sequences = encoded.drop("other_words")
    return sequences.mapInArrow(
        score_batches,
        sequences.drop("symbols").withColumn("likelihood", F.lit(0.0)).schema,
    )


def _score_with_rare_class(
    encoded: DataFrame,
    emitted_masses: np.ndarray,
    total_mass: float,
    end_mass: float,
    config: TrainingConfig,
) -> tuple[DataFrame, Column]:
    rare_mass = max(total_mass - end_mass - emitted_masses.sum(), _SMOOTHING)
    background = np.concatenate([[end_mass, rare_mass], emitted_masses]) / total_mass
    model = baum_welch(
        encoded.filter(~F.col("held_out")), background, *config.schedule()
    )
    rare_log_prob = (
        F.col("rare_log_counts")
        + F.col("other_log_counts")
        - F.col("n_rare") * math.log10(rare_mass)
    )
    return _with_likelihoods(encoded, model), F.col("likelihood") + rare_log_prob


def _score_with_full_vocabulary(
    encoded: DataFrame, vocabulary: DataFrame, total_mass: float, config: TrainingConfig
) -> tuple[DataFrame, Column]:
    """Score texts that were encoded without any frequent words, so that ``other_words`` contains all their words."""
    unseen = encoded.sparkSession.range(1).select(F.lit(None).cast("binary"), F.lit(0))
    background = stage(
        vocabulary.union(unseen).select(
            "word", ((F.col("count") + _SMOOTHING) / total_mass).alias("share")
        )
    )
    tokens = F.array_append("other_words", F.lit(_END_WORD)).alias("tokens")
    texts = encoded.select("row_number", "held_out", "n_tokens", tokens)
    likelihoods = stage(
        hmm_tables.likelihoods(texts, background, *config.schedule())
    ).rows
    return encoded.join(likelihoods, "row_number"), F.col("likelihood")


def score_texts(
    docs: DataFrame, held_out: Column, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Train on the documents (``doc_id``, ``text``) that are not ``held_out``, then score all documents.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    two log10 probabilities of the whole text: the unigram ``base_score`` with add-0.5 smoothing, and the HMM ``score``.
    Tokens are words, split on ASCII whitespace with A-Z lowercased, followed by one end-of-text token.
    Out-of-vocabulary tokens count as one additional token type.

    A null or empty text has only the end-of-text token, and texts are never truncated for training or scoring. A null
    ``held_out`` is treated as false; null ids pass through. Duplicate rows are each counted and get the same score, and
    words with equal counts are either all emitted directly or all rare. With no training data, both scores are 0. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)), "text"
    )
    texts = texts.toDF("doc_id", "held_out", "text")
    vocabulary = _build_vocabulary(texts.filter(~F.col("held_out")))
    token_count = vocabulary.totals["tokens"]
    end_count = vocabulary.totals["ends"]
    frequent_words = _get_frequent_words(
        vocabulary.rows, 0 if config.emitted_words is None else config.broadcast_words
    )
    counts = frequent_words["count"].to_numpy()
    num_emitted = _count_words_within_limit(counts, config.emitted_words or 0)
    encoded = _encode_texts(texts, frequent_words, num_emitted)

    total_mass = token_count + _SMOOTHING * (vocabulary.count + 1)
    end_mass = end_count + _SMOOTHING
    if config.emitted_words is None:
        scored, score = _score_with_full_vocabulary(
            encoded, vocabulary.rows, total_mass, config
        )
    else:
        scored, score = _score_with_rare_class(
            encoded, counts[:num_emitted] + _SMOOTHING, total_mass, end_mass, config
        )

    infrequent_stats = stage(_aggregate_infrequent_words(encoded, vocabulary.rows)).rows
    scored = scored.join(infrequent_stats, "row_number", "left").fillna(
        0, ["n_unknown", "other_log_counts"]
    )
    log_counts = F.col("log_counts") + F.col("other_log_counts") + math.log10(end_mass)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_unknown") - (0 if end_count else 1)).alias(
            "n_known"
        ),
        F.lit(token_count).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (score if token_count else F.lit(0.0)).alias("score"),
    )
