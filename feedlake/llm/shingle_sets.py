"""Word shingle sets for a similarity join, pruned to the shingles that two sets can share.

Most shingles in a corpus are private (they occur in only one text), and a text with too many of them cannot reach the
similarity threshold. Finding them takes one shuffle of packed hashes and prunes most of the corpus before the join,
with no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import Words, as_lists, split_by_bytes, split_words
from feedlake.llm.exchange import ODD_MULTIPLIER, Step, exchange
from feedlake.llm.staging import StagedTable, skew_aware_join, stage

# Bytes of text per bucket. A bucket's shingles (about two million) are counted in memory by a single task.
BUCKET_TEXT_BYTES = 12 << 20
_MIN_BUCKETS = 256


def _hash_word_windows(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in order of occurrence, ignoring ASCII case."""
    vocabulary = map(bytes.lower, words.distinct.to_pylist())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(words.distinct)
    )
    # Zero padding keeps windows from crossing into the next text and completes the only window of a short text.
    padded = np.insert(
        word_hashes[words.codes],
        np.repeat(np.cumsum(words.counts), shingle_size),
        np.uint64(0),
    )
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    starts = np.cumsum(words.counts + shingle_size) - words.counts - shingle_size
    ends = starts + np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    return [
        window_hashes[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the shingle count per text.

    ASCII case is ignored. A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    hash_sets = [
        _sorted_unique(hashes)
        for hashes in _hash_word_windows(split_words(texts), shingle_size)
    ]
    return np.concatenate(hash_sets), np.array(
        [len(hashes) for hashes in hash_sets], np.int64
    )


def bottom_k_shingles(words: Words, shingle_size: int, k: int) -> pa.ListArray:
    """Return the ``k`` smallest hashes of each text, as computed by ``hash_shingles`` (a bottom-k sketch).

    Two texts with similarity s have disjoint sketches with probability at most (1 - s) ** k.
    """
    sketches = [
        _sorted_unique(hashes)[:k] for hashes in _hash_word_windows(words, shingle_size)
    ]
    return as_lists(
        np.concatenate(sketches).view(np.int64), [len(hashes) for hashes in sketches]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_first_n_per_value_mask(sorted_values, 1)]


def _first_n_per_value_mask(sorted_values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[n:] = sorted_values[n:] != sorted_values[:-n]
    return mask


def _count_bucket(bucket: pa.Table) -> pa.Table:
    sizes = bucket.filter(bucket["is_size"])
    shingles = bucket.filter(pc.invert(bucket["is_size"]))
    order = np.argsort(shingles["value"].to_numpy())
    is_first = _first_n_per_value_mask(shingles["value"].to_numpy()[order], 1)
    is_private = is_first & np.append(is_first[1:], True)
    nodes, private_counts = np.unique(
        shingles["node"].to_numpy()[order[is_private]], return_counts=True
    )
    return pa.table(
        {
            "node": np.append(sizes["node"].to_numpy(), nodes),
            "size": np.append(sizes["value"].to_numpy(), np.zeros_like(private_counts)),
            "private": np.append(np.zeros(len(sizes), np.int64), private_counts),
        }
    )


def compute_set_sizes(texts: StagedTable, shingle_size: int) -> DataFrame:
    """Return ``(node, size, private)`` for each text that has shingles.

    ``texts`` holds distinct texts (``node``, ``text``) and a ``bytes`` total. ``private`` is a lower bound on the
    number of shingles that occur in no other text. Shingles are shuffled as a bucket plus 32 more hash bits, and
    collisions conservatively count as shared. Each batch emits a shingle at most twice, which is enough to prove it is
    shared, so common passages cause no skew. Set sizes go through the same shuffle, partitioned by node.
    """

    def build_records(values: np.ndarray, nodes: np.ndarray, is_size: bool) -> pa.Table:
        return pa.table(
            {
                "value": values.astype(np.uint32),
                "node": nodes,
                "is_size": np.full(len(nodes), is_size),
            }
        )

    def emit_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, pa.Table]]:
        for batch in split_by_bytes(batches, "text"):
            nodes, (hashes, sizes) = batch["node"].to_numpy(), hash_shingles(
                batch["text"], shingle_size
            )
            order = np.argsort(hashes)
            # Restore input order so each text's shingles stay contiguous and the node column compresses well.
            indices = np.sort(order[_first_n_per_value_mask(hashes[order], 2)])
            yield hashes[indices] >> np.uint64(32), build_records(
                hashes[indices], np.repeat(nodes, sizes)[indices], is_size=False
            )
            yield nodes, build_records(sizes, nodes, is_size=True)

    num_buckets = max(
        math.ceil(texts.totals["bytes"] / BUCKET_TEXT_BYTES), _MIN_BUCKETS
    )
    schema = "node long, size long, private long"
    bucket_counts = exchange(
        texts.rows.select("node", "text"),
        emit_records,
        Step(_count_bucket, num_buckets),
        schema=schema,
    )
    totals = bucket_counts.groupBy("node").agg(
        F.sum("size").alias("size"), F.sum("private").alias("private")
    )
    return stage(totals.filter(F.col("size") > 0)).rows


def build_shingle_sets(
    texts: DataFrame, set_sizes: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return ``(node, copies, size, shingles)`` for texts that may share at least ``min_percent`` of their shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            hashes, counts = hash_shingles(batch["text"], shingle_size)
            yield batch.drop_columns("text").append_column(
                "shingles", as_lists(hashes.view(np.int64), counts)
            )

    candidates = stage(
        set_sizes.filter(
            100 * (F.col("size") - F.col("private")) >= min_percent * F.col("size")
        )
    )
    candidate_texts = skew_aware_join(texts, candidates, "node", "node").select(
        "node", "copies", "size", "text"
    )
    return stage(
        candidate_texts.mapInArrow(
            shingle_batches, "node long, copies long, size long, shingles array<long>"
        )
    ).rows


def find_shared_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate sets with their ``shared`` shingles, rarest first, and the matching ``frequencies``."""
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = stage(postings.groupBy("shingle").count().filter(F.col("count") > 1))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    shared_df = (
        skew_aware_join(postings, frequencies, "shingle", "node")
        .groupBy("node")
        .agg(sorted_shingles.alias("shared"))
    )
    joined_df = shingle_sets.select("node", "size", "copies").join(shared_df, "node")
    candidates = joined_df.filter(
        100 * F.size("shared").cast("long") >= min_percent * F.col("size")
    )
    return candidates.withColumns(
        {"frequencies": F.col("shared.count"), "shared": F.col("shared.shingle")}
    )
