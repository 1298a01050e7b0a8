"""NumPy-on-Arrow implementations of the character-level steps of line similarity: MinHash and Jaccard verification."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import as_lists
from feedlake.llm.minhash import LineSimilarity

# Signature chunks fit in the CPU cache. Verification uses larger chunks and hashes each distinct line once per chunk.
_SIGNING_BYTES = 1 << 15
_VERIFYING_BYTES = 1 << 21

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# Number of low hash bits that select the slot. The remaining bits, prefixed with the round index, form its value.
_SLOT_BITS = 20
_EMPTY = np.iinfo(np.uint64).max


def _split_by_budget(
    items: np.ndarray, sizes: np.ndarray, budget: int
) -> list[np.ndarray]:
    """Split ``items`` into consecutive chunks whose total size exceeds ``budget`` by at most one item."""
    return (
        np.split(items, np.flatnonzero(np.diff(np.cumsum(sizes) // budget)) + 1)
        if len(items)
        else []
    )


def _mix_hashes(hashes: np.ndarray, round_index: int) -> np.ndarray:
    mixed = hashes + np.uint64(round_index * _STEP % 2**64)
    for shift, factor in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _hash_shingles(lines: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hashes of all ``width``-character shingles in line order, and the shingle count per line.

    Shorter lines are padded to one shingle with line feeds, which never occur within a line.
    """
    padded = [line.decode(errors="replace").ljust(width, "\n") for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    hashes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * np.uint64(pow(_STEP, covered, 2**64)) + hashes[step:]
        covered += step
    cross_line_indices = np.cumsum(lengths)[:-1, None] - np.arange(1, width)
    return np.delete(hashes, cross_line_indices.ravel()), lengths - width + 1


def _compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, slots: int
) -> np.ndarray:
    """Compute ``slots`` MinHash values per line, rehashing all its shingles each round until every slot is filled.

    After ``slots`` rounds, each further round targets one slot, so even a single shingle fills them all.
    """
    minhashes = np.full((len(counts), slots), _EMPTY, np.uint64)
    pending = np.arange(len(counts))
    for i in range(2 * slots):
        mixed = _mix_hashes(hashes, i)
        slot = (
            (mixed.view(np.int64) & (1 << _SLOT_BITS) - 1) * slots >> _SLOT_BITS
            if i < slots
            else i - slots
        )
        values = mixed >> np.uint64(_SLOT_BITS) | np.uint64(i << 64 - _SLOT_BITS)
        np.minimum.at(
            minhashes.ravel(), np.repeat(pending * slots, counts) + slot, values
        )
        has_empty = (minhashes[pending] == _EMPTY).any(axis=1)
        if not has_empty.any():
            break
        hashes = hashes[np.repeat(has_empty, counts)]
        counts = counts[has_empty]
        pending = pending[has_empty]
    return minhashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class ArrowLineSimilarity(LineSimilarity):
    """``LineSimilarity`` with the same shingles, bands and exact verification, at a fraction of the CPU time.

    It uses different hash functions, so the few LSH false negatives near the threshold also differ.
    """

    def sign(self, lines: pa.Array) -> np.ndarray:
        """Compute ``bands`` longs per UTF-8 line. Short lines need many rounds, so they are batched together."""
        sizes = pc.binary_length(lines).to_numpy()
        order = np.argsort(sizes)
        texts = lines.to_pylist()
        minhashes = np.empty((len(texts), self.bands * self.band_rows), np.uint64)
        for chunk in _split_by_budget(order, sizes[order], _SIGNING_BYTES):
            hashes, counts = _hash_shingles(
                [texts[index] for index in chunk], self.shingle_chars
            )
            minhashes[chunk] = _compute_signatures(hashes, counts, minhashes.shape[1])
        digests = (
            minhashes.view(np.int64).reshape(-1, self.bands, self.band_rows)
            & (1 << self._digest_bits()) - 1
        )
        return np.bitwise_or.reduce(
            digests << np.arange(self.band_rows) * self._digest_bits(), axis=2
        )

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of UTF-8 lines meets the threshold."""
        sizes = (
            pc.binary_length(left).to_numpy().astype(np.int64)
            + pc.binary_length(right).to_numpy()
        )
        matches = np.zeros(len(sizes), bool)
        for chunk in _split_by_budget(np.arange(len(sizes)), sizes, _VERIFYING_BYTES):
            lines = pa.concat_arrays(
                [left.take(chunk), right.take(chunk)]
            ).dictionary_encode()
            hashes, counts = _hash_shingles(
                lines.dictionary.to_pylist(), self.shingle_chars
            )
            shingle_sets = [
                _sorted_unique(line_hashes)
                for line_hashes in np.split(hashes, np.cumsum(counts)[:-1])
            ]
            for index, a, b in zip(
                chunk, *lines.indices.to_numpy().reshape(2, -1).tolist(), strict=True
            ):
                combined = np.concatenate([shingle_sets[a], shingle_sets[b]])
                combined.sort()
                intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
                matches[index] = 100 * intersection_size >= self.percent * (
                    len(combined) - intersection_size
                )
        return matches

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` in the distinct ``lines`` with a ``signature``: one long of packed slot digests per band."""

        @F.arrow_udf("array<long>")
        def signature(batch: pa.Array) -> pa.Array:
            return as_lists(self.sign(batch).ravel(), np.full(len(batch), self.bands))

        return lines.withColumn(
            "signature", signature(F.col("line").cast("binary"))
        ).drop("line")

    def alike_pairs(
        self, a: DataFrame, b: DataFrame, keys: list[Column], is_candidate: Column
    ) -> DataFrame:
        """Join the tables aliased ``a`` and ``b`` on ``keys``, keeping candidate pairs with a similar ``line``.

        Candidates stream from the join into verification within one task; they are neither materialized nor shuffled.
        """

        @F.arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(self.verify(left, right))

        candidates = a.join(b.hint("merge"), [*keys, is_candidate])
        return candidates.filter(
            is_similar(F.col("a.line").cast("binary"), F.col("b.line").cast("binary"))
        )
