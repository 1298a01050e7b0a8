"""Helpers for tasks that work on Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded words: the distinct words as bytes, each occurrence's index, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``limit`` bytes of ``column``, plus one value. Values are never split."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(
                    pc.binary_length(batch[column]).fill_null(0).to_numpy(),
                    dtype=np.int64,
                )
                // limit
            )
            offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each run of values. Integer and boolean inputs produce integer sums."""
    sums = np.bincount(run_indices(counts), values, len(counts))
    return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per run of values."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Tokenize on ASCII whitespace, optionally lowercasing A-Z. A null text has no words."""
    texts = texts.fill_null("")
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = run_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets (each start, then the final end) of an array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``from_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each run's start offset followed by the final end offset, given the lengths of consecutive runs."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
