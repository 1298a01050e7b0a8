"""Suffix array (Itoh-Tanaka two-stage sort) and longest common prefix (LCP) array construction within a single task.

Strings are concatenated in ``data`` and delimited by the offsets in ``bounds``. A suffix is identified by its start
position and ends at the end of its own string. ``left`` holds the suffix length at each position.
"""

import numpy as np

from feedlake.llm.batches import run_offsets

_WORD_BYTES = 8

# Sort key layout, from high to low bits: the suffix's current tie group, its next bytes, and the count of valid bytes.
_COUNT_BITS = 3


def read_uint64_words(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, including one past the end. The input is zero-padded."""
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def suffix_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position."""
    return np.repeat(bounds[1:].astype(np.int32), np.diff(bounds)) - np.arange(
        bounds[-1], dtype=np.int32
    )


def s_type_mask(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are lexicographically smaller than their successor.

    All positions in a run of equal bytes take the type of the run's last position.
    """
    next_bytes = np.append(data[1:], np.uint8(0))
    run_ends = np.flatnonzero((data != next_bytes) | (left == 1))
    return np.repeat(
        (data[run_ends] < next_bytes[run_ends]) & (left[run_ends] > 1),
        np.diff(run_ends, prepend=-1),
    )


def sort_directly(
    data: np.ndarray, left: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Sort the given suffixes a few bytes at a time, reading further only for those that are still tied."""
    words = read_uint64_words(data, ">")
    suffixes = suffixes.copy()
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while len(tied_indices):
        width = (64 - _COUNT_BITS - int(group_ids[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied_indices]
        byte_counts = np.minimum(left[tied_suffixes] - depth, width).astype(np.uint64)
        padding_bits = 8 * (width - byte_counts)
        next_bytes = (
            words[tied_suffixes + depth]
            >> (8 * (_WORD_BYTES - width))
            >> padding_bits
            << padding_bits
        )
        keys = (group_ids << (8 * width) | next_bytes) << _COUNT_BITS | byte_counts
        order = np.argsort(keys)
        suffixes[tied_indices], keys = tied_suffixes[order], keys[order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        is_tied = ~(is_first & np.append(is_first[1:], True)) & (
            keys % (1 << _COUNT_BITS) == width
        )
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(is_first[is_tied], dtype=np.uint64)
        depth = depth + width
    return suffixes


def build_suffix_array(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return all suffixes in lexicographic order. Equal suffixes from different strings are ordered arbitrarily.

    Only S-type suffixes are sorted directly, and they fill the tail of their first byte's bucket. L-type suffixes are
    placed by induced sorting: each sorts after its successor, so a scan of the buckets visits the successors in order
    and writes each one's predecessor to the next free slot of the predecessor's bucket.
    """
    if not len(data):
        return np.empty(0, np.int32)
    left = suffix_lengths(bounds)
    is_s_type = s_type_mask(data, left)
    s_suffixes = sort_directly(data, left, np.flatnonzero(is_s_type).astype(np.int32))
    bucket_offsets = run_offsets(np.bincount(data, minlength=256))
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffix_array = np.empty(len(data), np.int32)
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )

    bucket_heads = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~is_s_type & (left > 1))

    def induce(suffixes: np.ndarray) -> None:
        suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
        counts = np.bincount(data[suffixes], minlength=256)
        suffix_array[
            np.arange(len(suffixes))
            + np.repeat(bucket_heads - run_offsets(counts)[:-1], counts)
        ] = suffixes
        bucket_heads[:] += counts

    def scan(start: int, end: int) -> int:
        successors = suffix_array[start:end]
        induce(successors[has_l_predecessor[successors]] - 1)
        return end

    # Seed with the last byte of each string: its successor is the empty suffix, which sorts before all others.
    induce(np.flatnonzero(left == 1))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            cursor = scan(cursor, bucket_heads[byte])
        scan(cursor, bucket_offsets[byte + 1])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, left: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in bytes, of each suffix and the previous entry, or 0 for the first."""
    words = read_uint64_words(data)
    previous = suffixes[:-1]
    current = suffixes[1:]
    max_lcp = np.minimum(left[previous], left[current])
    lcp = np.zeros(len(suffixes), np.int32)
    active_pairs, depth = np.arange(len(current)), 0
    while len(active_pairs):
        diff_bits = (
            words[previous[active_pairs] + depth] ^ words[current[active_pairs] + depth]
        )
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int32) // 8
        )
        lcp[active_pairs + 1] = np.minimum(depth + equal_bytes, max_lcp[active_pairs])
        depth += _WORD_BYTES
        active_pairs = active_pairs[(diff_bits == 0) & (max_lcp[active_pairs] > depth)]
    return lcp


def find_min_owners(
    data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each position that starts a ``length``-byte window, return the minimum owner of the strings containing it.

    ``owners`` has one value per string. Suffixes with a common prefix are adjacent in the suffix array, and the LCP
    array gives the boundaries of each such run.
    """
    left = suffix_lengths(bounds)
    suffix_array = build_suffix_array(data, bounds)
    suffix_array = suffix_array[left[suffix_array] >= length]
    run_starts = np.flatnonzero(build_lcp_array(data, left, suffix_array) < length)
    min_owners = np.repeat(owners, np.diff(bounds))
    min_owners[suffix_array] = np.repeat(
        np.minimum.reduceat(min_owners[suffix_array], run_starts),
        np.diff(run_starts, append=len(suffix_array)),
    )
    return min_owners
