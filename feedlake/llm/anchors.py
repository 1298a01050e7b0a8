"""Split texts into overlapping fragments so that identical substrings of a given length share a fragment key.

A window is a substring of that length. Its anchor (minimizer) is the minimum hash of its k-grams, so identical windows
always share an anchor, and adjacent windows usually do. A fragment is a run of windows with the same anchor.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feedlake.llm.batches import run_indices, places
from feedlake.llm.exchange import ODD_MULTIPLIER
from feedlake.llm.suffix_array import read_uint64_words

# Text that repeats a short pattern produces long runs of one anchor, so fragments are capped at this many windows.
MAX_WINDOWS = 64

# Hashing allocates several integers per input byte and is fastest when they fit in the CPU cache.
_HASHING_BYTES = 1 << 15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's source row, byte offset within that row, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes, anchored on k-grams of ``anchor_bytes`` bytes.

    Longer k-grams produce fewer chance matches; shorter ones produce fewer fragments.
    """

    length: int = 50
    anchor_bytes: int = 32

    def __post_init__(self):
        if not 8 <= self.anchor_bytes <= self.length:
            raise ValueError(
                "an anchor takes at least 8 bytes, and no more than a window"
            )

    def fragments_per_byte(self) -> float:
        """Return the expected number of anchor changes per byte of typical text."""
        return 2 / (self.length - self.anchor_bytes + 2)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        words = read_uint64_words(data).copy()
        num_kgrams = len(data) - self.anchor_bytes + 1
        hashes = np.zeros(num_kgrams, np.uint64)
        for offset in (*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8):
            hashes ^= words[offset : offset + num_kgrams]
            hashes ^= hashes >> 32
            hashes *= ODD_MULTIPLIER
        covered = 1
        kgrams_per_window = self.length - self.anchor_bytes + 1
        while step := min(covered, kgrams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes.view(np.int64)

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> Fragments:
        """Return the fragments of the texts delimited by ``offsets``, in order. Each window belongs to exactly one."""
        anchors = np.empty(max(len(data) - self.length + 1, 0), np.int64)
        for start, end in pairwise(
            [*range(0, len(anchors), _HASHING_BYTES), len(anchors)]
        ):
            anchors[start:end] = self._anchors(data[start : end + self.length - 1])
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = run_indices(np.diff(np.searchsorted(boundaries, offsets)))
        fragment_counts = np.where(
            boundaries[:-1] < window_ends[rows],
            -(-np.diff(boundaries) // MAX_WINDOWS),
            0,
        )
        run_ids = run_indices(fragment_counts)
        starts = boundaries[run_ids] + places(fragment_counts) * MAX_WINDOWS
        window_counts = np.minimum(boundaries[run_ids + 1] - starts, MAX_WINDOWS)
        return Fragments(
            rows[run_ids],
            starts - offsets[rows[run_ids]],
            window_counts,
            anchors[starts],
        )
