"""Exact substring deduplication using suffix arrays, each built over a bounded partition of the corpus.

Texts are split into fragments (see ``anchors``), which are bucketed by anchor. All copies of a window therefore land in
the same bucket's suffix array, so no cross-bucket comparison is needed. Hashes are only used for partitioning; matching
compares the actual bytes.

1. Shuffle only the anchors. An anchor that occurs in a single document cannot produce a match, so only passages with
   shared anchors are extracted.
2. Shuffle the fragments of those passages and use each bucket's suffix array to find windows that also occur in an
   earlier document. Fragments of a hot anchor are first split into single windows, which are partitioned independently.
3. Join the matches back to their documents and remove them from the text.

Each byte range within a text is packed into a single integer: ``start << 32 | end``.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.arrays import or_empty
from feedlake.llm.anchors import Windows
from feedlake.llm.batches import (
    as_binary,
    as_lists,
    split_by_bytes,
    run_offsets,
    from_binary,
    from_lists,
    run_indices,
    concat_ranges,
)
from feedlake.llm.columns import unpack_row, pack_row
from feedlake.llm.exchange import Step, exchange
from feedlake.llm.staging import materialize_and_clean_up, stage
from feedlake.llm.suffix_array import find_min_owners

DEFAULT_WINDOWS = Windows()

BUCKET_ANCHORS = 1_000_000
BUCKET_FRAGMENTS = 100_000

# Fragment counts at which an anchor is considered hot (``is_crowded``): in total, or within one shuffle batch.
CROWD, CROWD_IN_LOAD = 20_000, 1000

# Buckets are sorted in parts of about this many fragments to fit in the CPU cache. An anchor never spans two parts.
_SORTED_FRAGMENTS = 4000

# Input bytes to fragment at a time. Overlap makes the output larger than the input, especially for single windows.
_CUT_BYTES, _CUT_CROWDED_BYTES = 1 << 18, 1 << 16

_DOCUMENT_KEY = ["rank", "document"]
_MAX_RANK = 2**63 - 1
_RESULT_SCHEMA = "n_bytes long, spans array<struct<start long, end long>>, kept binary"


def _slice_texts(
    texts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Slice the ``text`` of the given rows, returning one ``(rank, document, start, text)`` row per slice."""
    data, bounds = from_binary(texts["text"])
    slices = as_binary(
        data[concat_ranges(bounds[rows] + starts, sizes)], run_offsets(sizes)
    )
    base_offsets = (
        texts["start"].to_numpy()[rows] if "start" in texts.schema.names else 0
    )
    doc_keys = texts.select(_DOCUMENT_KEY).take(rows)
    return doc_keys.append_column(
        "start", pa.array(base_offsets + starts, pa.int32())
    ).append_column("text", slices)


def _merged(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent ranges and return their row indices, starts and ends."""
    packed, counts = from_lists(ranges)
    row_bits = run_indices(counts) << 32
    starts = np.sort(row_bits | packed >> 32)
    ends = np.sort(row_bits | packed & 0xFFFFFFFF)
    run_starts = np.flatnonzero(starts > np.append(-1, ends[:-1]))
    return (
        row_bits[run_starts] >> 32,
        starts[run_starts] & 0xFFFFFFFF,
        np.maximum.reduceat(ends, run_starts) & 0xFFFFFFFF,
    )


def _build_range_records(
    doc_keys: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Build deduplicated range records, keyed by document for the next shuffle."""
    records = doc_keys.append_column(
        "range", pa.array(starts.astype(np.int64) << 32 | ends)
    )
    records = records.group_by(records.column_names, use_threads=False).aggregate([])
    return records["document"].to_numpy(), records


def _group_ranges_by_document(bucket: pa.Table) -> pa.Table:
    """Return one row per document key with its distinct ``ranges``."""
    range_sets = bucket.group_by(bucket.column_names[:-1], use_threads=False).aggregate(
        [("range", "distinct")]
    )
    return range_sets.rename_columns({"range_distinct": "ranges"})


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    for batch in split_by_bytes(batches, "text"):
        fragments = windows.fragments(*from_binary(batch["text"]))
        records = {
            "anchor": fragments.anchor,
            "document": batch["document"].take(fragments.row),
            "start": fragments.start.astype(np.int32),
            "windows": fragments.windows.astype(np.int8),
            "is_crowded": np.zeros(len(fragments.row), bool),
        }
        yield fragments.anchor, pa.table(records)


def _flag_hot_anchors(load: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Flag the hot anchors in a shuffle batch, returning a mask of redistributable records and the flagged batch.

    One record per hot anchor still goes to the anchor's bucket to propagate the flag; the rest can go to any bucket.
    """
    anchors = load["anchor"].to_numpy()
    can_redistribute = load["is_crowded"].to_numpy().copy()
    sorted_anchors = np.sort(anchors)
    lag = CROWD_IN_LOAD - 1
    if len(
        hot_anchors := sorted_anchors[lag:][
            sorted_anchors[lag:] == sorted_anchors[:-lag]
        ]
    ):
        can_redistribute |= pc.is_in(load["anchor"], pa.array(hot_anchors)).to_numpy()
    flagged = load.set_column(
        load.column_names.index("is_crowded"), "is_crowded", pa.array(can_redistribute)
    )
    can_redistribute[
        np.flatnonzero(can_redistribute)[
            np.unique(anchors[can_redistribute], return_index=True)[1]
        ]
    ] = False
    return can_redistribute, flagged


def _find_shared_windows(bucket: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return ``(document, is_crowded, range)`` records for the start offsets of windows with a shared or hot anchor."""
    order = np.argsort(bucket["anchor"].to_numpy())
    anchors, documents, hot_flags = (
        bucket[name].to_numpy()[order] for name in ("anchor", "document", "is_crowded")
    )
    run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(run_starts, append=len(anchors))
    is_hot = np.logical_or.reduceat(hot_flags, run_starts) | (counts >= CROWD)
    is_shared = is_hot | np.logical_or.reduceat(
        documents != np.repeat(documents[run_starts], counts), run_starts
    )

    shared = bucket.take(order[np.repeat(is_shared, counts)])
    hot_flags = np.repeat(is_hot[is_shared], counts[is_shared])
    starts = shared["start"].to_numpy()
    doc_keys = pa.table({"document": shared["document"], "is_crowded": hot_flags})
    return _build_range_records(doc_keys, starts, starts + shared["windows"].to_numpy())


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "text"):
        rows, starts, ends = _merged(batch["ranges"])
        passages = _slice_texts(batch, rows, starts, ends - starts + length - 1)
        yield passages.append_column("is_crowded", batch["is_crowded"].take(rows))


def _deduplicate_fragments(
    fragments: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragment texts, the minimum rank per text, and each fragment's dictionary code."""
    encoded = fragments["text"].combine_chunks().dictionary_encode()
    min_ranks = np.full(len(encoded.dictionary), _MAX_RANK)
    codes = encoded.indices.to_numpy()
    np.minimum.at(min_ranks, codes, fragments["rank"].to_numpy())
    return encoded.dictionary, min_ranks, codes


def _strip_duplicate_text(load: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Clear the text of fragments that fully duplicate an earlier one, since only the earliest needs to be sorted."""
    _, min_ranks, codes = _deduplicate_fragments(load)
    texts = pc.if_else(load["rank"].to_numpy() > min_ranks[codes], b"", load["text"])
    return pc.binary_length(texts).to_numpy() == 0, load.set_column(
        load.column_names.index("text"), "text", texts
    )


def _build_fragment_records(
    texts: pa.RecordBatch, windows: Windows
) -> tuple[np.ndarray, pa.Table]:
    fragments = windows.fragments(*from_binary(texts["text"]))
    sizes = (fragments.windows + windows.length - 1).astype(np.int32)
    records = _slice_texts(texts, fragments.row, fragments.start, sizes).append_column(
        "size", pa.array(sizes)
    )
    return fragments.anchor, pa.table(
        records.append_column(
            "part", pa.array((fragments.anchor >> 32).astype(np.uint8))
        )
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield the fragments of each passage, splitting the distinct fragments of hot anchors into single windows."""
    single_windows = Windows(windows.length, anchor_bytes=windows.length)
    for batch in batches:
        for passages in split_by_bytes(
            [batch.filter(pc.invert(batch["is_crowded"]))], "text", _CUT_BYTES
        ):
            yield _build_fragment_records(passages, windows)
        for passages in split_by_bytes(
            [batch.filter(batch["is_crowded"])], "text", _CUT_BYTES
        ):
            anchors, fragments = _build_fragment_records(passages, windows)
            is_duplicate, fragments = _strip_duplicate_text(fragments)
            yield anchors[is_duplicate], fragments.filter(is_duplicate)
            for distinct_fragments in split_by_bytes(
                fragments.filter(~is_duplicate).to_batches(), "text", _CUT_CROWDED_BYTES
            ):
                yield _build_fragment_records(distinct_fragments, single_windows)


def _find_matches(
    fragments: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each byte range that also occurs in an earlier document's fragment."""
    texts, min_ranks, codes = _deduplicate_fragments(fragments)
    data, bounds = from_binary(texts)
    window_counts = (np.diff(bounds) - length + 1)[codes]
    rows = run_indices(window_counts)
    window_offsets = concat_ranges(bounds[codes], window_counts)
    is_match = (
        find_min_owners(data, bounds, min_ranks, length)[window_offsets]
        < fragments["rank"].to_numpy()[rows]
    )
    rows, starts = (
        rows[is_match],
        window_offsets[is_match] - bounds[codes[rows[is_match]]],
    )
    run_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=0) > length)
    )
    return (
        rows[run_starts],
        starts[run_starts],
        np.maximum.reduceat(starts, run_starts) + length,
    )


def _find_bucket_repeats(bucket: pa.Table, length: int) -> tuple[np.ndarray, pa.Table]:
    """Return ``(rank, document, range)`` records for the bucket's byte ranges that duplicate an earlier document."""
    has_text = pc.binary_length(bucket["text"]).to_numpy() > 0
    parts = np.where(
        has_text,
        bucket["part"].to_numpy() * (has_text.sum() // _SORTED_FRAGMENTS + 1) >> 8,
        -1,
    )
    duplicate_rows = np.flatnonzero(~has_text)
    matches = [
        (
            duplicate_rows,
            np.zeros_like(duplicate_rows),
            bucket["size"].to_numpy()[duplicate_rows],
        )
    ]
    for part in np.unique(parts[has_text]):
        part_rows = np.flatnonzero(parts == part)
        rows, starts, ends = _find_matches(bucket.take(part_rows), length)
        matches.append((part_rows[rows], starts, ends))
    rows, starts, ends = map(np.concatenate, zip(*matches, strict=True))
    base_offsets = bucket["start"].to_numpy()[rows]
    return _build_range_records(
        bucket.select(_DOCUMENT_KEY).take(rows),
        base_offsets + starts,
        base_offsets + ends,
    )


def _find_repeated_ranges(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return ``(rank, document, ranges)`` for each document with duplicate substrings. Ranges may overlap."""
    total_bytes = F.sum(F.length("text"))
    length = windows.length
    num_buckets = math.ceil(
        (texts.agg(total_bytes).first()[0] or 0)
        * windows.fragments_per_byte()
        / BUCKET_ANCHORS
    )
    shared_ranges = exchange(
        texts,
        partial(_extract_anchors, windows=windows),
        Step(_find_shared_windows, num_buckets, _flag_hot_anchors),
        Step(_group_ranges_by_document, num_buckets),
        schema="document long, is_crowded boolean, ranges array<long>",
    )

    texts_with_ranges = texts.join(stage(shared_ranges).rows.hint("merge"), "document")
    schema = "rank long, document long, start int, text binary, is_crowded boolean"
    passages = stage(
        texts_with_ranges.mapInArrow(partial(_extract_passages, length=length), schema),
        size=total_bytes,
    )

    estimated_fragments = passages.totals["size"] * windows.fragments_per_byte()
    return exchange(
        passages.rows,
        partial(_extract_fragments, windows=windows),
        Step(
            partial(_find_bucket_repeats, length=length),
            math.ceil(estimated_fragments / BUCKET_FRAGMENTS),
            _strip_duplicate_text,
        ),
        Step(_group_ranges_by_document, num_buckets),
        schema="rank long, document long, ranges array<long>",
    )


def _align_to_char_boundary(
    data: np.ndarray, places: np.ndarray, text_ends: np.ndarray, direction: int
) -> np.ndarray:
    """Move byte offsets that fall inside a UTF-8 character to its start (``direction`` -1) or past its end (1)."""
    for _ in range(3):
        places = places + direction * (
            (places < text_ends) & (data.take(places, mode="clip") & 0xC0 == 0x80)
        )
    return places


def _remove_ranges(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "text"):
        (data, bounds), (rows, starts, ends) = from_binary(batch["text"]), _merged(
            batch["ranges"]
        )
        if whole_characters:
            starts = (
                _align_to_char_boundary(
                    data, bounds[rows] + starts, bounds[rows + 1], 1
                )
                - bounds[rows]
            )
            ends = (
                _align_to_char_boundary(data, bounds[rows] + ends, bounds[rows + 1], -1)
                - bounds[rows]
            )
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(bounds[rows] + starts, ends - starts)] = False
        removed_bytes = np.bincount(rows, ends - starts, batch.num_rows).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_bytes": np.diff(bounds),
                "spans": as_lists(spans, np.bincount(rows, minlength=batch.num_rows)),
                "kept": as_binary(
                    data[keep_mask], run_offsets(np.diff(bounds) - removed_bytes)
                ),
            }
        )


def _deduplicate_texts(
    docs: DataFrame, row: Column, windows: Windows, whole_characters: bool
) -> DataFrame:
    """Remove duplicate substrings and return ``(row, n_bytes, spans, kept)`` for every document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        row.alias("row"),
        F.coalesce("doc_id", F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64("doc_id", text).alias("document"),
        text.alias("text"),
    )
    ranges = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_ranges(texts.drop("row"), windows)
    )
    texts_with_ranges = texts.join(ranges.hint("merge"), _DOCUMENT_KEY, "left")
    return texts_with_ranges.select(
        "row", "text", or_empty(F.col("ranges")).alias("ranges")
    ).mapInArrow(
        partial(_remove_ranges, whole_characters=whole_characters),
        StructType([texts.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def dedup_substrings(docs: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Remove substrings that occur in an earlier document and return ``(doc_id, n_bytes, spans, kept)`` per document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``windows.length`` bytes that also occurs in the
    original text of a document with a smaller ID. ``spans`` are the maximal removed ranges, from ``start`` (inclusive)
    to ``end`` (exclusive), and ``kept`` holds the remaining bytes. It is binary because a span can end inside a
    character. The result is exact, with no capping or sampling.

    Null text is treated as empty. Texts shorter than a window are unchanged, as are repeats within a single document.
    Long texts are never truncated. Null IDs rank last. Documents with equal IDs are not deduplicated against each
    other, so duplicate rows all get the same result. Other columns are ignored, and empty input produces empty output.
    """
    deduplicated_df = _deduplicate_texts(
        docs, F.col("doc_id").cast("long"), windows, whole_characters=False
    )
    return deduplicated_df.withColumnRenamed("row", "doc_id")


def remove_duplicate_passages(
    docs: DataFrame, windows: Windows = DEFAULT_WINDOWS, least_percent: int = 0
) -> DataFrame:
    """Remove the spans found by ``dedup_substrings`` from each document's ``text``, preserving the input columns.

    Characters only partly covered by a span are kept, so the result is valid UTF-8. ``n_chars`` is updated if the
    column exists. Documents that retain less than ``least_percent`` of their bytes are dropped.

    Null and empty texts are unchanged. Long texts, null and duplicate IDs, duplicate rows and empty input are handled
    as in ``dedup_substrings``, and all other columns pass through regardless of name.
    """
    text_field = f"c{[name.lower() for name in docs.columns].index('text')}"
    # The text is shuffled as a separate column, so the packed row only records whether it is null.
    row = pack_row(docs).withField(text_field, F.substring("text", 1, 0))
    deduplicated_df = _deduplicate_texts(docs, row, windows, whole_characters=True)
    retained_df = deduplicated_df.filter(
        100 * F.length("kept").cast("long") >= least_percent * F.col("n_bytes")
    )
    text = F.concat(F.col("row")[text_field], F.col("kept").cast("string"))
    return retained_df.select(
        *unpack_row(docs, text=text, n_chars=F.length(text).cast("long"))
    )
