"""Best-fit bin packing of documents into training sequences, with source and duplicate-cluster constraints."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake.llm.batches import split_by_bytes, split_words
from feedlake.llm.columns import word_count
from feedlake.llm.ordering import with_row_index, with_prefix_sums
from feedlake.llm.shingle_sets import bottom_k_shingles
from feedlake.llm.staging import skew_aware_join, stage, stage_with_row_ids
from feedlake.llm.token_counts import build_automaton, count_batch

PIECES_PER_LANE = 4096

# A cluster needs one bin per chunk. Clusters with at least this many chunks in a lane are packed first, while plenty
# of other chunks remain to fill those bins.
_LARGE_CLUSTER_THRESHOLD = 4


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence limits, in addition to the rule that chunks of the same duplicate cluster never share a sequence.

    ``repeat_sources=False`` also forbids two chunks from one source, which adds much padding if one source dominates.
    """

    capacity: int = 2048
    most_sources: int = 4
    repeat_sources: bool = True

    def __post_init__(self):
        if self.capacity < 1 or self.most_sources < 1:
            raise ValueError("a sequence must have room for one token of one source")


DEFAULT_LIMITS = PackingLimits()


@dataclass
class _Bin:
    """Bitmaps of the sources and the clusters in a sequence."""

    sources: int = 0
    clusters: int = 0

    def accepts(self, source: int, cluster: int, limits: PackingLimits) -> bool:
        if self.clusters & cluster:
            return False
        return (
            limits.repeat_sources
            if self.sources & source
            else self.sources.bit_count() < limits.most_sources
        )


def _build_bitmaps(
    memberships: Sequence[Iterable[Hashable]], least_uses: int = 1
) -> list[int]:
    """Encode each set of values as a bitmap, with one bit per value that occurs at least ``least_uses`` times."""
    counts = Counter(value for values in memberships for value in values)
    masks = {
        value: 1 << bit
        for bit, value in enumerate(
            value for value in counts if counts[value] >= least_uses
        )
    }
    return [sum(masks.get(value, 0) for value in set(values)) for values in memberships]


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable | list],
    limits: PackingLimits,
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin, offset)`` per chunk, choosing the tightest compatible bin (oldest on ties) or opening a new one.

    Open bins are sorted by residual capacity. The search starts at the first bin with enough space and skips bins
    whose bitmaps conflict. Each entry of ``clusters`` is a single cluster, a list of clusters or ``None`` for none.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    groups = [
        [] if cluster is None else cluster if isinstance(cluster, list) else [cluster]
        for cluster in clusters
    ]
    source_bits = _build_bitmaps([[source] for source in sources])
    cluster_bits = _build_bitmaps(groups, least_uses=2)
    for size, source, cluster in zip(sizes, source_bits, cluster_bits, strict=True):
        index = bisect_left(open_bins, (size, 0))
        while index < len(open_bins) and not bins[open_bins[index][1]].accepts(
            source, cluster, limits
        ):
            index += 1
        if index < len(open_bins):
            residual, bin_id = open_bins.pop(index)
        else:
            residual, bin_id = limits.capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source
        bins[bin_id].clusters |= cluster
        if residual > size:
            insort(open_bins, (residual - size, bin_id))
        yield bin_id, limits.capacity - residual


def pack_documents(
    docs: DataFrame,
    limits: PackingLimits = DEFAULT_LIMITS,
    length: Column | None = None,
    cluster: Column | None = None,
    lane_pieces: int = PIECES_PER_LANE,
) -> DataFrame:
    """Pack documents, returning ``(doc_id, source, cluster, start, n_tokens, sequence_id, offset)`` per chunk.

    ``docs`` needs ``doc_id``, ``source`` and, for the defaults, ``text``: ``length`` defaults to its word count and
    ``cluster`` groups exact duplicates. An array-valued ``cluster`` assigns several clusters. Each chunk spans
    ``n_tokens`` from ``start`` in its document and is placed at ``offset`` in its sequence. Chunks are shuffled into
    groups (lanes) of ``lane_pieces`` to spread out large sources and clusters. Each lane is packed by
    ``pack_best_fit``, large clusters first, then by descending length. Sequence IDs are contiguous from 0.

    Only documents longer than a sequence are split, and no tokens are dropped. A document without tokens, such as a
    null text, gets one row with a null sequence and offset. A null source is treated as a regular source, a null
    cluster never conflicts, and null IDs pass through. Duplicate rows are all packed, by default into separate
    sequences. Ties are broken by hash, so the result does not depend on partitioning. Other columns are ignored, and
    empty input produces empty output.
    """
    length = (
        word_count("text")
        if length is None
        else F.greatest(length.cast("long"), F.lit(0))
    )
    cluster = F.col("text") if cluster is None else cluster
    cluster_array = (
        cluster
        if isinstance(docs.select(cluster).schema[0].dataType, ArrayType)
        else F.array(cluster)
    )
    hashes = F.transform(
        F.array_compact(F.coalesce(cluster_array, F.array())),
        lambda value: F.xxhash64(value),
    )
    sized = docs.select("doc_id", "source", hashes, length).toDF(
        "doc_id", "source", "clusters", "length"
    )
    sized = sized.withColumn("cluster", F.get("clusters", 0))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(limits.capacity)
    )
    exploded = stage_with_row_ids(sized, "row_number").rows.withColumn(
        "start", F.explode(starts)
    )
    chunks = exploded.withColumn(
        "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(limits.capacity))
    )
    chunk_cols = ["doc_id", "source", "cluster", "start", "n_tokens"]

    shuffled = with_row_index(
        chunks.filter(F.col("n_tokens") > 0),
        [F.xxhash64(*chunk_cols), "row_number"],
        "position",
    )
    lanes = shuffled.select(
        *chunk_cols,
        "clusters",
        "position",
        F.floor(F.col("position") / lane_pieces).alias("lane"),
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        clusters = lane["cluster"].to_pylist()
        counts = Counter(clusters)
        in_large_cluster = pa.array(
            [
                key is not None and counts[key] >= _LARGE_CLUSTER_THRESHOLD
                for key in clusters
            ]
        )
        sort_keys = [
            ("is_crowded", "descending"),
            ("n_tokens", "descending"),
            ("position", "ascending"),
        ]
        lane = (
            lane.append_column("is_crowded", in_large_cluster)
            .sort_by(sort_keys)
            .drop_columns("is_crowded")
        )
        columns = (
            lane[name].to_pylist() for name in ("n_tokens", "source", "clusters")
        )
        bins, offsets = zip(*pack_best_fit(*columns, limits), strict=True)
        return lane.append_column("bin", pa.array(bins)).append_column(
            "offset", pa.array(offsets)
        )

    schema = lanes.withColumns({"bin": F.col("lane"), "offset": F.col("lane")}).schema
    packed = stage(lanes.groupBy("lane").applyInArrow(pack_lane, schema)).rows
    bins_by_lane = packed.groupBy("lane").agg((F.max("bin") + 1).alias("bins"))
    lane_offsets = stage(
        with_prefix_sums(bins_by_lane, ["lane"], first_sequence=F.col("bins"))
    )
    assigned = skew_aware_join(packed, lane_offsets, "lane", "position").select(
        *chunk_cols,
        (F.col("first_sequence") + F.col("bin")).alias("sequence_id"),
        "offset",
    )
    return assigned.unionByName(
        chunks.filter(F.col("n_tokens") == 0).select(*chunk_cols),
        allowMissingColumns=True,
    )


def pack_tokens(
    docs: DataFrame,
    pieces: Iterable[bytes],
    limits: PackingLimits = DEFAULT_LIMITS,
    shingle_words: int = 5,
    num_shingles: int = 8,
) -> DataFrame:
    """Pack documents by their token count under the vocabulary ``pieces``, also keeping near-duplicates apart.

    Each of a document's ``num_shingles`` smallest shingle hashes (a bottom-k sketch) is used as a cluster, so no
    pairwise comparison is needed. Exact duplicates share all of them. Two texts with a similarity of 0.75 share none
    with probability at most 1 / 4 ** ``num_shingles``. Null and empty texts have no tokens or clusters. Otherwise this
    behaves like ``pack_documents``.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))

    def count_and_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            words = split_words(batch["text"])
            token_counts = pa.array(count_batch(automaton.value, words)["n_tokens"])
            sketches = bottom_k_shingles(words, shingle_words, num_shingles)
            yield batch.drop_columns("text").append_column(
                "tokens", token_counts
            ).append_column("least", sketches)

    texts = docs.select(
        *(docs[name].alias(name) for name in ("doc_id", "source", "text"))
    )
    sized = texts.mapInArrow(
        count_and_sketch,
        f"{texts.drop('text').schema.toDDL()}, tokens long, least array<long>",
    )
    return pack_documents(sized, limits, F.col("tokens"), F.col("least"))
