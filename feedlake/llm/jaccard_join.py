"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

With shingles sorted by ascending frequency, two similar sets share two shingles within short prefixes. Small sets
generate candidates by enumerating the two-element subsets of their prefix; large sets, which have too many subsets,
scan the inverted list of each prefix shingle. The size boundary between them minimises the estimated total row count.

Inverted lists reference families (groups of sets) instead of individual sets, and a set is verified against a family in
tiles that emit only link counts and connectivity. A cluster of near-duplicates therefore never produces a row per pair.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import find_index, last, let
from feedlake.llm.batches import from_lists, run_indices, places
from feedlake.llm.columns import fingerprint, unpack_row, pack_row
from feedlake.llm.links import (
    SUMMARY_SCHEMA,
    build_similarity_classes,
    split_join_sides,
    summarise_links,
)
from feedlake.llm.shingle_sets import (
    compute_set_sizes,
    find_shared_shingles,
    build_shingle_sets,
)
from feedlake.llm.staging import (
    StagedTable,
    materialize_and_clean_up,
    skew_aware_join,
    stage,
    stage_with_row_ids,
)
from feedlake.llm.tiles import group_by_tile, replicate_to_tiles
from feedlake.operators.skew import lookup_join

_SUBSET_SIZE = 2

# When sizing tiles, a set with this many shared shingles counts as one row.
_TILE_ROW_SHINGLES = 512

# A shingle shared by more than 1 / _DENSE_SHARE of a tile's pairs is cheaper to count by matrix multiplication.
# The two matrices are built in chunks of _DENSE_CELLS cells.
_DENSE_SHARE, _DENSE_CELLS = 4096, 4 << 20


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's ``probe`` and ``index`` prefixes and its ``family``.

    In each pair, the set that sorts later by size and node probes and the other is indexed. Their overlap covers
    ``percent`` of the larger set and even more of the smaller one, so the index prefix can be shorter. Shingles unique
    to a set count as the rarest and implicitly fill the first prefix positions. A single-shingle set repeats its
    shingle so that it has a two-element subset.

    The family is the first indexed shingle that is more than half as frequent as the last. Near-duplicates agree on
    this shingle even if a few of them share rarer edits.
    """
    shingles = F.when(F.col("size") == 1, F.concat("shared", "shared")).otherwise(
        F.col("shared")
    )

    def build_prefix(numerator: int, denominator: int) -> Column:
        slack = F.size("shared") - F.ceil(F.col("size") * numerator / denominator)
        return F.slice(
            shingles,
            1,
            F.when(slack >= 0, slack + _SUBSET_SIZE).otherwise(0).cast("int"),
        )

    probe = build_prefix(percent, 100)
    index = build_prefix(2 * percent, 100 + percent)

    def find_first_frequent(frequencies: Column) -> Column:
        return find_index(
            frequencies, lambda frequency: 2 * frequency > last(frequencies)
        )

    family = F.get(
        "index", let(F.slice("frequencies", 1, F.size("index")), find_first_frequent)
    )
    return (
        sets.withColumns({"probe": probe, "index": index})
        .withColumn("family", family)
        .drop("frequencies")
    )


def _subsets(prefix: str) -> Column:
    def hash_pairs(first: Column, pos: Column) -> Column:
        return F.transform(
            F.slice(prefix, pos + 2, F.size(prefix)),
            lambda second: F.xxhash64(first, second),
        )

    return F.flatten(F.transform(prefix, hash_pairs))


def _build_inverted_index(sets: DataFrame, terms: Column) -> StagedTable:
    """Map each term to the families that contain it, with the size range and minimum node of the matching sets."""
    entries = sets.select(
        "family", "size", "node", F.explode(terms).alias("term")
    ).groupBy("term", "family")
    return stage(
        entries.agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.min("node").alias("first"),
        )
    )


def _probe_index(
    sets: DataFrame, terms: Column, lists: StagedTable, percent: int, least_hits: int
) -> DataFrame:
    """Return ``(node, family)`` candidates with at least ``least_hits`` terms in earlier sets of a compatible size."""
    hits = skew_aware_join(
        sets.select("node", "size", F.explode(terms).alias("term")),
        lists,
        "term",
        "node",
    )
    has_earlier = F.array("least", "first") < F.array("size", "node")
    candidates = hits.filter(
        has_earlier & (100 * F.col("most") >= percent * F.col("size"))
    )
    return (
        candidates.groupBy("node", "family")
        .count()
        .filter(F.col("count") >= least_hits)
        .drop("count")
    )


def size_boundary(sets: DataFrame, lists: StagedTable) -> int:
    """Choose the maximum size of a small set, in half-steps of log2(size), to minimise the estimated row count.

    A large set costs one row per prefix shingle and one per entry in those shingles' inverted lists. A small set costs
    one row per probe subset, one per indexed subset, and about one match per probe subset.
    """

    def count_pairs(prefix: str) -> Column:
        return F.size(prefix) * (F.size(prefix) - 1.0) / 2

    level = F.floor(2 * F.log2("size")).alias("level")
    probe_counts = (
        sets.select(level, F.explode("probe").alias("term"))
        .groupBy("term", "level")
        .count()
    )
    lengths = lists.rows.groupBy("term").agg(F.count("*").alias("length"))
    scans = probe_counts.join(lengths, "term").select(
        "level", (F.col("count") * F.col("length")).alias("saved")
    )
    subsets = sets.select(
        level,
        "size",
        (F.size("probe") - 2 * count_pairs("probe") - count_pairs("index")).alias(
            "saved"
        ),
    )
    costs = subsets.unionByName(scans, allowMissingColumns=True).groupBy("level")
    levels = sorted(
        costs.agg(F.max("size").alias("size"), F.sum("saved").alias("saved")).collect()
    )
    savings = zip(
        accumulate(level.saved for level in levels),
        (level.size for level in levels),
        strict=True,
    )
    return max([(0, 0), *savings])[1]


def _intersection_sizes(probe_side: pa.Table, build_side: pa.Table) -> np.ndarray:
    """Compute the exact intersection size for every pair of probe-side and build-side sets in a tile."""
    (left, left_sizes), (right, right_sizes) = from_lists(
        probe_side["shared"]
    ), from_lists(build_side["shared"])
    distinct, codes = np.unique(np.append(left, right), return_inverse=True)
    left, right = codes[: len(left)], codes[len(left) :]
    left_rows = run_indices(left_sizes)
    right_rows = run_indices(right_sizes)
    right_counts = np.bincount(right, minlength=len(distinct))
    shape = len(left_sizes), len(right_sizes)
    is_dense = (
        np.bincount(left, minlength=len(distinct)) * right_counts * _DENSE_SHARE
        > shape[0] * shape[1]
    )

    is_sparse = ~is_dense[left]
    match_counts = right_counts[left[is_sparse]]
    offsets = np.repeat(
        (np.cumsum(right_counts) - right_counts)[left[is_sparse]], match_counts
    ) + places(match_counts)
    cells = (
        np.repeat(left_rows[is_sparse], match_counts) * shape[1]
        + right_rows[np.argsort(right)][offsets]
    )
    overlaps = np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)

    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    dense_count = int(is_dense.sum())
    max_columns = _DENSE_CELLS // sum(shape)
    for start in range(0, dense_count, max_columns):
        width = min(max_columns, dense_count - start)
        a = _incidence_matrix(left_rows, columns[left] - start, (shape[0], width))
        b = _incidence_matrix(right_rows, columns[right] - start, (shape[1], width))
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _link_summaries(sets: DataFrame, percent: int, boundary: int | None) -> DataFrame:
    sets = stage(_with_prefixes(sets, percent)).rows
    shingle_index = _build_inverted_index(sets, F.col("index"))
    is_small = F.col("size") <= (
        size_boundary(sets, shingle_index) if boundary is None else boundary
    )
    small_sets = sets.filter(is_small)
    large_sets = sets.filter(~is_small)
    subset_index = _build_inverted_index(small_sets, _subsets("index"))
    small_candidates = _probe_index(
        small_sets, _subsets("probe"), subset_index, percent, least_hits=1
    )
    large_candidates = _probe_index(
        large_sets, F.col("probe"), shingle_index, percent, least_hits=_SUBSET_SIZE
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        probe_side, build_side = split_join_sides(tile)
        size, node = (probe_side[name].to_numpy()[:, None] for name in ("size", "node"))
        other_size, other_node = (
            build_side[name].to_numpy() for name in ("size", "node")
        )
        is_later = (size > other_size) | (size == other_size) & (node > other_node)
        is_similar = (100 + percent) * _intersection_sizes(
            probe_side, build_side
        ) >= percent * (size + other_size)
        return summarise_links(probe_side, build_side, is_later & is_similar)

    set_columns = ["node", "size", "copies", "shared"]
    probe_side = stage(small_candidates.unionByName(large_candidates)).rows.join(
        sets.select(*set_columns), "node"
    )
    build_side = sets.filter(F.isnotnull("family")).select("family", *set_columns)
    sides = probe_side.withColumn("probe", F.lit(True)).unionByName(
        build_side.withColumn("probe", F.lit(False))
    )
    tiles = replicate_to_tiles(
        sides.withColumnRenamed("family", "group"),
        "node",
        F.col("size") / _TILE_ROW_SHINGLES,
    )
    return group_by_tile(tiles).applyInArrow(verify_tile, SUMMARY_SCHEMA)


@dataclass(frozen=True)
class JaccardClasses:
    """The result of ``jaccard_join``, available as a per-document report or as deduplicated rows."""

    docs: DataFrame
    texts: DataFrame

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (minimum reachable id) and ``n_links`` (direct links)."""
        keyed = stage(self.docs.select("doc_id", fingerprint("text").alias("key"))).rows
        return lookup_join(keyed, self.texts, ["key"], "doc_id", "left").select(
            "doc_id",
            F.coalesce("size", F.lit(0)).alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def representatives(self) -> DataFrame:
        """Return the row with the minimum id in each similarity class, with all its columns."""
        keyed = self.docs.select(
            pack_row(self.docs), "doc_id", fingerprint("text").alias("key")
        )
        linked = stage(
            self.texts.filter(F.isnotnull("root")).select("key", "root", "component_id")
        )
        rows = skew_aware_join(keyed, linked, "key", "doc_id", "left")
        min_id_rows = rows.filter(
            F.isnotnull("root") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        deduped = min_id_rows.groupBy("root").agg(F.min_by("row", "key").alias("row"))
        return (
            rows.filter(F.isnull("root"))
            .select("row")
            .union(deduped.select("row"))
            .select(*unpack_row(self.docs))
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    boundary: int | None = None,
) -> JaccardClasses:
    """Link all documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Nothing is
    capped or approximated; ``boundary`` overrides ``size_boundary`` and affects only performance.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words never match,
    not even each other. Texts are never truncated, and the threshold is inclusive. Duplicate rows are linked like any
    other copies. Ids may be null or duplicated: they only label classes, and a class with only null ids has a null
    label. Other columns are ignored, whatever their names. Empty input produces empty results.
    """
    if not 50 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be over 50 and at most 100, and a shingle needs a word"
        )
    distinct_texts = docs.groupBy(fingerprint("text").alias("key")).agg(
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )

    def cluster_texts() -> DataFrame:
        texts = stage_with_row_ids(
            distinct_texts, "node", bytes=F.sum(F.octet_length("text"))
        )
        sizes = compute_set_sizes(texts, shingle_words)
        sets = build_shingle_sets(texts.rows, sizes, shingle_words, percent)
        summaries = _link_summaries(
            find_shared_shingles(sets, percent), percent, boundary
        )
        nodes = texts.rows.drop("text").join(sizes, "node")
        return nodes.select("key", "size").join(
            build_similarity_classes(nodes, summaries).rows, "key", "left"
        )

    return JaccardClasses(
        docs, materialize_and_clean_up(docs.sparkSession, cluster_texts)
    )
