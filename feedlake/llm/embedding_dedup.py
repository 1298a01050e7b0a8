"""Exact near-duplicate vector search using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least c are within a squared distance of 2 - 2c. If they are split into equal
blocks, at least one block is within its share of that bound. A range join on each low-dimensional block therefore finds
every pair, and cosine similarity is computed only for those candidates. A random rotation is applied first to spread
the variance evenly across blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.llm.batches import as_lists, from_lists, run_indices
from feedlake.llm.columns import fingerprint
from feedlake.llm.links import (
    SUMMARY_SCHEMA,
    build_similarity_classes,
    split_join_sides,
    summarise_links,
)
from feedlake.llm.staging import skew_aware_join, stage, stage_with_row_ids
from feedlake.llm.tiles import LARGE_SIDE, group_by_tile, replicate_to_tiles

BLOCK_AXES = 8

# The grid partitions at most this many of a block's axes. The next axis is handled by a sweep within each tile.
_GRID_AXES = 3

# Approximate maximum number of points per pack when shuffling to tiles. Also the slice size for the sweep.
_PACK_POINTS = 128

# Rotated coordinates are quantized to multiples of 1 / _SCALE, so every task computes identical block distances.
_SCALE = 1 << 14

_PACKED_COLUMNS = ["nodes", "coordinates"]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].astype(np.float64).reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate(points: DataFrame, seed: int) -> DataFrame:
    """Add ``rotated``: the unit vector, padded to whole blocks and randomly rotated with one matrix per dimension."""

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims).tolist():
                padded_dim = BLOCK_AXES * math.ceil(dim / BLOCK_AXES)
                if dim not in rotations:
                    q, r = np.linalg.qr(
                        np.random.default_rng(seed).standard_normal((padded_dim, dim))
                    )
                    rotations[dim] = (q * np.sign(np.diag(r))).T
                rows = batch.filter(dims == dim)
                vectors = _rescale(_to_matrix(rows["vector"]))
                rotated = (
                    vectors
                    / np.linalg.norm(vectors, axis=1, keepdims=True)
                    @ rotations[dim]
                )
                coordinates = np.rint(rotated * _SCALE).astype(np.int16).ravel()
                yield rows.append_column(
                    "rotated", as_lists(coordinates, np.full(rows.num_rows, padded_dim))
                )

    return points.mapInArrow(
        rotate_batches, f"{points.schema.toDDL()}, rotated array<short>"
    )


def _grid_parameters(vectors: DataFrame, threshold: float) -> DataFrame:
    """Compute the block ``radius``, with a rounding margin, and the number of grid ``axes`` for each ``space``.

    Cells are two radii wide. Each extra axis reduces the points per cell but doubles the cells a vector may probe, so
    a space uses only as many axes as it needs to fit a cell in one tile, up to ``_GRID_AXES``.
    """
    max_sq_distance = 2 - 2 * threshold
    radius = F.ceil(
        F.sqrt(max_sq_distance / F.ceil(F.max(F.size("vector")) / BLOCK_AXES)) * _SCALE
        + BLOCK_AXES
    )
    cells_per_axis = max(math.sqrt(math.pi / (max_sq_distance * BLOCK_AXES)), 2.0)
    required_axes = F.ceil(F.log(cells_per_axis, F.count("*") / LARGE_SIDE))
    axes = F.greatest(F.least(required_axes, F.lit(_GRID_AXES)), F.lit(0)).cast("int")
    return vectors.groupBy("space").agg(radius.alias("radius"), axes.alias("axes"))


def _pack_blocks(points: DataFrame) -> DataFrame:
    """Split points into blocks and pack together those in the same ``half`` of a cell along every grid axis."""
    block = F.explode(
        F.sequence(F.lit(0), (F.size("rotated") / BLOCK_AXES).cast("int") - 1)
    ).alias("block")
    coordinates = F.slice("rotated", F.col("block") * BLOCK_AXES + 1, BLOCK_AXES)
    halves = (
        F.when(F.col("axes") > axis, F.floor(coordinates[axis] / F.col("radius")))
        for axis in range(_GRID_AXES)
    )
    blocks = points.select("*", block).select(
        F.struct(
            "space", "radius", "axes", "block", F.array(*halves).alias("half")
        ).alias("place"),
        F.struct("node", coordinates.alias("coordinates")).alias("point"),
    )
    pack_counts = blocks.groupBy("place").agg(
        F.ceil(F.count("*") / _PACK_POINTS).alias("parts")
    )
    joined = skew_aware_join(
        blocks, stage(pack_counts.filter(F.col("parts") > 1)), "place", "point", "left"
    )
    salt = F.pmod(F.xxhash64("point.node"), F.coalesce("parts", F.lit(1)))
    packs = joined.groupBy("place", salt).agg(
        F.sort_array(F.collect_list("point")).alias("points")
    )
    packed_cols = F.col("points.node").alias("nodes"), F.flatten(
        "points.coordinates"
    ).alias("coordinates")
    return stage(packs.select("place.*", *packed_cols)).rows


def _grid_entries(packs: DataFrame) -> DataFrame:
    """Emit each pack on the build side of its own cell and on the probe side of every cell its radius may reach.

    ``step`` is a bitmask of the axes along which a probe shifts to the nearer adjacent cell; -1 marks the build side.
    """
    steps = packs.withColumn(
        "step", F.explode(F.sequence(F.lit(-1), F.pow(2, "axes").cast("int") - 1))
    )

    def cell_index(axis: int) -> Column:
        half = F.col("half")[axis]
        shift_bit = F.bit_get(F.greatest("step", F.lit(0)), F.lit(axis))
        return F.shiftright(half, 1) + shift_bit * (2 * half.bitwiseAND(1) - 1)

    group = record(
        space=F.col("space"),
        block=F.col("block"),
        cell=F.array(*map(cell_index, range(_GRID_AXES))),
    )
    return steps.select(
        group.alias("group"),
        (F.col("step") >= 0).alias("probe"),
        "radius",
        *_PACKED_COLUMNS,
    )


def _within_radius(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T <= radius**2


def _range_join(tile: pa.Table) -> pa.Table:
    """Return one row per point in the tile that belongs to a candidate pair. The higher node id is the probe.

    Both sides are sorted along one axis, so each probe slice is compared only with build points within a radius on it.
    """
    (nodes, counts), radius = from_lists(tile["nodes"]), tile["radius"][0].as_py()
    pack_ids = run_indices(counts)
    coordinates = (
        from_lists(tile["coordinates"])[0].astype(np.float64).reshape(-1, BLOCK_AXES)
    )
    sort_key = coordinates[:, _GRID_AXES]
    is_probe = tile["probe"].to_numpy()[pack_ids]
    order = np.argsort(sort_key)
    is_candidate = np.zeros(len(nodes), bool)
    probe = order[is_probe[order]]
    build = order[~is_probe[order]]
    for start in range(0, len(probe), _PACK_POINTS):
        a = probe[start : start + _PACK_POINTS]
        b = build[
            slice(
                *np.searchsorted(
                    sort_key[build],
                    [sort_key[a[0]] - radius, sort_key[a[-1]] + radius + 1],
                )
            )
        ]
        matches = _within_radius(coordinates[a], coordinates[b], radius) & (
            nodes[a, None] > nodes[b]
        )
        is_candidate[a[matches.any(axis=1)]] = is_candidate[b[matches.any(axis=0)]] = (
            True
        )
    metadata = tile.drop_columns([*_PACKED_COLUMNS, "task"]).take(
        pack_ids[is_candidate]
    )
    return metadata.append_column("node", pa.array(nodes[is_candidate]))


def _verify_candidates(
    probe: pa.Table, build: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs that meet the cosine threshold. Each pair counts only in its first matching block."""
    block = probe["group"][0]["block"].as_py()
    radius = probe["radius"][0].as_py()
    a = _to_matrix(probe["rotated"])
    b = _to_matrix(build["rotated"])
    candidates = probe["node"].to_numpy()[:, None] > build["node"].to_numpy()
    for block_index in range(block + 1):
        axes = slice(block_index * BLOCK_AXES, (block_index + 1) * BLOCK_AXES)
        candidates &= _within_radius(a[:, axes], b[:, axes], radius) == (
            block_index == block
        )
        if not candidates.any():
            return candidates
    a = _rescale(_to_matrix(probe["vector"]))
    b = _rescale(_to_matrix(build["vector"]))
    return candidates & (
        a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
        >= threshold
    )


def near_duplicate_vectors(
    embeddings: DataFrame, cosine: float = 0.98, seed: int = 0
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row of ``embeddings``.

    Rows with the same label are linked if their double-precision cosine similarity is at least ``cosine``. Every such
    pair is found. A connected component is identified by its minimum id, and that row is marked ``kept``. The range
    join shuffles only packed block coordinates; full vectors are joined back only for rows that have a candidate.
    Skewed cells are split into tiles.

    A row has no links if its label is null or its vector is null, empty, zero, or contains a null or non-finite value.
    Vectors of different lengths are never linked. Duplicate rows are linked like any identical vectors, and rows tied
    for the minimum id are all kept. A null id never identifies a component. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must lie between 0 and 1")
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    key = F.when(is_valid, fingerprint("label", "embedding")).alias("key")
    space = fingerprint("label", F.size("embedding")).alias("space")
    keyed = embeddings.select("vec_id", "embedding", key, space)
    deduplicated = (
        keyed.filter(F.isnotnull("key"))
        .groupBy("key", "space")
        .agg(
            F.first("embedding").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    vectors = stage_with_row_ids(deduplicated, "node").rows

    grid_params = stage_with_row_ids(_grid_parameters(vectors, cosine), "space_number")
    vectors_with_grid = skew_aware_join(vectors, grid_params, "space", "node").select(
        "node",
        "copies",
        "vector",
        "radius",
        "axes",
        F.col("space_number").alias("space"),
    )
    points = stage(_rotate(vectors_with_grid, seed)).rows
    entries = replicate_to_tiles(
        _grid_entries(_pack_blocks(points)), "nodes", F.size("nodes")
    )
    schema = (
        entries.drop(*_PACKED_COLUMNS).withColumn("node", F.lit(0).cast("long")).schema
    )
    candidates = group_by_tile(entries).applyInArrow(_range_join, schema)

    def verify_tile(tile: pa.Table) -> pa.Table:
        probe, build = split_join_sides(tile)
        return summarise_links(probe, build, _verify_candidates(probe, build, cosine))

    full_vectors = stage(candidates).rows.join(
        points.select("node", "copies", "vector", "rotated"), "node"
    )
    linked = build_similarity_classes(
        vectors, group_by_tile(full_vectors).applyInArrow(verify_tile, SUMMARY_SCHEMA)
    )
    component = F.coalesce("component_id", "vec_id")
    return skew_aware_join(
        keyed.select("vec_id", "key"), linked, "key", "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
