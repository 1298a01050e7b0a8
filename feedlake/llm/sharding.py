"""Sharding by vector bin packing: balances bytes, tokens and row counts while co-locating duplicate texts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.llm.columns import fingerprint, unpack_row, pack_row, word_count
from feedlake.llm.ordering import with_grouped_prefix_sum
from feedlake.llm.staging import StagedTable, stage, stage_with_row_ids
from feedlake.operators.skew import lookup_join

ROW_OVERHEAD = 16
GROUPS_PER_LANE = 20_000

_LOAD_COLUMNS = ["bytes", "tokens", "members"]
_HEAVY_LANE = -1

# Minimum fraction of a shard for a group to count as heavy. Caps the heavy lane at 3 * 512 groups per shard.
_MIN_HEAVY_SHARE = 1 / 512


def assign_bins(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Greedily assign each demand vector to the bin whose residual capacity has the highest dot product with it.

    Residuals are normalized by bin size, so small bins get their share of the early, large demands. Only bins with
    enough capacity in the first dimension are candidates. If none fits, the bin with the least overflow is chosen.
    """
    residual = capacities.astype(float)
    bin_sizes = capacities.sum(axis=1)
    bin_ids = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        fits = residual[:, 0] >= demand[0]
        scores = (
            np.where(fits, np.maximum(residual, 0) @ demand / bin_sizes, -1)
            if fits.any()
            else residual[:, 0]
        )
        bin_ids[i] = best_bin = scores.argmax()
        residual[best_bin] -= demand
    return bin_ids


def _pack_lanes(
    groups: DataFrame, totals: np.ndarray, capacity_shares: np.ndarray
) -> DataFrame:
    """Bin-pack each lane's groups, largest first. ``capacity_shares`` is each shard's share of the unassigned load."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane_id = lane["lane"][0].as_py()
        num_shards = len(capacity_shares)
        lane = lane.sort_by("group")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS]) / totals
        )
        order = np.argsort(-demands.max(axis=1), kind="stable")
        capacities = (
            capacity_shares
            if lane_id == _HEAVY_LANE
            else capacity_shares * demands.sum(axis=0)
        )
        # Rotate the shards so that each lane breaks ties in favour of a different one.
        shard_ids = (
            assign_bins(demands[order], np.roll(capacities, -lane_id, axis=0)) + lane_id
        ) % num_shards
        return lane.take(order).append_column("shard", pa.array(shard_ids, pa.int32()))

    return stage(
        groups.groupBy("lane").applyInArrow(
            pack_lane, groups.withColumn("shard", F.lit(0)).schema
        )
    ).rows


def _place_groups(groups: StagedTable, num_shards: int, lane_groups: int) -> DataFrame:
    """Assign each group to a shard and return ``(group, shard, first_slot)``.

    Greedy packing is sequential, so groups are hash-partitioned into parallel lanes, each of which fills its own slice
    of every shard. Groups too large for a slice are packed first in a dedicated heavy lane, and the other lanes fill
    the remaining capacity.
    """
    totals = np.array([max(groups.totals[name], 1) for name in _LOAD_COLUMNS], float)
    num_lanes = max(math.ceil(groups.count / lane_groups), 1)
    shard_fraction = num_shards * F.greatest(
        *(
            F.col(name) / total
            for name, total in zip(_LOAD_COLUMNS, totals.tolist(), strict=True)
        )
    )
    is_heavy = shard_fraction > max(1 / (4 * num_lanes), _MIN_HEAVY_SHARE)

    capacity = np.full((num_shards, len(_LOAD_COLUMNS)), 1 / num_shards)
    heavy_df = _pack_lanes(
        groups.rows.filter(is_heavy).withColumn(
            "lane", F.lit(_HEAVY_LANE).cast("long")
        ),
        totals,
        capacity,
    )
    for shard, *loads in heavy_df.groupBy("shard").sum(*_LOAD_COLUMNS).collect():
        capacity[shard] = np.maximum(
            capacity[shard] - loads / totals, np.finfo(float).eps
        )
    light_df = groups.rows.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(num_lanes))
    )
    assigned_df = heavy_df.unionByName(
        _pack_lanes(light_df, totals, capacity / capacity.sum(axis=0))
    )

    def count_preceding_members(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("members").over(window) - F.col("members")

    slice_sizes = assigned_df.groupBy("shard", "lane").agg(
        F.sum("members").alias("members")
    )
    slice_starts = slice_sizes.select(
        "shard", "lane", count_preceding_members("lane", "shard").alias("start")
    )
    first_slot = F.col("start") + count_preceding_members("group", "shard", "lane")
    return assigned_df.join(slice_starts, ["shard", "lane"]).select(
        "group", "shard", first_slot.alias("first_slot")
    )


def _with_shard_assignments(
    docs: DataFrame,
    passthrough_columns: list[Column],
    num_shards: int,
    token_count: Column | None,
    lane_groups: int,
) -> DataFrame:
    """Return each row's ``passthrough_columns`` along with its ``size``, ``shard`` and ``slot``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    token_count = (
        word_count("text")
        if token_count is None
        else F.coalesce(token_count.cast("long"), F.lit(0))
    )
    derived_columns = {
        "id": F.col("doc_id"),
        "key": fingerprint("text"),
        "size": size,
        "tokens": token_count,
    }
    projected_df = docs.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in derived_columns.items()),
    )
    staged_docs = stage_with_row_ids(projected_df, "row_number", size=F.sum("size"))

    narrow_df = staged_docs.rows.select("row_number", "id", "key", "size", "tokens")
    ranked_df = with_grouped_prefix_sum(
        narrow_df, "key", ["id", "row_number"], "copy", F.lit(1).cast("long")
    )
    # Split oversized groups into shard-sized parts, plus one part for the remainder.
    rows_per_part = F.greatest(
        F.floor(staged_docs.totals["size"] / num_shards / F.col("size")), F.lit(1)
    )
    group_key = record(
        high=F.col("key.high"),
        low=F.col("key.low"),
        part=F.floor(F.col("copy") / rows_per_part),
    ).alias("group")
    index_in_group = (F.col("copy") % rows_per_part).alias("in_group")
    members = stage(
        ranked_df.select("row_number", "size", "tokens", group_key, index_in_group)
    ).rows

    group_loads = members.groupBy("group").agg(
        F.sum("size").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("members"),
    )
    assignments = stage(
        _place_groups(
            stage(group_loads, **{name: F.sum(name) for name in _LOAD_COLUMNS}),
            num_shards,
            lane_groups,
        )
    )
    slots = lookup_join(
        members, assignments.rows, ["group"], "row_number", fact_rows=staged_docs.count
    ).select(
        "row_number", "shard", (F.col("first_slot") + F.col("in_group")).alias("slot")
    )
    return staged_docs.rows.join(slots, "row_number")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    lane_groups: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for each document (``doc_id``, ``text``).

    A document's size is its UTF-8 byte length plus ``ROW_OVERHEAD``, and ``token_count`` defaults to its word count.
    Shards are balanced by size first, then by token and row counts where possible. Slots are contiguous from 0 within
    each shard. Duplicate texts form a group and get consecutive slots in one shard; only a group larger than a shard is
    split, into the fewest parts that fit. Groups are packed in parallel lanes of about ``lane_groups`` groups, and each
    lane must fit in one task's memory.

    Null texts have 0 bytes, 0 tokens and a checksum of 0, and form one group. A document larger than a shard is never
    split. IDs may be null or duplicated and only order the copies of a text; duplicate rows each get a slot. Ties are
    broken by hash, so the result does not depend on partitioning. Other columns are ignored, and empty input produces
    empty output.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assigned_df = _with_shard_assignments(
        docs, [checksum], num_shards, token_count, lane_groups
    )
    return assigned_df.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    token_count: Column | None = None,
    lane_groups: int = GROUPS_PER_LANE,
) -> None:
    """Write all columns to new ``shard=N`` Parquet partitions, using the same assignment as ``assign_shards``.

    Each file holds a contiguous ``slot`` range. Existing ``shard`` or ``slot`` columns are replaced.
    """
    assigned_df = _with_shard_assignments(
        docs, [pack_row(docs)], num_shards, token_count, lane_groups
    )
    output_df = assigned_df.select(
        *unpack_row(docs, ["shard", "slot"]), "shard", "slot"
    )
    sorted_df = output_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
