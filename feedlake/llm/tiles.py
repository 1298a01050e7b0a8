"""Split each group's pairwise comparison of probe and resident rows into tiles of bounded size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedlake.llm.staging import skew_aware_join, stage
from feedlake.operators.skew import get_shuffle_partitions

TILE_KEY = ["group", "probe_part", "resident_part"]

# Rows per tile side. Large tiles need less replication, so a group only gets smaller ones when its share of all pairs
# is large enough to justify several tasks.
LARGE_SIDE, SMALL_SIDE = 1024, 128
_TILES_PER_TASK = 4


def replicate_to_tiles(
    rows: DataFrame, id_col: str, weight: Column | None = None
) -> DataFrame:
    """Replicate rows to tiles, keyed by ``TILE_KEY``, so each probe-resident pair in a group shares exactly one tile.

    ``rows`` must have a non-null ``group`` and a boolean ``probe``; non-probe rows are residents. Each side is
    hash-partitioned by ``id_col``, and a tile pairs one part from each side. A wide row can be counted as ``weight``
    rows. Groups missing either side are dropped. ``rows`` is read more than once, so it should be cheap to compute.
    """
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    group_sizes = rows.groupBy("group").agg(
        F.sum(F.when(F.col("probe"), weight)).cast("double").alias("_probes"),
        F.sum(F.when(~F.col("probe"), weight)).cast("double").alias("_residents"),
    )
    pair_count = F.col("_probes") * F.col("_residents")
    valid_groups = stage(group_sizes.dropna(), pairs=F.sum(pair_count))
    target_tiles = (
        _TILES_PER_TASK
        * get_shuffle_partitions(rows)
        * pair_count
        / max(valid_groups.totals["pairs"], 1)
    )

    def count_parts(side: str) -> Column:
        parallel_parts = F.least(F.sqrt(target_tiles), F.col(side) / SMALL_SIDE)
        return F.ceil(F.greatest(F.col(side) / LARGE_SIDE, parallel_parts)).alias(side)

    def select_by_side(probe_col: str, resident_col: str) -> Column:
        return F.when(F.col("probe"), F.col(probe_col)).otherwise(F.col(resident_col))

    replicated = skew_aware_join(
        rows,
        valid_groups.select("group", count_parts("_probes"), count_parts("_residents")),
        "group",
        id_col,
    ).select(
        *rows.columns,
        "_residents",
        F.pmod(F.xxhash64(id_col), select_by_side("_probes", "_residents")).alias(
            "_own"
        ),
        F.explode(
            F.sequence(F.lit(0), select_by_side("_residents", "_probes") - 1)
        ).alias("_other"),
    )
    probe_part = select_by_side("_own", "_other")
    resident_part = select_by_side("_other", "_own")
    return replicated.select(
        *rows.columns,
        probe_part.alias("probe_part"),
        resident_part.alias("resident_part"),
        (probe_part * F.col("_residents") + resident_part).alias("tile_number"),
    )


def group_by_tile(tiles: DataFrame) -> GroupedData:
    """Group ``replicate_to_tiles`` output by tile, assigning a group's tiles to tasks round-robin to avoid hash skew."""
    num_partitions = get_shuffle_partitions(tiles)
    assigned = tiles.withColumn(
        "task",
        F.pmod(F.hash("group") + F.col("tile_number"), F.lit(num_partitions)).cast(
            "int"
        ),
    )
    return assigned.repartitionById(num_partitions, "task").groupBy("task", *TILE_KEY)
