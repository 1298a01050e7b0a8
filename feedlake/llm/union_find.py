"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.staging import StagedTable, skew_aware_join, stage
from feedlake.operators import skew


def with_root(
    df: DataFrame,
    forest: StagedTable,
    node_col: str,
    salt_col: str,
    output_col: str = "root",
) -> DataFrame:
    """Add ``output_col`` with the parent of ``node_col`` in the forest, or the node itself if it has no parent."""
    parents = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("_parent")
    )
    return (
        skew_aware_join(df, parents, node_col, salt_col, "left")
        .withColumn(output_col, F.coalesce("_parent", node_col))
        .drop("_parent")
    )


def _partition_by_size(df: DataFrame, most_rows: int) -> DataFrame:
    """Coalesce to enough partitions for ``most_rows`` rows, so that iterations get cheaper as the graph shrinks."""
    return df.coalesce(1 + most_rows // skew.TASK_ROWS)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _compress_paths(forest: StagedTable) -> StagedTable:
    """Point every node directly at its root. Each iteration shortens all paths by a factor of four."""
    while True:
        paths = forest.rows
        for _ in range(3):
            paths = with_root(
                paths.withColumn("previous", F.col("root")), forest, "root", "node"
            )
        forest = stage(
            paths, moved=F.count_if(F.col("root") != F.col("previous"))
        ).select("node", "root")
        if not forest.totals["moved"]:
            return forest


def union_find(edges: DataFrame, forest: StagedTable | None = None) -> StagedTable:
    """Return the connected components of the undirected ``(a, b)`` edges as ``(node, root)`` rows.

    A component's root is its smallest node and has no row of its own. Each iteration links every node to its smallest
    neighbour, if smaller than itself, compresses paths, and contracts the edges onto their roots. No edges remain
    after O(log n) iterations. To extend an existing ``forest``, pass edges between its roots.
    """
    remaining_edges = stage(_canonicalize_edges(edges))
    forest = forest or StagedTable(
        remaining_edges.rows.limit(0).toDF("node", "root"), 0, {}
    )
    while remaining_edges.count:
        parents = remaining_edges.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        merged = _compress_paths(
            stage(_partition_by_size(parents, remaining_edges.count))
        )
        contracted_edges = with_root(
            with_root(remaining_edges.rows, merged, "a", "b", "a"),
            merged,
            "b",
            "a",
            "b",
        )
        remaining_edges = stage(
            _partition_by_size(
                _canonicalize_edges(contracted_edges), remaining_edges.count
            )
        )
        if forest.count:
            merged = stage(
                merged.rows.unionByName(with_root(forest.rows, merged, "root", "node"))
            )
        forest = merged
    return forest
