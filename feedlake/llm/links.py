"""Aggregate per-tile links into similarity classes and link counts without emitting individual pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.staging import StagedTable, skew_aware_join, stage
from feedlake.llm.union_find import union_find, with_root

SUMMARY_SCHEMA = "node long, links long, joined long"


def split_join_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its probe-side and build-side rows."""
    return tile.filter(tile["probe"]), tile.filter(pc.invert(tile["probe"]))


def _min_connected_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def summarise_links(
    probe: pa.Table, build: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Reduce a tile's adjacency matrix to one ``SUMMARY_SCHEMA`` row per linked node.

    Both join sides have ``node`` and ``copies``. Each output row holds the number of copies linked to the node and the
    minimum node connected to it within this tile, which is enough to compute link counts and connected components.
    """
    nodes, index = np.unique(
        np.append(probe["node"].to_numpy(), build["node"].to_numpy()),
        return_inverse=True,
    )
    copies = np.zeros(len(nodes))
    copies[index] = np.append(probe["copies"].to_numpy(), build["copies"].to_numpy())
    probe_rows, build_rows = np.nonzero(adjacency)
    a = index[probe_rows]
    b = index[probe.num_rows + build_rows]
    link_counts = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    local_roots = nodes[_min_connected_nodes(len(nodes), a, b)]
    return pa.table(
        {"node": nodes, "links": link_counts, "joined": local_roots}
    ).filter(link_counts > 0)


def build_similarity_classes(nodes: DataFrame, summaries: DataFrame) -> StagedTable:
    """Return ``(key, n_links, root, component_id)`` for each distinct value whose rows have links.

    ``nodes`` has one row per distinct value: ``node``, ``key``, its number of ``copies``, which are all linked to
    each other, and their ``first_id``. ``root`` uniquely identifies a class even when ids are null or duplicated.
    """
    staged = stage(summaries).rows
    forest = union_find(
        staged.select(F.col("node").alias("a"), F.col("joined").alias("b"))
    )
    link_counts = nodes.join(
        staged.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select(
        "node",
        "key",
        "first_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    linked = stage(
        with_root(link_counts.filter(F.col("n_links") > 0), forest, "node", "key")
    ).rows
    labels = stage(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    return stage(
        skew_aware_join(linked, labels, "root", "node").select(
            "key", "n_links", "root", "component_id"
        )
    )
