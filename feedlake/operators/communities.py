"""Community detection by modularity: the Louvain method (Blondel et al., 2008) with nodes moving in parallel."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.operators.skew import lookup_join
from feedlake.sources.scratch import materialize, materialize_with_metrics

# Each node skips one in this many sweeps. If all nodes moved at once, neighbours would swap communities indefinitely.
SKIP_MOVE_INTERVAL = 3

# Convergence thresholds: the minimum modularity gain over two sweeps, and over one level, needed to keep iterating.
MIN_SWEEP_GAIN = 0.015
MIN_LEVEL_GAIN = 0.1


@dataclass(frozen=True)
class _Graph:
    """A graph as ``arcs`` of ``(node, neighbour, weight, degree)`` in both directions, with a self-loop per node."""

    arcs: DataFrame
    arc_count: int
    total_weight: float

    @classmethod
    def of(cls, arcs: DataFrame, max_arcs: int | None = None) -> "_Graph":
        merged = arcs.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        degrees = merged.groupBy("node").agg(F.sum("weight").alias("degree"))
        with_degrees = lookup_join(
            merged, degrees, ["node"], "neighbour", fact_rows=max_arcs
        )
        materialized, metrics = materialize_with_metrics(
            with_degrees, weight=F.sum("weight")
        )
        return cls(materialized, metrics["rows"], float(metrics["weight"] or 0))

    def singletons(self) -> DataFrame:
        """Return ``(node, degree, community)`` with each node in its own community."""
        self_loops = self.arcs.filter(F.col("node") == F.col("neighbour"))
        return self_loops.select("node", "degree", F.col("node").alias("community"))

    def renamed(
        self, df: DataFrame, column: str, membership: DataFrame, spread_by: str
    ) -> DataFrame:
        """Replace the node ids in ``column`` with their communities. ``df`` must have at most ``arc_count`` rows."""
        mapping = membership.select(
            F.col("node").alias(column), F.col("community").alias("group")
        )
        joined = lookup_join(df, mapping, [column], spread_by, fact_rows=self.arc_count)
        return joined.withColumn(column, F.col("group")).select(df.columns)

    def shrunk(self, membership: DataFrame) -> "_Graph":
        """Return the graph with each community contracted to a single node."""
        arcs = self.renamed(
            self.renamed(self.arcs, "node", membership, "neighbour"),
            "neighbour",
            membership,
            "node",
        )
        return _Graph.of(arcs, self.arc_count)


def _move_nodes(graph: _Graph, membership: DataFrame, sweep: int) -> DataFrame:
    """Move nodes to the neighbouring community with the highest gain. ``fit`` sums to the modularity before moving."""
    volumes = membership.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = lookup_join(
        membership, volumes, ["community"], "node", fact_rows=graph.arc_count
    ).select(F.col("node").alias("neighbour"), "community", "volume")
    is_self_loop = F.col("node") == F.col("neighbour")
    is_current = F.col("is_home")
    candidates = (
        lookup_join(
            graph.arcs, neighbours, ["neighbour"], "node", fact_rows=graph.arc_count
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("pull"),
            F.bool_or(is_self_loop).alias("is_home"),
        )
    )
    degree_fraction = F.col("degree") / graph.total_weight
    gain = F.col("pull") - degree_fraction * (
        F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    )
    modularity_term = (
        F.col("weight") - degree_fraction * F.col("volume")
    ) / graph.total_weight
    can_move = (
        F.pmod(
            F.xxhash64("node", F.lit(sweep // SKIP_MOVE_INTERVAL)),
            F.lit(SKIP_MOVE_INTERVAL),
        )
        != sweep % SKIP_MOVE_INTERVAL
    )
    # Both nodes of an isolated pair may skip the same sweeps, so only the one with the larger id moves.
    is_isolated_pair = (F.col("pull") == F.col("degree")) & (
        F.col("pull") == F.col("volume")
    )
    can_move &= ~is_isolated_pair | is_current | (F.col("community") < F.col("node"))
    return candidates.groupBy("node", "degree").agg(
        F.max_by(
            "community", F.struct(F.when(can_move, gain), is_current, "community")
        ).alias("community"),
        F.sum(F.when(is_current, modularity_term)).alias("fit"),
    )


def _optimize_modularity(
    graph: _Graph, membership: DataFrame
) -> tuple[DataFrame, float]:
    """Sweep until convergence. Return the best ``(node, degree, community)`` assignment and its modularity gain."""
    history: list[tuple[float, DataFrame]] = []
    while len(history) < 3 or history[-1][0] - history[-3][0] >= MIN_SWEEP_GAIN:
        moved, metrics = materialize_with_metrics(
            _move_nodes(graph, membership, len(history)), fit=F.sum("fit")
        )
        history.append((round(metrics["fit"], 9), membership))
        membership = moved.drop("fit")
    modularity, best_membership = max(history, key=lambda entry: entry[0])
    return best_membership, modularity - history[0][0]


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community)`` for undirected ``edges`` of ``(a, b, weight)`` with positive integer weights.

    Each level clusters the nodes and then contracts each community to one node. A final refinement over the original
    nodes corrects poor early assignments. Unlike plain label propagation, modularity keeps a highly connected hub from
    merging the whole graph into one community. Community labels are node ids with no further meaning.
    """
    a = F.col("a")
    b = F.col("b")
    weight = F.col("weight").cast("long")
    # A self-loop, even of weight 0, makes a node's current community one of its candidates.
    arcs = [(a, b, weight), (b, a, weight), (a, a, weight * 0), (b, b, weight * 0)]
    graph = _Graph.of(
        edges.select(
            F.inline(
                F.array(*(record(node=x, neighbour=y, weight=w) for x, y, w in arcs))
            )
        )
    )
    if not graph.arc_count:
        return graph.singletons().drop("degree")

    membership, gain = _optimize_modularity(graph, graph.singletons())
    level_graph, level_membership = graph, membership
    while gain >= MIN_LEVEL_GAIN:
        level_graph = level_graph.shrunk(level_membership)
        level_membership, gain = _optimize_modularity(
            level_graph, level_graph.singletons()
        )
        membership = materialize(
            graph.renamed(membership, "community", level_membership, "node")
        )
    return _optimize_modularity(graph, membership)[0].drop("degree")
