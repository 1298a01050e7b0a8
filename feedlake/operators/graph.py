"""Graph algorithms as iterative joins. Every step is written to shared storage, so a lost executor costs one task."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedlake.operators import skew
from feedlake.operators.skew import lookup_join
from feedlake.sources.scratch import materialize, materialize_with_metrics


def _extend_walks(
    walks: DataFrame, known_walks: DataFrame, walk_count: int
) -> DataFrame:
    """Extend each active walk by the known walk that starts at its end node. If there is none, that node is its root."""
    extensions = known_walks.select(
        F.col("node").alias("stands_at"),
        F.struct("root", "depth", "settled").alias("onward"),
    )
    keyed_walks = walks.withColumn(
        "stands_at", F.when(~F.col("settled"), F.col("root"))
    )
    return lookup_join(
        keyed_walks, extensions, ["stands_at"], "node", "left", walk_count
    ).select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.settled", F.lit(True)).alias("settled"),
    )


def walk_to_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for ``links`` of ``(node, parent)``, with at most one link per node.

    The root is the first ancestor with no link of its own. Nodes in or below a cycle have no root and are omitted.
    Pointer jumping at least doubles walk lengths in each step, so a chain of n links takes about log n steps. If any
    active walk has a root, the shortest one resolves in the next step, so a step that resolves none leaves only cycles.
    """
    initial_walks = links.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("settled"),
    )
    active_walks, metrics = materialize_with_metrics(initial_walks)
    active_count = metrics["rows"]
    resolved = active_walks.limit(0)
    while active_count:
        known_walks = resolved.unionByName(active_walks)
        walks = active_walks
        # With few walks left, job startup and write overhead dominate, so take several jumps per step.
        for _ in range(1 if active_count > skew.TASK_ROWS else 5):
            walks = _extend_walks(walks, known_walks, active_count)
        walks, metrics = materialize_with_metrics(walks, settled=F.count_if("settled"))
        if not metrics["settled"]:
            break
        resolved = resolved.unionByName(walks.filter("settled"))
        active_walks = walks.filter(~F.col("settled"))
        active_count -= metrics["settled"]
    return resolved.drop("settled")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``edges`` of ``(a, b)``.

    A component is labelled with its smallest node id, and that node itself gets no row. In each phase every node links
    to its smallest neighbour with a lower id, and the resulting trees are contracted to their roots. A node that
    remains after two phases has had another merged into it, so there are O(log n) phases.
    """
    edges, metrics = materialize_with_metrics(_canonicalize_edges(edges))
    parent_links = [edges.limit(0).toDF("node", "parent")]
    while metrics["rows"]:
        roots = walk_to_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        parent_links.append(roots.select("node", F.col("root").alias("parent")))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            endpoint_roots = roots.select(
                F.col("node").alias(endpoint), F.col("root").alias(f"{endpoint}_root")
            )
            edges = lookup_join(
                edges,
                endpoint_roots,
                [endpoint],
                other_endpoint,
                "left",
                metrics["rows"],
            )
        contracted = edges.select(
            F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(_canonicalize_edges(contracted))
    return walk_to_roots(reduce(DataFrame.unionByName, parent_links)).select(
        "node", F.col("root").alias("component")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return weighted PageRank as ``(node, score)`` for distinct directed ``edges`` of ``(source, target, weight)``.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes. To avoid skew, the edges of a
    source with high out-degree are split into ``parts``, each of which gets its own copy of the source's score.
    """
    edges, edge_metrics = materialize_with_metrics(edges)
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    part_count = F.ceil(F.count("weight") / skew.TASK_ROWS).alias("parts")
    is_dangling = F.col("parts") == 0
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"), part_count),
        dangling=F.count_if(is_dangling),
    )
    node_count = max(node_metrics["rows"], 1)

    outgoing = edges.withColumnRenamed("source", "node")
    outgoing = lookup_join(
        outgoing, nodes, ["node"], "target", fact_rows=edge_metrics["rows"]
    )
    normalized_edges = outgoing.select(
        "node",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        "target",
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    # A zero-weight self-loop keeps each node, and its part count, in the next iteration's scores.
    self_loops = nodes.select(
        "node",
        F.lit(0).alias("part"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
        "parts",
    )
    num_partitions = min(
        skew.get_shuffle_partitions(edges),
        2 + (edge_metrics["rows"] + node_count) // skew.TASK_ROWS,
    )
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    transitions = transitions.repartition(num_partitions, "node", "part").persist()

    scores = nodes.select("node", "parts", F.lit(1 / node_count).alias("score"))
    dangling_mass = node_metrics["dangling"] / node_count
    part = F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))
    ).alias("part")
    for _ in range(iterations):
        incoming = F.sum(F.col("score") * F.col("share")) + dangling_mass / node_count
        observation = Observation()
        scores = (
            transitions.join(
                scores.select("node", part, "score").hint("shuffle_hash"),
                ["node", "part"],
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.max("parts").alias("parts"),
                ((1 - damping) / node_count + damping * incoming).alias("score"),
            )
            .observe(
                observation,
                F.sum(F.when(is_dangling, F.col("score"))).alias("stranded"),
            )
            .checkpoint()
        )
        dangling_mass = observation.get["stranded"] or 0.0
    transitions.unpersist()
    return scores.select("node", "score")
