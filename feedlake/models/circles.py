"""Community detection on the author interaction graph, used to shard followed accounts across instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.authors import interactions
from feedlake.functions.arrays import record
from feedlake.functions.text import null_if_unknown
from feedlake.operators.communities import find_communities
from feedlake.operators.skew import lookup_join
from feedlake.sources.scratch import materialize_with_metrics


def author_communities(catalogue: DataFrame) -> DataFrame:
    """Return each known author with their ``community_id`` (its smallest author id) and ``community_size``.

    ``interactions`` counts the author's incoming and outgoing interactions. ``inside_share`` is the fraction within
    the community, for which an instance following the whole community would see both authors. An author with no
    interactions forms a singleton community with an ``inside_share`` of 1.
    """
    pairs = interactions(catalogue).select(
        F.col("from_author").alias("a"), F.col("to_author").alias("b"), "weight"
    )
    edges, counts = materialize_with_metrics(pairs)
    members = find_communities(edges)
    for node_col, salt_col in (("a", "b"), ("b", "a")):
        edges = lookup_join(
            edges,
            members.toDF(node_col, f"{node_col}_community"),
            [node_col],
            salt_col,
            fact_rows=counts["rows"],
        )

    internal_weight = F.when(
        F.col("a_community") == F.col("b_community"), F.col("weight")
    ).otherwise(0)
    endpoints = F.array(
        *(
            record(author_id=F.col(node_col), community=F.col(f"{node_col}_community"))
            for node_col in "ab"
        )
    )
    author_stats = (
        edges.select(F.inline(endpoints), "weight", internal_weight.alias("inside"))
        .groupBy("author_id", "community")
        .agg(
            F.sum("weight").alias("interactions"),
            (F.sum("inside") / F.sum("weight")).alias("inside_share"),
        )
    )
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    author_communities = lookup_join(
        author_stats, sizes, ["community"], "author_id", fact_rows=2 * counts["rows"]
    )
    all_authors = (
        catalogue.select(
            null_if_unknown(F.col("tweet_data.author_id")).alias("author_id")
        )
        .dropna()
        .distinct()
    )
    return all_authors.join(author_communities, "author_id", "left").select(
        "author_id",
        F.coalesce("community_id", "author_id").alias("community_id"),
        F.coalesce("community_size", F.lit(1)).alias("community_size"),
        F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("inside_share", F.lit(1.0)).alias("inside_share"),
    )
