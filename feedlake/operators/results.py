"""Parse tables of single post results and saved entries into posts. None of these steps requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake.functions import results
from feedlake.functions.arrays import flat_map, let
from feedlake.functions.documents import read_column, read_value
from feedlake.functions.entries import saved_entry_results
from feedlake.functions.fields import post_record
from feedlake.schemas import VARIANT
from feedlake.session import cached_expression


def _explode_nodes(df: DataFrame, nodes: Column, *columns: str | Column) -> DataFrame:
    # An inner explode would add a filter on the array's size, causing every body to be parsed twice.
    exploded = df.select(*columns, F.posexplode_outer(nodes).alias("seq", "node"))
    return exploded.filter(F.col("seq").isNotNull())


@cached_expression
def _classify_body() -> Column:
    return let(
        read_column("body", read_value, VARIANT)["value"],
        lambda result: results.classify_result(result),
    )


@cached_expression
def _expand_body() -> Column:
    return let(
        _classify_body(), lambda classification: results.expand_tree(classification)
    )


@cached_expression
def _build_record() -> Column:
    return post_record(
        F.col("node"),
        F.col("top_source"),
        F.col("received_at"),
        top_is_tail=F.lit(False),
    )


def _top_source() -> Column:
    return F.coalesce("tweet_source", F.lit("timeline"))


def classify_results(post_results: DataFrame) -> DataFrame:
    """Add each body's ``status`` and ``was_wrapped``, the ``id`` if it is usable and the ``reason`` if unavailable."""
    return post_results.withColumn("verdict", _classify_body()).select(
        *post_results.columns,
        "verdict.status",
        "verdict.was_wrapped",
        "verdict.id",
        results.unavailable_reason(F.col("verdict")).alias("reason"),
    )


def filter_usable_results(post_results: DataFrame) -> DataFrame:
    """Return ``(result_id, id, tweet_source, received_at)`` for usable results, without expanding nested posts."""
    ids = F.explode_outer(F.array(_classify_body()["id"])).alias("id")
    return post_results.select(
        "result_id", ids, _top_source().alias("tweet_source"), "received_at"
    ).dropna(subset="id")


def expand_results(post_results: DataFrame) -> DataFrame:
    """Return one row per usable post at any nesting depth, with its ``seq``, ``path``, ``id``, source and ``node``."""
    nodes = _explode_nodes(
        post_results,
        _expand_body(),
        *(
            name
            for name in post_results.columns
            if name not in ("body", "tweet_source")
        ),
        _top_source().alias("top_source"),
    )
    source = results.node_source(F.col("node.path"), F.col("top_source"))
    return nodes.select("*", "node.path", "node.id", source.alias("tweet_source"))


def normalize_results(post_results: DataFrame) -> DataFrame:
    """Apply ``expand_results`` and add each row's full record as ``post``."""
    return expand_results(post_results).withColumn("post", _build_record())


def parse_saved_entries(saved_entries: DataFrame) -> DataFrame:
    """Return ``(file_name, seq, post)`` for every post in files that each hold one timeline entry."""
    raw_results = read_column("body", saved_entry_results, ArrayType(VARIANT))["value"]
    classifications = F.transform(
        raw_results, lambda result: results.classify_result(result)
    )
    nodes = _explode_nodes(
        saved_entries.withColumn("verdicts", classifications),
        flat_map(
            F.col("verdicts"),
            lambda classification: results.expand_tree(classification),
        ),
        "file_name",
        F.col("saved_at").alias("received_at"),
        F.lit("timeline").alias("top_source"),
    )
    return nodes.select("file_name", "seq", _build_record().alias("post"))
