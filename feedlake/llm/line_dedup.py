"""Fuzzy line deduplication: MinHash bands, exact Jaccard verification and union-find, all in DataFrame functions.

If executors can run Python, ``ArrowLineSimilarity`` is faster: it computes signatures and verifies lines in NumPy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, or_empty, record
from feedlake.llm.columns import fingerprint, has_word, unpack_row, pack_row, word_count
from feedlake.llm.minhash import LineSimilarity
from feedlake.llm.staging import (
    StagedTable,
    materialize_and_clean_up,
    skew_aware_join,
    session_setting,
    stage,
    stage_with_row_ids,
)
from feedlake.llm.tiles import TILE_KEY, replicate_to_tiles
from feedlake.llm.union_find import union_find, with_root
from feedlake.operators import skew

DEFAULT_SIMILARITY = LineSimilarity()

# When sizing tiles, a line of this length counts as one row.
_TILE_ROW_CHARS = 1024

# Computing signatures with built-in functions creates one group per line and band, far more than Spark's fast
# aggregation hash map holds by default.
_AGG_HASH_MAP_CAPACITY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "19"

# Hashes and distinct lines rarely repeat, so Parquet would build a dictionary only to discard it.
_DISABLE_DICTIONARY_ENCODING = "parquet.enable.dictionary", "false"


def _document_key() -> Column:
    """Build the key that identifies and orders documents: the id (nulls last), then a hash of the text."""
    return record(
        unnamed=F.isnull("doc_id"), doc_id=F.col("doc_id"), text=F.xxhash64("text")
    ).alias("document")


def _occurrences(docs: DataFrame) -> DataFrame:
    """Return ``(document, number, line, hash)`` for every line that contains a word."""
    lines = docs.select(_document_key(), "text").select(
        "document", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(has_word(F.col("line"))).withColumn("hash", F.xxhash64("line"))


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``(hash, bucket)`` for each band that a line shares with another line, using one shuffle.

    A bucket that appears at least twice in a sample is known to be shared and may be a hot key, so its entries bypass
    the shuffle.
    """
    entries = signatures.select("hash", F.explode("signature").alias("bucket")).dropna()
    modulus = max(skew.TASK_ROWS // 1000, 1)
    sampled = (
        entries.filter(F.pmod("hash", F.lit(modulus)) == 0)
        .groupBy("bucket")
        .agg(F.count("*").alias("seen"))
    )
    hot_buckets = F.broadcast(
        sampled.filter(F.col("seen") > 1)
        .orderBy(F.desc("seen"), "bucket")
        .limit(skew.HOT_KEYS)
    )
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    counted = entries.join(hot_buckets, "bucket", "left_anti").withColumn(
        "met", bucket_size
    )
    return (
        counted.filter(F.col("met") > 1)
        .drop("met")
        .unionByName(entries.join(hot_buckets, "bucket", "left_semi"))
    )


def _find_duplicate_candidates(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Find lines that are exact duplicates or share a band; all other lines are kept without further processing.

    The first DataFrame has ``(key, place)`` for each occurrence. The second has each distinct line that shares a band,
    with ``node``, ``key``, ``line``, ``copies``, ``weight``, ``signature``, ``sketch`` and its shared ``buckets``. A
    short hash selects the candidates, but equality is decided only by the full ``key``.
    """
    occurrences = _occurrences(docs)
    distinct = occurrences.groupBy("hash").agg(
        F.first("line").alias("line"), (F.count("*") > 1).alias("is_repeated")
    )
    with session_setting(docs.sparkSession, *_AGG_HASH_MAP_CAPACITY):
        signatures = stage(similarity.signatures(distinct)).rows
    shared_buckets = stage(
        _shared_buckets(signatures)
        .groupBy("hash")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    flagged = shared_buckets.rows.unionByName(
        signatures.filter("is_repeated").select("hash"), allowMissingColumns=True
    )
    candidate_hashes = stage(
        flagged.groupBy("hash").agg((F.count("buckets") > 0).alias("shares_band"))
    )
    candidates = skew_aware_join(
        occurrences, candidate_hashes, "hash", "document"
    ).select(
        "hash",
        fingerprint("line").alias("key"),
        F.struct("document", "number").alias("place"),
        F.when(F.col("shares_band"), F.col("line")).alias("line"),
    )
    candidates = stage(candidates).rows
    lines = candidates.filter(F.isnotnull("line")).groupBy("hash", "key")
    lines = lines.agg(F.first("line").alias("line"), F.count("*").alias("copies"))
    enriched = lines.join(
        skew_aware_join(signatures, shared_buckets, "hash", "hash"), "hash"
    )
    derived_columns = {
        "weight": F.length("line") / _TILE_ROW_CHARS,
        "sketch": similarity.sketch(F.col("signature")),
    }
    enriched = enriched.withColumns(derived_columns)
    return (
        candidates.select("key", "place"),
        stage_with_row_ids(enriched.drop("hash", "is_repeated"), "node").rows,
    )


def _find_similar_pairs(
    tiles: DataFrame, pair_filter: Column, name: str, similarity: LineSimilarity
) -> DataFrame:
    """Return edges between the ``name`` values of similar probe (``a``) and build (``b``) rows passing ``pair_filter``.

    Lines are shuffled as text. Shingle sets are eight times as large, so they are built only in the comparing task.
    """
    may_match = similarity.may_be_plausible(F.col("a.sketch"), F.col("b.sketch"))
    is_candidate = F.when(
        may_match & pair_filter,
        similarity.is_plausible(F.col("a.signature"), F.col("b.signature")),
    )
    same_tile = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in TILE_KEY]
    staged = stage(tiles.drop("key", "copies", "buckets", "weight", "tile_number")).rows
    a, b = (
        staged.filter(F.col("probe") == (side == "a"))
        .repartition(*TILE_KEY)
        .alias(side)
        for side in "ab"
    )
    pairs = similarity.alike_pairs(a, b, same_tile, is_candidate)
    return pairs.select(*(F.col(f"{side}.{name}").alias(side) for side in "ab"))


def _bucket_memberships(lines: DataFrame) -> DataFrame:
    """Return ``(bucket, node, weight, leader)``, where a bucket's leader is its most frequent line."""
    members = lines.select(
        "node", "weight", "copies", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("copies", "node")).node.alias("leader")
    )
    return skew_aware_join(members.drop("copies"), stage(leaders), "bucket", "node")


def _links_to_leaders(
    lines: DataFrame, members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Verify each line against the leaders of its buckets, which connects near-duplicate clusters in linear time."""
    groups = members.select(F.col("leader").alias("group"), "node", "weight").distinct()
    tiles = replicate_to_tiles(
        stage(groups.withColumn("probe", F.col("node") != F.col("group"))).rows,
        "node",
        F.col("weight"),
    )
    return _find_similar_pairs(
        tiles.join(lines, "node"), F.lit(True), "node", similarity
    )


def _links_between_components(
    lines: DataFrame,
    members: DataFrame,
    forest: StagedTable,
    similarity: LineSimilarity,
) -> DataFrame:
    """Verify each remaining candidate pair that spans two components once, in its first shared band.

    Only lines outside a bucket's largest component probe, so members of that component are never compared to each other.
    """
    non_leaders = members.filter(F.col("node") != F.col("leader")).withColumnRenamed(
        "bucket", "group"
    )
    non_leaders = with_root(non_leaders, forest, "node", "group")
    by_component = non_leaders.groupBy("group", "root").count()
    by_bucket = by_component.groupBy("group").agg(
        F.max_by("root", "count").alias("main"), F.count("*").alias("roots")
    )
    unresolved_buckets = stage(by_bucket.filter(F.col("roots") > 1).drop("roots"))
    is_outside_main = F.col("root") != F.col("main")
    probe_flags = F.when(is_outside_main, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    candidates = skew_aware_join(
        non_leaders, unresolved_buckets, "group", "node"
    ).select(
        "group",
        "node",
        "weight",
        "root",
        is_outside_main.alias("stray"),
        F.explode(probe_flags).alias("probe"),
    )
    is_first_shared_band = similarity.first_shared_band(
        F.col("a.signature"), F.col("b.signature")
    ) == F.col("a.group")
    pair_filter = (
        ~F.col("b.stray") | (F.col("b.root") < F.col("a.root"))
    ) & is_first_shared_band
    return _find_similar_pairs(
        replicate_to_tiles(candidates, "node", F.col("weight")).join(lines, "node"),
        pair_filter,
        "root",
        similarity,
    )


def _find_lines_to_remove(
    places: DataFrame, lines: DataFrame, forest: StagedTable
) -> DataFrame:
    """Return ``(document, removed)`` with the line numbers of all but the first occurrence in each component."""
    root_keys = lines.select(
        F.col("node").alias("root"), F.col("key").alias("root_key")
    )
    keyed = skew.lookup_join(
        forest.rows, root_keys, ["root"], "node", fact_rows=forest.count
    )
    key_forest = stage(
        keyed.join(lines, "node").select("key", "root_key").toDF("node", "root")
    )
    occurrences = with_root(places, key_forest, "key", "place")
    component_stats = occurrences.groupBy("root").agg(
        F.min("place").alias("first"), F.count("*").alias("places")
    )
    canonical = stage(component_stats.filter(F.col("places") > 1).drop("places"))
    duplicates = skew_aware_join(occurrences, canonical, "root", "place").filter(
        F.col("place") != F.col("first")
    )
    return duplicates.groupBy("place.document").agg(
        F.sort_array(F.collect_set("place.number")).alias("removed")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.when(removed.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _original_text(docs: DataFrame) -> Column:
    return F.col(f"row.c{[name.lower() for name in docs.columns].index('text')}")


def _with_removals(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the original ``row``, its deduplicated ``text``, and the ``removed`` line numbers (null if none)."""

    def find_removals() -> DataFrame:
        with session_setting(docs.sparkSession, *_DISABLE_DICTIONARY_ENCODING):
            occurrences, lines = _find_duplicate_candidates(docs, similarity)
        members = _bucket_memberships(lines)
        forest = union_find(_links_to_leaders(lines, members, similarity))
        forest = union_find(
            _links_between_components(lines, members, forest, similarity), forest
        )
        return _find_lines_to_remove(occurrences, lines, forest)

    removals = materialize_and_clean_up(docs.sparkSession, find_removals)
    rows = docs.select(
        pack_row(docs), _document_key(), F.spark_partition_id().alias("task")
    )
    joined = skew.lookup_join(rows, removals, ["document"], "task", "left")
    return joined.select(
        "row",
        _remove_lines(_original_text(docs), F.col("removed")).alias("text"),
        "removed",
    )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Remove duplicate lines from documents (``doc_id``, ``text``) and list their 0-based indices in ``removed_lines``.

    Lines are split on ``\\n``. Identical lines, and lines that share a band and are verified as similar, form connected
    components within and across documents. Each component keeps its first line in the document with the minimum id.
    Bucket sizes are not capped, and no line is removed based on estimated similarity.

    Lines without a word are always kept, so null and empty texts are unchanged; a text with every line removed becomes
    empty. Lines and texts are never truncated for comparison. Null ids sort last, and a hash of the text breaks ties
    between equal ids. Rows with the same id and text are treated as one document and get the same result. Other columns
    pass through, except one named ``removed_lines``. Empty input produces empty output.
    """
    columns = unpack_row(docs, ["removed_lines"], text=F.col("text"))
    return _with_removals(docs, similarity).select(
        *columns, or_empty(F.col("removed")).alias("removed_lines")
    )


def keep_new_lines(
    docs: DataFrame,
    similarity: LineSimilarity = DEFAULT_SIMILARITY,
    least_words: int = 1,
    least_percent: int = 0,
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but return only the input columns, with ``n_chars`` updated.

    Drop documents that lost lines and retain fewer than ``least_words`` words or under ``least_percent`` of their
    characters.
    """
    text = F.col("text")
    retained_chars, original_chars = (
        F.length(value).cast("long") for value in (text, _original_text(docs))
    )
    is_long_enough = (100 * retained_chars >= least_percent * original_chars) & (
        word_count(text) >= least_words
    )
    # Filter with an explode so the new text is built once. A filter would be pushed down and rebuild it per predicate.
    optional_row = F.when(
        F.isnull("removed") | is_long_enough, F.array(F.struct("row", "text"))
    )
    filtered = (
        _with_removals(docs, similarity)
        .select(F.inline_outer(optional_row))
        .filter(F.isnotnull("row"))
    )
    return filtered.select(
        *unpack_row(docs, text=text, n_chars=F.length(text).cast("long"))
    )
