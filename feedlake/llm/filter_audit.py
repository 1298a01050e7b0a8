"""Measure filter overlap: what each filter would remove at every step of every order, in one pass over the documents.

A document's outcome in any order depends only on its failure mask, the set of filters it fails. Documents are therefore
counted by mask, and the orders are evaluated on those counts alone (at most 2 ** filters cells per part).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, record
from feedlake.llm.columns import fingerprint, words
from feedlake.llm.staging import materialize_and_clean_up, skew_aware_join, stage

# One array holds all steps of all orders, and the orders are sent to every task: seven filters produce 35,280 steps.
MAX_FILTERS = 7

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


@dataclass(frozen=True)
class DuplicateFilter:
    """Reject a document if one with a smaller id has the same ``value``, even if it is in another part or removed."""

    value: Column


Filters = Mapping[str, Column | DuplicateFilter]


def standard_filters() -> Filters:
    """Return filters for short text (A), repetition (B), excess uppercase (C), markup (D) and exact duplicates (E)."""
    text = F.coalesce("text", F.lit(""))
    return {
        "A": F.size(words(text)) < 200,
        "B": 2 * F.size(F.array_distinct(words(text))) < F.size(words(text)),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def _failure_bit(fails: Column, index: int) -> Column:
    return F.when(fails, 1 << index).otherwise(0)


def _failure_masks(docs: DataFrame, filters: Filters, part: Column) -> DataFrame:
    """Return ``(doc_id, part, mask)``, where bit n is set if the document fails the n-th filter."""
    rules = dict(enumerate(filters.values()))
    dedup_keys = {
        index: fingerprint(rule.value)
        for index, rule in rules.items()
        if isinstance(rule, DuplicateFilter)
    }
    masks = docs.select(
        "doc_id",
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(
            (
                _failure_bit(rule, index)
                for index, rule in rules.items()
                if index not in dedup_keys
            ),
            F.lit(0),
        ).alias("mask"),
        *(key.alias(f"key_{index}") for index, key in dedup_keys.items()),
    )
    masks = staged_masks = stage(masks).rows
    for index in dedup_keys:
        key = f"key_{index}"
        id_ranges = staged_masks.groupBy(key).agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicates = stage(
            id_ranges.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
        )
        mask = F.col("mask") + _failure_bit(F.col("first_id") < F.col("doc_id"), index)
        masks = (
            skew_aware_join(masks, duplicates, key, "doc_id", "left")
            .withColumn("mask", mask)
            .drop(key, "first_id")
        )
    return masks


def count_by_mask(
    docs: DataFrame, filters: Filters, part: Column, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``(part, mask, documents, good, toxic)``: total and labelled document counts per part and failure mask.

    Counts are additive across disjoint sets of documents, as long as no filter is a ``DuplicateFilter``.
    """
    row_counts = (
        _failure_masks(docs, filters, part)
        .groupBy("doc_id", "part", "mask")
        .agg(F.count("*").alias("rows"))
    )
    if labels is None:
        labelled = row_counts.withColumns({"good": F.lit(False), "toxic": F.lit(False)})
    else:
        label_aggs = F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(
            F.col("toxic") == 1
        ).alias("toxic")
        labelled = row_counts.join(
            labels.groupBy("doc_id").agg(*label_aggs).hint("merge"), "doc_id", "left"
        )
    return labelled.groupBy("part", "mask").agg(
        F.sum("rows").alias("documents"),
        *(
            F.sum(F.when(F.col(label), F.col("rows")).otherwise(0)).alias(label)
            for label in ("good", "toxic")
        ),
    )


def _step_counts(order: Column) -> Column:
    """Return a cell's contribution to ``COUNTS`` at each step of ``order``, an array of filter indices."""
    mask = F.col("mask")
    documents = F.col("documents")

    def weight_if(condition: Column, weight: Column) -> Column:
        return F.when(condition, weight).otherwise(0)

    def apply_filter(acc: Column, index: Column) -> Column:
        retained = acc["alive"]
        fails = F.bit_get(mask, index) == 1
        counts = record(
            kept=weight_if(retained & ~fails, documents),
            removed=weight_if(retained & fails, documents),
            redundant=weight_if(~retained & fails, documents),
            unique_fails=weight_if(fails & (F.bit_count(mask) == 1), documents),
            good_lost=weight_if(retained & fails, F.col("good")),
            toxic_lost=weight_if(retained & fails, F.col("toxic")),
        )
        return record(
            alive=retained & ~fails, steps=F.concat(acc["steps"], F.array(counts))
        )

    empty_steps = F.array().cast(
        f"array<struct<{', '.join(f'{name}: long' for name in COUNTS)}>>"
    )
    return F.aggregate(
        order,
        record(alive=F.lit(True), steps=empty_steps),
        apply_filter,
        lambda acc: acc["steps"],
    )


def _elementwise_sum(cells: Column) -> Column:
    def add(a: Column, b: Column) -> Column:
        return record(**{name: a[name] + b[name] for name in COUNTS})

    return F.aggregate(
        F.slice(cells, 2, F.size(cells)),
        cells[0],
        lambda acc, cell: F.zip_with(acc, cell, add),
    )


def evaluate_orders(
    cells: DataFrame, names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Compute the ``audit`` rows from the ``count_by_mask`` output for the named filters."""
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    orders = F.from_json(
        F.lit(str([list(order) for order in permutations(range(len(names)))])),
        "array<array<int>>",
    )

    def sum_removals(index: Column) -> Column:
        removals = F.zip_with(
            F.flatten(orders),
            "steps",
            lambda applied, step: F.when(applied == index, step["removed"]),
        )
        return F.aggregate(
            F.array_compact(removals),
            F.lit(0).cast("long"),
            lambda acc, removed: acc + removed,
        )

    cell_counts = cells.select(
        "part", F.flatten(F.transform(orders, _step_counts)).alias("steps")
    )
    part_counts = cell_counts.groupBy("part").agg(
        let(F.collect_list("steps"), _elementwise_sum).alias("steps")
    )
    with_shapley = part_counts.withColumn(
        "credits", F.transform(F.lit(list(range(len(names)))), sum_removals)
    )
    steps = with_shapley.select(
        "part", "credits", F.posexplode_outer("steps").alias("place", "counts")
    )
    order = orders[(F.col("place") / len(names)).cast("int")]
    step = F.col("place") % len(names)
    return steps.select(
        "part",
        F.array_join(
            F.transform(order, lambda index: F.lit(list(names))[index]), separator
        ).alias("filter_order"),
        (step + 1).alias("step"),
        "counts.*",
        F.col("credits")[order[step]].alias("shapley"),
        F.lit(list(names))[order[step]].alias("filter_name"),
    )


def audit(
    docs: DataFrame,
    filters: Filters,
    part: Column,
    labels: DataFrame | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (names joined by ``separator``) and ``step``, including zeros.

    ``filters`` maps each name to its failure condition. ``labels`` has ``doc_id``, ``quality`` and ``toxic`` columns.
    Each row counts the documents in its part that are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but were already removed) and ``unique_fails`` (fail only its filter). ``good_lost`` and ``toxic_lost``
    count the removed documents with each label. ``shapley`` is the filter's total removals across all orders; divide
    it by the number of orders to get the filter's Shapley value.

    A null part becomes the empty string, a null condition passes, and the standard filters treat null text as empty.
    Texts are never truncated, and duplicate rows are all counted. Duplicate detection requires a strictly smaller id,
    so equal or null ids never qualify. Null ids are never labelled. An id with several labels is good or toxic if any
    label marks it so. Other columns are ignored, and empty input has no parts and produces no rows.
    """
    cells = materialize_and_clean_up(
        docs.sparkSession, lambda: count_by_mask(docs, filters, part, labels)
    )
    return evaluate_orders(cells, list(filters), separator)


def rank_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Rank the orders in an ``audit`` by execution cost, cheapest first, as ``(part, filter_order, cost, rank)``.

    All orders keep the same documents, but a filter only runs on those that reach it. ``costs`` gives each filter's
    cost per document, defaulting to 1. Unlike sorting filters by individual selectivity, this is exact even when they
    overlap. Ties are broken by name, and an empty audit produces no rows.
    """
    unit_cost = F.lit(1.0)
    for name, cost in costs.items():
        unit_cost = F.when(F.col("filter_name") == name, float(cost)).otherwise(
            unit_cost
        )
    # Sort before summing so that the floating-point total is deterministic and ties are stable across runs.
    step_costs = F.sort_array(
        F.collect_list((F.col("kept") + F.col("removed")) * unit_cost)
    )
    total_cost = F.aggregate(
        step_costs, F.lit(0.0), lambda acc, step_cost: acc + step_cost
    ).alias("cost")
    rank = F.row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    return (
        audit_df.groupBy("part", "filter_order")
        .agg(total_cost)
        .withColumn("rank", rank)
    )
