"""Mix sources by weighted fair queueing, so the target proportions hold throughout the output stream."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import fingerprint, unpack_row, pack_row, word_count
from feedlake.llm.ordering import (
    with_row_index,
    with_prefix_sums,
    with_grouped_prefix_sum,
)
from feedlake.llm.staging import StagedTable, skew_aware_join, stage, stage_with_row_ids


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, repeating the weights in ``cycle`` over sources in code point order, nulls last."""
    sources = stage(docs.select(F.col("source").alias("source")).distinct()).rows
    ranked = with_row_index(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in cycle)),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(
    sources: StagedTable, budget: float, most_epochs: int
) -> StagedTable:
    """Allocate the budget by weight, capping each source and redistributing the excess (water-filling).

    All uncapped sources get the same rate of tokens per unit of weight. As sources are capped in the order they are
    exhausted, that rate first rises and then falls; its maximum is the correct rate.
    """
    cap = F.col("source_size") * most_epochs
    weighted = sources.rows.filter(F.col("weight") > 0)
    prefix_sums = with_prefix_sums(
        weighted, [cap / F.col("weight"), "queue"], capped=cap, spent=F.col("weight")
    )
    remaining_weight = F.greatest(sources.totals["weight"] - F.col("spent"), "weight")
    rate = (
        prefix_sums.agg(F.max((budget - F.col("capped")) / remaining_weight)).first()[0]
        or 0.0
    )
    return sources.select(
        "queue", "source_size", F.least(cap, rate * F.col("weight")).alias("target")
    )


@dataclass(frozen=True)
class MixResult:
    """Result of ``mix_sources``, available as per-document usage or as a stream of samples."""

    docs: DataFrame
    rows: DataFrame
    targets: StagedTable
    visits: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with its ``size``, ``source_size``, ``target`` and the tokens ``taken`` from it."""
        result_cols = ["size", "source_size", "target", "taken"]
        taken = self.visits.groupBy("row_number").agg(F.sum("size").alias("taken"))
        joined = skew_aware_join(self.rows, self.targets, "queue", "row_number").join(
            taken, "row_number", "left"
        )
        return joined.fillna({"taken": 0}).select(
            *unpack_row(self.docs, result_cols), *result_cols
        )

    def stream(self, with_order: bool = True) -> DataFrame:
        """Return one input row per sample, optionally with its zero-based ``epoch`` and token offset ``position``."""
        result_cols = ["epoch", "position"] if with_order else []
        sampled = self.rows.join(self.visits.drop("size"), "row_number")
        return sampled.select(*unpack_row(self.docs, result_cols), *result_cols)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    most_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample documents (``doc_id``, ``source``) by ``(source, weight)``, up to ``budget_share`` times the total tokens.

    ``size`` defaults to the word count of ``text``. Each source queues its documents until it reaches its target,
    reshuffling them each epoch for at most ``most_epochs``. A sample's virtual finish time is its source's cumulative
    token count divided by the target. Samples are range-sorted by that time and truncated at the budget. Documents are
    never split, regardless of length, and every source ends less than one of its documents away from its target.

    A null source is treated as a regular source; sources without a positive weight get no tokens. Documents without
    tokens, such as null texts, are never sampled. IDs may be null and only seed the shuffle, and duplicate rows are
    queued separately. Ties are broken by hash, so results are deterministic under any partitioning. Other columns pass
    through unless they share a name with a result column. Empty input produces an empty mix.
    """
    if most_epochs < 1:
        raise ValueError("most_epochs must be at least 1")
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    queue_key = fingerprint("source").alias("queue")
    sized = docs.select(
        pack_row(docs),
        queue_key,
        size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    )
    staged = stage_with_row_ids(sized, "row_number", size=F.sum("size"))
    budget = budget_share * staged.totals["size"]

    source_weights = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        staged.rows.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    targets = _allocate_budget(
        stage(sources, weight=F.sum("weight")), budget, most_epochs
    )

    with_targets = skew_aware_join(
        staged.rows.drop("row").filter(F.col("size") > 0),
        targets,
        "queue",
        "row_number",
    )
    epochs = F.sequence(
        F.lit(0),
        F.greatest(F.ceil(F.try_divide("target", "source_size")) - 1, F.lit(0)),
    )
    candidates = with_targets.select(
        "row_number", "queue", "size", "target", "lot", F.explode(epochs).alias("epoch")
    )
    shuffle_order = ["epoch", F.xxhash64("lot", "size", "epoch"), "row_number"]
    queued = with_grouped_prefix_sum(
        candidates, "queue", shuffle_order, "sent", F.col("size")
    )

    finish_time = ((F.col("sent") + F.col("size")) / F.col("target")).alias("finish")
    timed = queued.filter(F.col("sent") < F.col("target")).select(
        "row_number", "queue", "size", "epoch", finish_time
    )
    ordered = with_prefix_sums(timed, ["finish", "queue"], position=F.col("size"))
    samples = ordered.filter(F.col("position") + F.col("size") <= budget)
    return MixResult(
        docs,
        staged.rows,
        targets,
        samples.select("row_number", "size", "epoch", "position"),
    )
