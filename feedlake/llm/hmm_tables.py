"""Baum-Welch over the full corpus vocabulary, with emissions stored in a table rather than broadcast.

Texts are hash-partitioned into blocks. Each iteration joins a block with the emissions for its own words only, then
sums the expected counts by word to build the next table. Only start counts, transition counts and per-state totals are
collected to the driver.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import hmm
from feedlake.llm.batches import as_binary, run_offsets
from feedlake.llm.staging import StagedTable, stage
from feedlake.operators.skew import lookup_join

BLOCK_TOKENS = 2_000_000


def _local_model(
    texts: pa.Table, emissions: pa.Table, chain: hmm.Model
) -> tuple[hmm.Model, list[pa.RecordBatch]]:
    """Return a model restricted to a block's vocabulary, and the block's texts encoded with its symbol ids."""
    texts = texts.sort_by("n_tokens").combine_chunks()
    symbols = pc.index_in(
        pc.list_flatten(texts["tokens"]), emissions["word"]
    ).to_numpy()
    symbols = symbols.astype(hmm.symbol_type(len(emissions)))
    sequences = as_binary(
        symbols.view(np.uint8),
        run_offsets(texts["n_tokens"].to_numpy()) * symbols.itemsize,
    )
    model = chain._replace(
        emission=pc.list_flatten(emissions["by_state"])
        .to_numpy()
        .reshape(len(emissions), -1)
    )
    encoded = texts.select(["row_number"]).append_column("symbols", sequences)
    return model, list(hmm.split_for_lattice(encoded.to_batches(), model))


def _block_counts(texts: pa.Table, emissions: pa.Table, chain: hmm.Model) -> pa.Table:
    """Return expected counts per state, keyed by ``row`` for starts and transitions and by ``word`` for emissions."""
    model, batches = _local_model(texts, emissions, chain)
    counts = sum(hmm.expected_counts(model, batch["symbols"]) for batch in batches)
    num_chain_rows = 1 + len(model.start)
    keys = pa.concat_tables(
        [pa.table({"row": range(num_chain_rows)}), emissions.select(["word"])],
        promote_options="default",
    )
    return pa.table(
        [*keys.columns, *counts.T.copy()],
        names=["row", "word", *hmm.state_names(model)],
    )


def _block_likelihoods(
    texts: pa.Table, emissions: pa.Table, chain: hmm.Model
) -> pa.Table:
    model, batches = _local_model(texts, emissions, chain)
    scores = np.concatenate(
        [hmm.log10_likelihoods(model, batch["symbols"]) for batch in batches]
    )
    return (
        pa.Table.from_batches(batches)
        .select(["row_number"])
        .append_column("likelihood", pa.array(scores))
    )


def _apply_by_block(
    texts: DataFrame,
    block_words: DataFrame,
    weights: StagedTable,
    chain: hmm.Model,
    func,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's texts and emissions (its words' ``weights`` divided by each state's total)."""
    probs = (
        F.coalesce(state, F.lit(weights.totals[f"unseen_{state}"]))
        / weights.totals[state]
        for state in hmm.state_names(chain)
    )
    emissions = lookup_join(block_words, weights.rows, ["word"], "block", "left")
    emissions = emissions.select("block", "word", F.array(*probs).alias("by_state"))
    block_func = partial(func, chain=chain)
    return (
        texts.groupBy("block")
        .cogroup(emissions.groupBy("block"))
        .applyInArrow(lambda a, b: block_func(a, b), schema)
    )


def _stage_weights(words: DataFrame, **weights: Column) -> StagedTable:
    totals = {state: F.sum(state) for state in weights}
    unseen = {
        f"unseen_{state}": F.sum(F.when(F.isnull("word"), F.col(state)))
        for state in weights
    }
    return stage(
        words.withColumns(weights).select("word", *weights), **totals, **unseen
    )


def likelihoods(
    texts: DataFrame,
    background: StagedTable,
    states: int,
    iterations: int,
    stickiness: float,
    seed: int,
) -> DataFrame:
    """Fit a model as in ``hmm.baum_welch`` and return ``(row_number, likelihood)``, in log10, for all ``texts``.

    ``texts`` has ``row_number``, ``held_out``, ``tokens`` and ``n_tokens`` columns. ``background`` gives the
    probability (``share``) of each ``word`` in the training texts, with a null word for out-of-vocabulary words.
    """
    num_blocks = max(
        math.ceil((texts.agg(F.sum("n_tokens")).first()[0] or 0) / BLOCK_TOKENS), 1
    )
    block_id = 2 * F.pmod(F.xxhash64("row_number"), F.lit(num_blocks)) + F.col(
        "held_out"
    ).cast("int")
    texts = texts.withColumn("block", block_id)
    block_words = stage(
        texts.select("block", F.explode("tokens").alias("word")).distinct()
    ).rows
    training_dfs = [df.filter(F.col("block") % 2 == 0) for df in (texts, block_words)]

    def generate_noise(state: str) -> Column:
        return F.exp(F.xxhash64(F.lit(seed), F.lit(state), "word") / 2.0**63)

    chain = hmm.sticky_chain(states, stickiness)
    prior = background.count * F.col("share")
    state_cols = hmm.state_names(chain)
    weights = _stage_weights(
        background.rows,
        **{state: F.col("share") * generate_noise(state) for state in state_cols},
    )
    schema = ", ".join(
        ["row long", "word binary", *(f"{state} double" for state in state_cols)]
    )
    for _ in range(iterations):
        counts = _apply_by_block(
            *training_dfs, weights, chain, _block_counts, schema
        ).groupBy("row", "word")
        counts = stage(
            counts.agg(*(F.sum(state).alias(state) for state in state_cols))
        ).rows
        chain_counts = np.zeros((1 + states, states))
        for row, _, *state_counts in counts.filter(F.isnotnull("row")).collect():
            chain_counts[row] = state_counts
        chain = hmm.fit_chain(chain_counts)
        word_counts = background.rows.join(counts, "word", "left").fillna(
            0.0, state_cols
        )
        weights = _stage_weights(
            word_counts, **{state: F.col(state) + prior for state in state_cols}
        )
    return _apply_by_block(
        texts,
        block_words,
        weights,
        chain,
        _block_likelihoods,
        "row_number long, likelihood double",
    )
