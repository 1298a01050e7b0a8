"""A hidden Markov model over sequences of symbols, trained by Baum-Welch with counts summed across partitions."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedlake.llm.batches import split_by_bytes, places, run_sums
from feedlake.llm.staging import shuffle_cleanup

# Limit on forward probabilities (states x positions) held in memory. A longer sequence is still processed whole.
_LATTICE_CELLS = 4 << 20


def symbol_type(vocab_size: int) -> np.dtype:
    """Return the narrowest supported dtype for the vocabulary. Sequences are non-empty arrays of it, stored as bytes."""
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


class Model(NamedTuple):
    """HMM probabilities: ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _Lattice:
    """The scaled forward pass, vectorized over a batch of sequences.

    The layout is time-major, longest sequence first, so each time step takes one matrix product for the whole batch.
    """

    def __init__(self, model: Model, sequences: pa.Array):
        dtype = symbol_type(len(model.emission))
        self.lengths = (
            pc.binary_length(sequences).to_numpy().astype(np.int64) // dtype.itemsize
        )
        active_counts = np.cumsum(np.bincount(self.lengths)[:0:-1])[::-1]
        step_starts = np.append(0, np.cumsum(active_counts))
        ranks = np.argsort(np.argsort(-self.lengths, kind="stable"))
        self.step_starts = step_starts.tolist()
        self.slots = step_starts[places(self.lengths)] + np.repeat(ranks, self.lengths)
        self.symbols = np.empty(len(self.slots), np.intp)
        self.symbols[self.slots] = np.frombuffer(b"".join(sequences.to_pylist()), dtype)

        self.forward, self.scales = model.emission.take(self.symbols, axis=0), np.empty(
            (len(self.slots), 1)
        )
        predicted = model.start[None, :]
        ones = np.ones((len(model.start), 1))
        for start, end in pairwise(self.step_starts):
            step_probs = self.forward[start:end]
            step_probs *= predicted[: end - start]
            step_probs /= step_probs.dot(ones, self.scales[start:end])
            predicted = step_probs.dot(model.transition)


def split_for_lattice(
    batches: Iterator[pa.RecordBatch], model: Model
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``symbols`` column to bound the lattice's memory use."""
    return split_by_bytes(
        batches,
        "symbols",
        _LATTICE_CELLS // len(model.start) * symbol_type(len(model.emission)).itemsize,
    )


def log10_likelihoods(model: Model, sequences: pa.Array) -> np.ndarray:
    """Return each sequence's exact log10 likelihood, marginalized over all state paths. Scaling prevents underflow."""
    lattice = _Lattice(model, sequences)
    return run_sums(np.log10(lattice.scales[lattice.slots, 0]), lattice.lengths)


def expected_counts(model: Model, sequences: pa.Array) -> np.ndarray:
    """Run forward-backward and return the expected start, transition and emission counts, stacked in that order."""
    lattice = _Lattice(model, sequences)
    evidence = model.emission.take(lattice.symbols, axis=0)
    evidence /= lattice.scales
    transition_weights = np.zeros_like(model.transition)
    transition_transposed = model.transition.T.copy()
    for (end, start), (_, prev_start) in pairwise(
        pairwise(reversed(lattice.step_starts))
    ):
        prev_slice = slice(prev_start, prev_start + end - start)
        current_evidence = evidence[start:end]
        forward = lattice.forward[prev_slice]
        prev_evidence = evidence[prev_slice]
        transition_weights += forward.T.dot(current_evidence)
        backward = current_evidence.dot(transition_transposed)
        forward *= backward
        prev_evidence *= backward
    posterior = lattice.forward
    emissions = [
        np.bincount(lattice.symbols, state_posterior, len(model.emission))
        for state_posterior in posterior.T
    ]
    return np.vstack(
        [
            posterior[: len(sequences)].sum(axis=0),
            transition_weights * model.transition,
            np.column_stack(emissions),
        ]
    )


def state_names(model: Model) -> list[str]:
    """Return one column name per hidden state."""
    return [f"state_{index}" for index in range(len(model.start))]


def _sum_expected_counts(sequences: DataFrame, model: Model) -> np.ndarray:
    """Sum ``expected_counts`` over a DataFrame. Each task emits partial counts once, and a shuffle sums them by row."""
    state_cols = state_names(model)
    shape = 1 + len(state_cols) + len(model.emission), len(state_cols)
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(tuple(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = Model(*broadcast_model.value)
        counts = np.zeros(shape)
        for batch in split_for_lattice(batches, local_model):
            counts += expected_counts(local_model, batch["symbols"])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T.copy()], names=["row", *state_cols]
        )

    schema = ", ".join(["row long", *(f"{state} double" for state in state_cols)])
    with shuffle_cleanup(sequences.sparkSession):
        summed = (
            sequences.select("symbols")
            .mapInArrow(count_partition, schema)
            .groupBy("row")
            .sum(*state_cols)
            .toArrow()
        )
    broadcast_model.unpersist()
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return totals


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def sticky_chain(states: int, stickiness: float) -> Model:
    """Build a model with self-transition probability ``stickiness`` and an empty emission matrix."""
    transition = _normalise(
        np.where(np.eye(states), stickiness, (1 - stickiness) / max(states - 1, 1)), 1
    )
    return Model(np.full(states, 1 / states), transition, np.empty((0, states)))


def fit_chain(counts: np.ndarray) -> Model:
    """Fit a model without emissions from expected start and transition counts, smoothed by one pseudocount per row."""
    probs = _normalise(counts + 1 / counts.shape[1], 1)
    return Model(probs[0], probs[1:], np.empty((0, counts.shape[1])))


def baum_welch(
    sequences: DataFrame,
    background: np.ndarray,
    states: int,
    iterations: int,
    stickiness: float,
    seed: int,
) -> Model:
    """Fit a model to the ``symbols`` column, with one pass over all sequences per iteration.

    Emissions start as random perturbations of the ``background`` symbol distribution. ``stickiness`` is the initial
    self-transition probability: near 1, states first learn languages and topics; near 0, word classes. A prior of one
    pseudocount per symbol, distributed in proportion to the background, keeps every probability above zero.
    """
    noise = np.random.default_rng(seed).lognormal(
        sigma=0.5, size=(len(background), states)
    )
    model = sticky_chain(states, stickiness)._replace(
        emission=_normalise(background[:, None] * noise, 0)
    )
    prior = len(background) * background[:, None]
    for _ in range(iterations):
        chain_counts, emission_counts = np.split(
            _sum_expected_counts(sequences, model), [1 + states]
        )
        model = fit_chain(chain_counts)._replace(
            emission=_normalise(emission_counts + prior, 0)
        )
    return model
