"""The forward-backward algorithm for hidden Markov models, vectorized across sequences.

Sequences are packed in time-major order, longest first, so that one matrix product advances all active sequences.
Probabilities are rescaled at every step to prevent underflow (Rabiner, "A Tutorial on Hidden Markov Models", 1989).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sensemill.llm.batches import counts_to_offsets, concat_ranges, slice_by_size

MAX_BATCH_TOKENS = 1 << 19


class HmmParameters(NamedTuple):
    """Initial state, transition and emission parameters, as either probabilities or expected counts."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack all parameters into a single matrix with one row per state."""
        return np.hstack([self.start[:, None], self.transitions, self.emissions])

    @classmethod
    def unstack(cls, matrix: np.ndarray) -> HmmParameters:
        """Split a matrix produced by :meth:`stacked` back into parameters."""
        start, transitions, emissions = map(
            np.ascontiguousarray, np.hsplit(matrix, [1, 1 + len(matrix)])
        )
        return cls(start[:, 0], transitions, emissions)

    def normalized(self, prior: float) -> HmmParameters:
        """Normalize counts to probabilities, adding ``prior`` to each as a pseudocount."""
        return HmmParameters(
            *(
                (counts + prior) / (counts + prior).sum(axis=-1, keepdims=True)
                for counts in self
            )
        )


def log10_likelihoods(
    model: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths."""
    result = np.zeros(len(lengths))
    for sequence_ids, observations, step_offsets in _iter_time_major_batches(
        symbols, lengths
    ):
        scales = np.empty(len(observations))
        for step, _, _, scale in _forward(model, observations, step_offsets):
            scales[step] = scale
        result += np.bincount(sequence_ids, np.log10(scales), len(lengths))
    return result


def add_expected_counts(
    counts: HmmParameters,
    model: HmmParameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Run the E-step, adding the expected initial state, transition and emission counts to ``counts`` in place."""
    for _, observations, step_offsets in _iter_time_major_batches(symbols, lengths):
        posteriors = np.empty((len(model.start), len(observations)), model.start.dtype)
        next_weighted_beta = posteriors[:, :0]
        for step, alpha, emission_probs, scale in reversed(
            list(_forward(model, observations, step_offsets))
        ):
            n_active = next_weighted_beta.shape[1]
            counts.transitions[:] += model.transitions * (
                alpha[:, :n_active] @ next_weighted_beta.T
            )
            beta = np.ones_like(alpha)
            beta[:, :n_active] = model.transitions @ next_weighted_beta
            np.multiply(alpha, beta, out=posteriors[:, step])
            next_weighted_beta = beta * emission_probs / scale
        counts.start[:] += posteriors[:, : step_offsets[1]].sum(axis=1)
        for emissions, weights in zip(counts.emissions, posteriors):
            emissions += np.bincount(observations, weights, len(emissions))


def _iter_time_major_batches(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch sequences by length, yielding each token's sequence index, its symbol, and the time step offsets."""
    starts = counts_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk in slice_by_size(lengths[longest_first], MAX_BATCH_TOKENS):
        batch_indices = longest_first[chunk]
        time_steps = np.arange(lengths[batch_indices[0]])
        n_active = np.searchsorted(-lengths[batch_indices], -time_steps)
        sequence_ids = batch_indices[concat_ranges(np.zeros_like(n_active), n_active)]
        yield sequence_ids, symbols[
            starts[sequence_ids] + np.repeat(time_steps, n_active)
        ].astype(np.intp), counts_to_offsets(n_active)


def _forward(
    model: HmmParameters, observations: np.ndarray, step_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each time step's token slice, scaled forward probabilities, emission probabilities and scaling factors."""
    predicted = model.start[:, None]
    transposed_transitions = np.ascontiguousarray(model.transitions.T)
    for start, stop in pairwise(map(int, step_offsets)):
        emission_probs = model.emissions.take(observations[start:stop], axis=1)
        alpha = predicted[:, : stop - start] * emission_probs
        scale = np.add.reduce(alpha)
        alpha /= scale
        yield slice(start, stop), alpha, emission_probs, scale
        predicted = transposed_transitions @ alpha
