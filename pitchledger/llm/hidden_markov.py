"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pitchledger.llm.batches import sizes_to_offsets, segment_indices

# Training splits longer sequences into windows of this many symbols. Scoring always uses the full sequence.
TRAINING_WINDOW = 512
INITIAL_PERSISTENCE = 0.9


class _TimeMajorLayout(NamedTuple):
    """Sequences packed in time-major order, longest first. `steps[t]` selects symbol t of each active sequence."""

    sequence: np.ndarray
    position: np.ndarray
    steps: list[slice]


def _build_time_major_layout(starts: np.ndarray, sizes: np.ndarray) -> _TimeMajorLayout:
    n_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    sequence = np.argsort(-sizes, kind="stable")[
        segment_indices(np.zeros_like(n_active), n_active)
    ]
    position = starts[sequence] + np.repeat(np.arange(len(n_active)), n_active)
    return _TimeMajorLayout(
        sequence,
        position,
        [slice(*bounds) for bounds in pairwise(sizes_to_offsets(n_active).tolist())],
    )


class HiddenMarkovModel(NamedTuple):
    """An HMM with emission matrix `emissions[symbol, state]` and transition matrix `moves[source, state]`.

    `moves` has one row per state, followed by the initial distributions for a sequence start and a continuation
    window. Expected counts use the same layout as the two matrices, stacked vertically.
    """

    emissions: np.ndarray
    moves: np.ndarray

    def _forward(
        self, probs: np.ndarray, prior: np.ndarray, steps: list[slice]
    ) -> np.ndarray:
        """Overwrite the emission probabilities in `probs` with filtered state probabilities; return scaling factors."""
        transitions = self.moves[:-2]
        ones = np.ones((probs.shape[1], 1))
        scales = np.empty((len(probs), 1))
        for step in steps:
            alpha = probs[step]
            alpha *= prior[: len(alpha)]
            alpha /= np.dot(alpha, ones, out=scales[step])
            prior = alpha.dot(transitions)
        return scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        sequence, position, steps = _build_time_major_layout(
            offsets[:-1], np.diff(offsets)
        )
        scales = self._forward(
            self.emissions.take(symbols[position], axis=0), self.moves[-2:-1], steps
        )
        return np.bincount(sequence, np.log10(scales[:, 0]), len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected emission and transition counts (Baum-Welch E-step). Sequences must be non-empty."""
        n_windows = -(-np.diff(offsets) // TRAINING_WINDOW)
        window_indices = segment_indices(np.zeros_like(n_windows), n_windows)
        starts = np.repeat(offsets[:-1], n_windows) + window_indices * TRAINING_WINDOW
        sequence, position, steps = _build_time_major_layout(
            starts, np.diff(starts, append=offsets[-1])
        )
        prior_rows, symbols = np.where(
            window_indices[sequence[: len(starts)]] == 0, -2, -1
        ), symbols[position].astype(np.intp)

        emission_probs = self.emissions.take(symbols, axis=0)
        posterior = emission_probs.copy()
        emission_probs /= self._forward(posterior, self.moves[prior_rows], steps)
        transitions = self.moves[:-2]
        transition_counts = np.zeros_like(self.moves)
        next_message = emission_probs[:0]
        for step in reversed(steps):
            non_final_rows = slice(step.start, step.start + len(next_message))
            beta = next_message @ transitions.T
            transition_counts[:-2] += posterior[non_final_rows].T @ next_message
            posterior[non_final_rows] *= beta
            emission_probs[non_final_rows] *= beta
            next_message = emission_probs[step]
        transition_counts[:-2] *= transitions
        np.add.at(transition_counts, prior_rows, posterior[: len(starts)])
        emission_counts = [
            np.bincount(symbols, weights, len(self.emissions))
            for weights in posterior.T
        ]
        return np.vstack([np.column_stack(emission_counts), transition_counts])


def maximisation_step(
    counts: np.ndarray, pseudo_counts: np.ndarray
) -> HiddenMarkovModel:
    """Re-estimate the HMM from expected `counts`. Each symbol's `pseudo_counts` are split by state occupancy."""
    emission_counts, transition_counts = np.split(counts, [len(pseudo_counts)])
    occupancy = emission_counts.sum(axis=0) + 1
    emission_counts = emission_counts + np.outer(
        pseudo_counts, occupancy / occupancy.sum()
    )
    transition_counts = transition_counts + 1 / len(occupancy)
    return HiddenMarkovModel(
        emission_counts / emission_counts.sum(axis=0),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
    )


def init_random_hmm(
    frequencies: np.ndarray, n_states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize an HMM that favors self-transitions, with randomly perturbed symbol `frequencies` as emissions."""
    emissions = frequencies[:, None] * np.random.default_rng(seed).exponential(
        size=(len(frequencies), n_states)
    )
    transitions = (
        INITIAL_PERSISTENCE * np.eye(n_states + 2, n_states)
        + (1 - INITIAL_PERSISTENCE) / n_states
    )
    return HiddenMarkovModel(
        emissions / emissions.sum(axis=0),
        transitions / transitions.sum(axis=1, keepdims=True),
    )
