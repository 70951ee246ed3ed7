"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history. It has an arc for each word that followed it in training, and a failure arc to the
history without its first word. The root has an arc for every word, weighted by its add-one probability. A history h
with count c(h) is interpolated with the lower-order history h' using a pseudocount of a(h) = 4 c(h)^0.75:

    P(w | h) = (c(hw) + a(h) P(w | h')) / (c(h) + a(h))

a(h) grows like the number of distinct words following h, which Witten-Bell smoothing counts exactly. The probabilities
for any history sum to one and require only the counts of the n-grams being scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from lendfeed.llm.arrays import HashIndex, combine_hashes, ragged_range

END = 0
ROOT = 0
PRIOR_SCALE, PRIOR_POWER = 4.0, 0.75
LANE_TOKENS = 64


class NGrams(NamedTuple):
    """Distinct n-grams of one order in a batch: sorted ``keys``, plus each occurrence's end position and key index."""

    keys: np.ndarray
    ends: np.ndarray
    which: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray, order: int) -> NGrams:
        """Extract n-grams. A text's end token is also the next text's start token, and no n-gram crosses it."""
        keys = hashes
        for _ in range(order - 1):
            keys = combine_hashes(np.roll(keys, 1), hashes)
        ends = np.flatnonzero(ragged_range(lengths)[1] >= order - 2).astype(np.int32)
        unique_keys, inverse = np.unique(keys[ends], return_inverse=True)
        return cls(unique_keys, ends, inverse.astype(np.int32))


class Automaton(NamedTuple):
    """Weighted backoff automaton whose arcs are keyed by source state and input word."""

    arcs: HashIndex
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        levels: Iterable[tuple[NGrams, np.ndarray]],
        order: int,
        norm: int,
    ) -> Automaton:
        """Build the part of the model reachable by ``tokens`` from their n-grams and training counts.

        ``levels`` must be in ascending n-gram order. ``norm`` is the denominator of the add-one probabilities.
        """
        arcs = []
        failures = [(np.array([ROOT], np.int32), np.zeros(1))]
        totals = np.zeros(1)
        priors = np.ones(1)
        probs = np.ones(1)
        token_states = np.full(len(tokens), ROOT, np.int32)
        for n, (ngrams, counts) in enumerate(levels, start=1):
            positions = np.empty(len(counts), np.int32)
            positions[ngrams.which] = ngrams.ends
            history = token_states[positions - 1]
            backoff_states = token_states[positions]
            words = tokens[positions]
            states = np.arange(len(totals), len(totals) + len(counts), dtype=np.int32)
            targets = states if n < order else backoff_states
            if n == 1:
                arc_probs = (counts + 1) / norm
                start_state = targets[words == END][0]
            else:
                prior = priors[history]
                arc_probs = (counts + prior * probs[backoff_states]) / (
                    totals[history] + prior
                )

            valid = np.flatnonzero((counts > 0) | (n == 1))
            targets = np.where(words == END, start_state, targets)
            arcs.append(
                (
                    _arc_keys(history[valid], words[valid]),
                    targets[valid],
                    np.log10(arc_probs[valid]),
                )
            )
            if n < order:
                prior = PRIOR_SCALE * np.maximum(counts, 1) ** PRIOR_POWER
                failures.append((backoff_states, -np.log10(1 + counts / prior)))
                totals = np.append(totals, counts)
                priors = np.append(priors, prior)
                probs = np.append(probs, arc_probs)
                token_states[ngrams.ends] = states[ngrams.which]

        keys, targets, weights = map(np.concatenate, zip(*arcs, strict=True))
        return cls(
            HashIndex(keys),
            targets,
            weights,
            *map(np.concatenate, zip(*failures, strict=True)),
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs until a matching arc is found."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_indices, found = self.arcs.find(
                _arc_keys(current_states, words[pending])
            )
            weights[pending] += np.where(
                found,
                self.arc_weights[arc_indices],
                self.failure_weights[current_states],
            )
            states[pending] = np.where(
                found,
                self.arc_targets[arc_indices],
                self.failure_targets[current_states],
            )
            pending = pending[~found]
        return states, weights

    def traverse(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Return the log10 probability of each token, carrying the state from left to right.

        For NumPy vectorization, tokens are split into lanes that advance in lockstep. Each lane starts ``order - 1``
        tokens early, which puts it in exactly the state where the previous lane ends.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)

        def iter_weights() -> Iterator[np.ndarray]:
            states = np.full(len(lane_starts), ROOT, np.int32)
            for offset in range(1 - order, LANE_TOKENS):
                states, weights = self.step(
                    states, tokens[(lane_starts + offset) % len(tokens)]
                )
                yield weights

        return np.column_stack(list(iter_weights())[order - 1 :]).ravel()[: len(tokens)]


def _arc_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | words
