"""Kneser-Ney bigram models for non-toxic and toxic text, with counts pooled where the classes agree.

Most n-grams are too rare or too evenly distributed to predict the class. Estimated separately, they would differ by
sampling noise, topic or language, and mask the few informative ones. Each class's n-gram count therefore backs off to
its share of the pooled count, unless there is evidence that the n-gram indicates toxic text. The test is one-sided
because toxic text also consists mostly of non-toxic words.

Singleton bigrams are fully discounted. Most bigrams are singletons, so the tables store only the few that recur.

Arrays hold the non-toxic class in column 0 and the toxic class in column 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendfeed.llm.arrays import find, sigmoid

DISCOUNT = 0.75

# Prior odds that a word or bigram is a toxicity marker. A marker's class proportions follow a beta distribution with
# parameters MARKER_USES; those of other n-grams vary around the overall shares like a sample of size NEUTRAL_SAMPLE.
WORD_ODDS, PAIR_ODDS = 3e-3, 1e-6
MARKER_USES = (0.25, 4.0)
NEUTRAL_SAMPLE = 30.0


class ClassModels(NamedTuple):
    """Lookup tables for both models. Words are sorted hashes, with one extra index for out-of-vocabulary words."""

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray

    @classmethod
    def fit(
        cls,
        words: np.ndarray,
        pairs: np.ndarray,
        counts: np.ndarray,
        singletons: np.ndarray,
    ) -> ClassModels:
        """Fit both models from per-class counts of sorted bigrams, each the ``pair_keys`` of two indices in ``words``.

        Singleton bigrams may be omitted: ``singletons`` counts how many start, and how many end, with each word index.
        """
        observed = counts.any(axis=1)
        pairs, counts = pairs[observed], counts[observed]
        prev_word = pairs >> 32
        word = pairs & 0xFFFFFFFF
        vocab_size = len(words) + 1
        singleton_starts, singleton_ends = singletons

        # The lower-order model counts each word's distinct predecessors. Discounted mass is redistributed uniformly.
        contexts = (
            _sum_by_index(word, counts > 0, vocab_size).astype(np.int64)
            + singleton_ends
        )
        priors = (contexts.sum(axis=0) + 1) / (contexts.sum() + 2)
        shares = _split(contexts, priors, WORD_ODDS)
        totals = contexts.sum(axis=1, keepdims=True)
        continuation = (
            shares
            * np.maximum(totals - DISCOUNT, 0)
            / np.maximum((shares * totals).sum(axis=0), priors)
        )
        continuation += (1 - continuation.sum(axis=0)) / vocab_size

        # A bigram's class shares shrink toward those of its second word. Any shortfall in a class's share of a history
        # goes to the lower-order model.
        totals = counts.sum(axis=1, keepdims=True)
        mass = _split(counts, shares[word], PAIR_ODDS) * totals
        histories = (
            _sum_by_index(prev_word, mass, vocab_size)
            + singleton_starts.sum(axis=1, keepdims=True) * priors
        )
        mass *= (1 - DISCOUNT / totals) * (totals > 1)
        mass /= np.maximum(histories, histories.sum(axis=1, keepdims=True) * priors)[
            prev_word
        ]
        backoff = 1 - _sum_by_index(prev_word, mass, vocab_size)
        return cls(
            words,
            continuation,
            backoff,
            np.append(pairs, 2**62),
            np.vstack([mass, [0, 0]], dtype=np.float32),
        )

    def probabilities(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word after the first, conditioned on the previous word."""
        pairs, pair_indices = self._pairs(hashes)
        return self._chances(pairs)[pair_indices]

    def margins(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's mean log-likelihood ratio (toxic to non-toxic) over its distinct bigrams.

        Texts are concatenated and must have at least two tokens each. Bigrams are deduplicated within a text, so a
        harmless word repeated many times cannot dominate the score.
        """
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        pairs, pair_indices = self._pairs(hashes)
        probs = self._chances(pairs)
        occurrences = np.sort(
            (text_indices[1:] * len(pairs) + pair_indices)[
                text_indices[1:] == text_indices[:-1]
            ]
        )
        text_indices, pair_indices = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], len(pairs)
        )
        return np.bincount(
            text_indices, np.log(probs[:, 1] / probs[:, 0])[pair_indices]
        ) / np.bincount(text_indices)

    def _pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigram keys and each occurrence's index into them."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        indices, found = find(self.words, unique_hashes)
        word_ids = np.where(found, indices, len(self.words))[inverse]
        return np.unique(pair_keys(word_ids[:-1], word_ids[1:]), return_inverse=True)

    def _chances(self, pairs: np.ndarray) -> np.ndarray:
        indices, found = find(self.pairs, pairs)
        backoff_probs = (
            self.backoff[pairs >> 32] * self.continuation[pairs & 0xFFFFFFFF]
        )
        return self.discounted[indices] * found[:, None] + backoff_probs


def pair_keys(prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
    return prev_word << 32 | word


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(indices, column, size) for column in values.T])


def _split(
    counts: np.ndarray, prior_shares: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Estimate each n-gram's class shares, shrinking toward ``prior_shares`` unless it is a likely toxicity marker."""
    class_shares = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    log_bayes_factor = _log_likelihood(counts, MARKER_USES) - _log_likelihood(
        counts, NEUTRAL_SAMPLE * class_shares
    )
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # Pool one occurrence even for a definite marker, so neither model assigns it zero probability.
    weight = sigmoid(log_bayes_factor + np.log(prior_odds))[:, None] * (1 - 1 / totals)
    return weight / totals * counts + (1 - weight) * prior_shares


def _log_likelihood(counts: np.ndarray, prior: tuple[float, float]) -> np.ndarray:
    """Return the beta-binomial log-likelihood of each row's class counts, omitting the binomial coefficient."""

    def log_poch(base: float, n: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(np.log(base + np.arange(n.max(initial=0)))))[n]

    return (
        log_poch(prior[0], counts[:, 0])
        + log_poch(prior[1], counts[:, 1])
        - log_poch(sum(prior), counts.sum(axis=1))
    )
