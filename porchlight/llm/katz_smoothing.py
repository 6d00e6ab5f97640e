"""Katz backoff smoothing ("Estimation of probabilities from sparse data", 1987).

The probability of a seen n-gram is its discounted count divided by its context count. For an unseen n-gram, it is the
context's backoff weight times the lower-order probability. The weight redistributes exactly the probability mass left
over from discounting. Leftover unigram mass goes to a single unknown word that represents all out-of-vocabulary words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from porchlight.llm.ngram_blocks import BlockNgrams

# Counts above the cutoff are reliable. Discount them only by this much, so every context keeps mass for unseen words.
RESERVED_MASS = 0.01

_FALLBACK_DISCOUNT = 0.5
_MIN_MASS = 1e-15


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the amounts to subtract from counts of 1, 2 and so on, given the number of n-grams with each count.

    The cutoff starts at ``len(counts_of_counts) - 1`` and is lowered while any discount ratio falls outside (0, 1), as
    can happen on a small corpus. If no cutoff is valid, singletons are discounted by 0.5.
    """
    for cutoff in range(len(counts_of_counts) - 1, 1, -1):
        if not all(counts_of_counts[: cutoff + 1]):
            continue
        correction = (cutoff + 1) * counts_of_counts[cutoff] / counts_of_counts[0]
        raw_discounts = [
            r - (r + 1) * counts_of_counts[r] / counts_of_counts[r - 1]
            for r in range(1, cutoff + 1)
        ]
        if all(
            0 < discount < r * (1 - correction)
            for r, discount in enumerate(raw_discounts, start=1)
        ):
            return [discount / (1 - correction) for discount in raw_discounts]
    return [_FALLBACK_DISCOUNT]


@dataclass(frozen=True)
class Smoothing:
    """Corpus-level statistics and smoothing parameters.

    Attributes:
        tokens: The number of training tokens.
        vocabulary: The number of distinct training tokens.
        losses: The result of ``good_turing_discounts`` for each order, starting at 1.
        unknown: The probability of the unknown word.
    """

    tokens: int
    vocabulary: int
    losses: Sequence[Sequence[float]]
    unknown: float

    @classmethod
    def estimate(cls, n_tokens: int, counts_of_counts: np.ndarray) -> "Smoothing":
        """Estimate parameters from counts of counts, with one row per order and a last column for all higher counts."""
        discounts = [
            good_turing_discounts(row[:-1].tolist()) for row in counts_of_counts
        ]
        leftover = counts_of_counts[0] @ _lookup_discounts(
            discounts[0], np.arange(1, len(counts_of_counts[0]) + 1)
        )
        return cls(
            n_tokens,
            int(counts_of_counts[0].sum()),
            discounts,
            float(leftover / n_tokens) if n_tokens else 1.0,
        )

    @property
    def order(self) -> int:
        return len(self.losses)


@dataclass(frozen=True)
class CountedBlock:
    """A block's n-grams with the corpus-wide count of each key."""

    grams: BlockNgrams
    counts: np.ndarray
    smoothing: Smoothing

    def backoff_terms(self, is_owned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leftover mass and lower-order mass per context key, summed over the n-grams this block owns.

        Each n-gram is owned by exactly one block, so summing across blocks gives the arguments of ``log_backoff``.
        """
        leftover_mass = np.zeros(len(is_owned))
        lower_order_mass = np.zeros(len(is_owned))
        for order in range(2, self.smoothing.order + 1):
            key_indices = self.grams.ending_at[order]
            position_by_key = np.full(len(is_owned), -1, np.int32)
            position_by_key[key_indices] = np.arange(len(key_indices), dtype=np.int32)
            positions = np.sort(position_by_key[is_owned & (position_by_key >= 0)])
            contexts = self.grams.ending_at[order - 1][positions - 1]
            discounts = _lookup_discounts(
                self.smoothing.losses[order - 1], self.counts[key_indices[positions]]
            )
            leftover_mass += np.bincount(
                contexts, discounts / self.counts[contexts], len(is_owned)
            )
            lower_order_mass += np.bincount(
                contexts, self._seen_probability(order - 1, positions), len(is_owned)
            )
        return leftover_mass, lower_order_mass

    def log_probabilities(
        self, log_backoffs: np.ndarray, order: int, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probabilities of the tokens at ``positions``, given up to ``order - 1`` preceding tokens."""
        seen = self.counts[self.grams.ending_at[order][positions]] > 0
        result = np.full(len(positions), np.log10(self.smoothing.unknown))
        result[seen] = np.log10(self._seen_probability(order, positions[seen]))
        if order > 1:
            unseen_positions = positions[~seen]
            weights = log_backoffs[
                self.grams.ending_at[order - 1][unseen_positions - 1]
            ]
            result[~seen] = weights + self.log_probabilities(
                log_backoffs, order - 1, unseen_positions
            )
        return result

    def _seen_probability(self, order: int, positions: np.ndarray) -> np.ndarray:
        counts = self.counts[self.grams.ending_at[order][positions]]
        total = (
            self.counts[self.grams.ending_at[order - 1][positions - 1]]
            if order > 1
            else self.smoothing.tokens
        )
        return (
            counts - _lookup_discounts(self.smoothing.losses[order - 1], counts)
        ) / total


def log_backoff(leftover_mass: np.ndarray, lower_order_mass: np.ndarray) -> np.ndarray:
    """Return the log10 backoff weight that distributes a context's leftover mass over its unseen continuations."""
    return np.log10(leftover_mass / np.maximum(1 - lower_order_mass, _MIN_MASS))


def _lookup_discounts(discounts: Sequence[float], counts: np.ndarray) -> np.ndarray:
    return np.array([0.0, *discounts, RESERVED_MASS]).take(counts, mode="clip")
