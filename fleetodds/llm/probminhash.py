"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The similarity is defined by Moulton and Jiang (2018) and reduces to the standard Jaccard index for
texts without repeated shingles. The signature that estimates it follows Ertl (2020).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetodds.llm.batches import (
    GOLDEN_GAMMA,
    WordBatch,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_bounds,
    mix64,
    rolling_hashes,
)

# Number of an arrival's 64 random bits that select its register; the rest set its waiting time.
_REGISTER_BITS = 24

# Lets a similarity equal to the threshold pass despite floating-point rounding.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShingleBags:
    """Sorted shingle hashes and counts per text; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleBags":
        """Shingle each text. Empty texts and those under ``shingle_words`` yield one shingle."""
        words = WordBatch(texts)
        padded_bounds = sizes_to_offsets(
            np.maximum(np.diff(words.bounds), shingle_words)
        )
        shift = (padded_bounds - words.bounds)[words.owners]
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[np.arange(len(shift)) + shift] = words.hashes()
        hashes = rolling_hashes(padded, shingle_words)
        text_ids = offsets_to_parent_indices(padded_bounds)
        valid_starts = np.flatnonzero(
            text_ids[: len(hashes)] == text_ids[shingle_words - 1 :]
        )
        shingles = hashes[valid_starts]
        text_ids = text_ids[valid_starts]
        for start, stop in pairwise(run_bounds(text_ids)):
            shingles[start:stop].sort()
        runs = run_bounds(text_ids, shingles)
        return cls(shingles[runs[:-1]], np.diff(runs), run_bounds(text_ids[runs[:-1]]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def entries(self, text_id: int) -> slice:
        return slice(self.bounds[text_id], self.bounds[text_id + 1])


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute each text's signature: the shingle with the earliest arrival in each register.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random register. Sampling stops once a shingle's arrival time exceeds that of every
    register of its text, so a text needs about ``shingles + n_registers * log(n_registers)``
    arrivals. The probability that two texts match in a register equals their similarity.
    """
    min_arrivals = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(bags) * n_registers, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    text_ids = offsets_to_parent_indices(bags.bounds)
    elapsed, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Short texts need many arrivals per shingle, so draw them in growing batches.
        counters = (
            np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64) + 1
        )
        bits = mix64(shingles + counters[:, None] * GOLDEN_GAMMA)
        register_bits = (bits & (2**_REGISTER_BITS - 1)).view(np.int64)
        registers = text_ids * n_registers + (
            register_bits * n_registers >> _REGISTER_BITS
        )
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = elapsed - np.log(uniform).cumsum(axis=0)
        arrivals = times / weights
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        is_min = min_arrivals[registers] == arrivals
        signatures[registers[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]
        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, n_registers).max(axis=1)[text_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = times[-1][active]
        n_draws = n_draws + len(counters)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(bags: ShingleBags, left: int, right: int) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``.

    After sorting by ``x / y``, the maximum is the ``y`` term for ``j < i``, else the ``x`` term.
    """
    left_slice = bags.entries(left)
    right_slice = bags.entries(right)
    _, left_indices, right_indices = np.intersect1d(
        bags.shingles[left_slice],
        bags.shingles[right_slice],
        assume_unique=True,
        return_indices=True,
    )
    x = bags.weights[left_slice][left_indices]
    y = bags.weights[right_slice][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = bags.weights[left_slice].sum() - sizes_to_offsets(x)[:-1]
    y_prefix_sums = bags.weights[right_slice].sum() - y.sum() + sizes_to_offsets(y)[:-1]
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())


class ExactSimilarityMatcher:
    """Find the texts in a block whose exact similarity to a probe text meets the threshold."""

    def __init__(self, shingle_words: int, threshold: float, texts: pa.Array):
        self._bags = bags = ShingleBags.of(texts, shingle_words)
        self._threshold = threshold - _TOLERANCE
        _, self._ids, doc_freqs = np.unique(
            bags.shingles, return_inverse=True, return_counts=True
        )
        self._totals = np.add.reduceat(bags.weights, bags.bounds[:-1])
        # Similarity is bounded by the fraction of a text's weight that is shared with other texts.
        shared_weights = np.add.reduceat(
            bags.weights * (doc_freqs[self._ids] > 1), bags.bounds[:-1]
        )
        self._is_linkable = shared_weights / self._totals >= self._threshold

    def __call__(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that meet the threshold. All must come after ``probe``."""
        if not self._is_linkable[probe]:
            return candidates[:0]
        eligible = candidates[
            self._upper_bounds(probe)[candidates - probe] >= self._threshold
        ]
        similarities = np.array(
            [
                probability_jaccard(self._bags, probe, candidate)
                for candidate in eligible
            ]
        )
        return eligible[similarities >= self._threshold]

    def _upper_bounds(self, probe: int) -> np.ndarray:
        """Bound the similarity of texts from ``probe`` onward by merging all shared shingles."""
        bags = self._bags
        probe_slice = self._bags.entries(probe)
        probe_weights = np.zeros(len(self._ids), np.int32)
        probe_weights[self._ids[probe_slice]] = bags.weights[probe_slice]
        shared = probe_weights[self._ids[probe_slice.start :]]
        starts = bags.bounds[probe:-1] - probe_slice.start
        x = np.add.reduceat(shared, starts) / self._totals[probe]
        y = (
            np.add.reduceat(bags.weights[probe_slice.start :] * (shared > 0), starts)
            / self._totals[probe:]
        )
        return np.divide(x * y, x + y - x * y, out=np.zeros(len(x)), where=x > 0)
