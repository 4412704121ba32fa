"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The similarity is that of Moulton and Jiang (2018); the signature is ProbMinHash (Ertl, 2020).
"""

from typing import NamedTuple

import numpy as np

from queuetally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    mix64,
    rolling_hash,
)
from queuetally.llm.texts import Texts

_MAX_ARRIVALS_PER_PASS = 64


class WeightedShingles(NamedTuple):
    """Each text's distinct shingles, sorted by ascending hash, with weights that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at ``index``."""
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def build_weighted_shingles(texts: Texts, width: int) -> WeightedShingles:
    """Build shingles of ``width`` consecutive words, weighted by frequency. A shorter text yields a single shingle."""
    words, word_offsets = texts.words()
    n_words = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.diff(padded_offsets) - width + 1
    hashes = rolling_hash(padded, width)[ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[run_offsets(hashes)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    offsets = np.searchsorted(boundaries, offsets)
    return WeightedShingles(
        hashes[boundaries[:-1]],
        np.diff(boundaries) / n_shingles[offsets_to_parent_indices(offsets)],
        offsets,
    )


def compute_signatures(shingles: WeightedShingles, n_registers: int) -> np.ndarray:
    """Compute each text's signature. Two texts match in a register with probability equal to their similarity.

    Each shingle generates arrivals from a Poisson process whose rate is its weight and whose seed is its hash.
    Each arrival is assigned to a random register, which keeps the shingle with the earliest arrival. A shingle is
    pruned once its arrival time exceeds that of every register of its text, which usually happens on the first arrival.
    """
    min_times = np.full((len(shingles.offsets) - 1, n_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = offsets_to_parent_indices(shingles.offsets)
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        n_new = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_PASS)
        draws = mix64(
            np.arange(n_drawn, n_drawn + n_new, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            + hashes
        )
        interarrival_times = -np.log(((draws >> 24) + 0.5) / 2**40)
        times = last_times + np.cumsum(interarrival_times, axis=0) / rates
        registers = text_indices * n_registers + (
            (draws & 0xFFFFFF) * np.uint64(n_registers) >> 24
        ).view(np.int64)
        np.minimum.at(min_times.ravel(), registers.ravel(), times.ravel())
        is_earliest = min_times.ravel()[registers] == times
        signatures.ravel()[registers[is_earliest]] = np.broadcast_to(
            hashes, is_earliest.shape
        )[is_earliest]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_indices])
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
        n_drawn += n_new
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per band of each signature. The band index is hashed into the key."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for band_row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + band_row)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x[j] / x[i], y[j] / y[i])``.

    This equals the standard Jaccard index if no shingle repeats. With shingles sorted by ``x / y``, the maximum
    is the second term up to ``i`` and the first term after it, so two cumulative sums give every denominator.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )
