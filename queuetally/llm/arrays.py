"""Hashing and segment-offset utilities for NumPy arrays. Results are deterministic across machines."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift in _doubling_shifts(window_size):
        combined = hashes[:-shift] * _MIX64_MULTIPLIERS[0]
        combined ^= combined >> 29
        combined += hashes[shift:]
        hashes = combined
    return mix64(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def shift_within_groups(
    values: np.ndarray, offsets: np.ndarray, fill_value: int, ahead: bool = False
) -> np.ndarray:
    """Lag values by one within each segment, or lead if ``ahead`` is set, padding with ``fill_value``."""
    shifted = np.roll(values, -1 if ahead else 1)
    boundary_indices = offsets[1:] - 1 if ahead else offsets[:-1]
    shifted[boundary_indices[np.diff(offsets) > 0]] = fill_value
    return shifted


def _doubling_shifts(window_size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``window_size`` by merging it with a shifted copy of itself."""
    return [
        min(1 << power, window_size - (1 << power))
        for power in range((window_size - 1).bit_length())
    ]
