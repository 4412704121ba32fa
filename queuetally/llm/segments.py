"""Minimizer-based text segmentation, which gives equal byte windows the same partition key across a corpus.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Equal windows therefore
have equal anchors. Consecutive windows usually share an anchor, and together form a *segment*. Hashes are
only used to route segments, so a collision adds a little work but never changes a result.
"""

from typing import NamedTuple

import numpy as np

from queuetally.llm.arrays import run_offsets, rolling_hash, rolling_min
from queuetally.llm.texts import Texts

# The high bits of a minimum hash are mostly zero, so anchors keep the low bits.
_ANCHOR_MASK = (1 << 48) - 1
_PERIODIC_STRIDE = 256


class Segments(NamedTuple):
    """Runs of ``size`` consecutive windows that share ``anchor``, starting at byte ``start`` of text index ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


def find_segments(texts: Texts, window: int, anchor_bytes: int) -> Segments:
    """Assign every window that lies within a single text to exactly one segment of bounded length.

    If two windows are equal, their anchor appears in at least two segments, even when the windows overlap.
    """
    if len(texts.data) < window:
        return Segments(*np.zeros((4, 0), np.int64))
    hashes = rolling_hash(texts.data, anchor_bytes)
    minimizers = rolling_min(hashes, window - anchor_bytes + 1)
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    has_full_window = texts.lengths >= window
    is_boundary[texts.offsets[:-1][has_full_window]] = True
    is_boundary[texts.offsets[1:][has_full_window] - window + 1] = True
    is_boundary[
        _find_periodic_boundaries(is_boundary, hashes[: len(minimizers)] == minimizers)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    return Segments(
        text_idx,
        start - texts.offsets[text_idx],
        stop - start,
        (minimizers[start] & _ANCHOR_MASK).astype(np.int64),
    )


def _find_periodic_boundaries(
    is_boundary: np.ndarray, starts_with_anchor: np.ndarray
) -> np.ndarray:
    """Return the first position in each stride where the anchor leaves the window and an equal hash replaces it."""
    transitions = np.flatnonzero(starts_with_anchor & ~is_boundary[1:]) + 1
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[np.searchsorted(boundaries, transitions) - 1]
    return transitions[
        run_offsets(transitions - (transitions - run_starts) % _PERIODIC_STRIDE)[:-1]
    ]
