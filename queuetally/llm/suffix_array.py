"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007), for one corpus shard."""

import numpy as np

from queuetally.llm.arrays import run_offsets

# A sort key packs seven 9-bit symbols; the ninth bit lets end-of-data sort before every byte value.
_QGRAM_BYTES = 7
_SUFFIXES_PER_CHUNK = 1 << 15


def build_suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each holds a pointer to its bucket. A bucket whose
    suffixes share ``offset`` bytes is refined by sorting them on the pointers ``offset`` bytes further on.
    Pointers are updated in place, so later buckets in a pass benefit from earlier refinements.
    """
    size = len(data)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_QGRAM_BYTES, np.int64)]
    )
    qgrams = np.zeros(size, np.int64)
    for i in range(_QGRAM_BYTES):
        qgrams = qgrams << 9 | symbols[i : i + size]
    order = np.arange(size)
    pointers = np.zeros(size + 1, np.int64)
    tied_slots = _refine_buckets(order, pointers, np.arange(size), qgrams)
    offset = _QGRAM_BYTES
    while len(tied_slots) and offset < (depth or size):
        bucket_starts = run_offsets(pointers[order[tied_slots]])[:-1]
        split_points = bucket_starts[
            run_offsets(bucket_starts // _SUFFIXES_PER_CHUNK)[1:-1]
        ]
        remaining = []
        for slots in np.split(tied_slots, split_points):
            suffixes = order[slots]
            keys = (
                pointers[suffixes] << 32 | pointers[np.minimum(suffixes + offset, size)]
            )
            remaining.append(_refine_buckets(order, pointers, slots, keys))
        tied_slots = np.concatenate(remaining)
        offset = offset * 2
    return order


def find_equal_prefix_groups(
    data: np.ndarray, sorted_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of the groups of sorted suffixes sharing a ``length``-byte prefix; none may be shorter."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_boundary = np.ones(len(sorted_starts) + 1, bool)
    for chunk_start in range(0, len(sorted_starts), _SUFFIXES_PER_CHUNK):
        chunk = prefixes[
            sorted_starts[chunk_start : chunk_start + _SUFFIXES_PER_CHUNK + 1]
        ]
        is_boundary[chunk_start + 1 : chunk_start + len(chunk)] = (
            chunk[1:] != chunk[:-1]
        )
    return np.flatnonzero(is_boundary)


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in ``slots`` by ``keys``, update their bucket pointers, and return the slots still tied."""
    sort_idx = np.argsort(keys)
    suffixes = order[slots] = order[slots[sort_idx]]
    bucket_offsets = run_offsets(keys[sort_idx])
    sizes = np.diff(bucket_offsets)
    pointers[suffixes] = np.repeat(slots[bucket_offsets[:-1]] + 1, sizes)
    return slots[np.repeat(sizes > 1, sizes)]
