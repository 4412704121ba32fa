"""Byte frequencies per context, and the per-bit log odds derived from them.

An event is a (context, byte) pair packed into one integer: a 56-bit context hash followed by the byte. Only observed
events are stored. When sorted, events with the same context are contiguous, as are those within a context whose bytes
share a bit prefix.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from queuetally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, run_offsets, mix64

QUANT_STEPS_PER_NAT = 16
_PRIOR_COUNT = 0.4
# Log odds are clipped at -127, so this sentinel is never a valid value.
_COLLISION_FLAG = np.uint64(0x80)
# Counts are merged in key ranges of roughly _PROBE_STRIDE ** 2 events.
_PROBE_STRIDE = 256


class Counts(NamedTuple):
    """Distinct events in ascending order, with their occurrence counts."""

    events: np.ndarray = np.zeros(0, np.uint64)
    counts: np.ndarray = np.zeros(0, np.int64)

    @classmethod
    def of(cls, events: np.ndarray) -> "Counts":
        """Count events given in any order."""
        return cls.of_sorted(np.sort(events))

    @classmethod
    def of_sorted(cls, events: np.ndarray) -> "Counts":
        """Count events that are already sorted in ascending order."""
        offsets = run_offsets(events)
        return cls(events[offsets[:-1]], np.diff(offsets))

    @classmethod
    def sum(cls, parts: Iterable["Counts"]) -> "Counts":
        """Sum the counts in ``parts``, merging one key range at a time to keep intermediate arrays small."""
        parts = [part for part in parts if len(part.events)]
        if len(parts) < 2:
            return parts[0] if parts else cls()
        bounds = np.sort(
            np.concatenate(
                [part.events[_PROBE_STRIDE::_PROBE_STRIDE] for part in parts]
            )
        )[_PROBE_STRIDE::_PROBE_STRIDE]
        merged = map(cls._merge, zip(*(part._split(bounds) for part in parts)))
        return cls(*map(np.concatenate, zip(*merged)))

    def _split(self, bounds: np.ndarray) -> Iterator["Counts"]:
        return map(
            self.select,
            starmap(slice, pairwise([0, *np.searchsorted(self.events, bounds), None])),
        )

    @classmethod
    def _merge(cls, parts: Iterable["Counts"]) -> "Counts":
        events, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(events, kind="stable")
        events = events[order]
        starts = run_offsets(events)[:-1]
        if len(starts) == len(events):
            return cls(events, counts[order])
        return cls(events[starts], np.add.reduceat(counts[order], starts))

    def select(self, indexer: np.ndarray | slice) -> "Counts":
        """Return the events and counts selected by a mask, index array or slice."""
        return Counts(self.events[indexer], self.counts[indexer])

    def context_totals(self) -> np.ndarray:
        """Return the total count of each event's context."""
        offsets = run_offsets(self.events >> 8)
        return np.repeat(
            np.diff(lengths_to_offsets(self.counts)[offsets]), np.diff(offsets)
        )


class ContextPredictors:
    """Predicts event log odds from the complete counts of a set of contexts. Unseen contexts get even odds per bit."""

    def __init__(self, counts: Counts) -> None:
        self._events = counts.events
        self._before = lengths_to_offsets(counts.counts)
        self._log_odds = self._work_out(counts.events)

    def mark(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmap of the stored events that appear in ``events``, and the unmatched ``events``."""
        mask = np.zeros(len(self._events), bool)
        if len(mask):
            indices = np.searchsorted(self._events, events)
            is_matched = self._events.take(indices, mode="clip") == events
            mask[indices[is_matched]], events = True, events[~is_matched]
        return np.packbits(mask), events

    def marked(self, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the events selected by a bitmap from ``mark``, and their log odds."""
        indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        return self._events[indices], self._log_odds[indices]

    def log_odds(self, events: np.ndarray) -> np.ndarray:
        """Return the log odds in favour of each event's eight bits, packed as signed bytes into one integer."""
        if not len(self._events):
            return np.zeros(len(events), np.uint64)
        indices = np.searchsorted(self._events, events)
        log_odds = self._log_odds.take(indices, mode="clip")
        unseen = np.flatnonzero(self._events.take(indices, mode="clip") != events)
        log_odds[unseen] = self._work_out(events[unseen])
        return log_odds

    def _work_out(self, events: np.ndarray, chunk_size: int = 1 << 14) -> np.ndarray:
        log_odds = np.empty((len(events), 8), np.int8)
        suffix_masks = 0xFF >> np.arange(9, dtype=np.uint64)[:, None]
        for start in range(0, len(events), chunk_size):
            chunk = events[start : start + chunk_size]
            # Row n counts the bytes in the same context that share an n-bit prefix with the event's byte.
            prefix_counts = self._before[
                np.searchsorted(self._events, chunk | suffix_masks, "right")
            ]
            prefix_counts -= self._before[
                np.searchsorted(self._events, chunk & ~suffix_masks)
            ]
            odds = (prefix_counts[1:] + _PRIOR_COUNT) / (
                prefix_counts[:-1] - prefix_counts[1:] + _PRIOR_COUNT
            )
            log_odds[start : start + chunk_size] = (
                np.rint(np.log(odds) * QUANT_STEPS_PER_NAT).clip(-127, 127).T
            )
        return log_odds.view(np.uint64).ravel()


class LogOddsTable:
    """Hash table from distinct ``events`` to their ``log_odds``, for fast random access.

    Lookups are valid only for the events it was built with. Colliding events all move to a smaller overflow table with
    a different hash function, so each retains its own value.
    """

    def __init__(
        self, events: np.ndarray, log_odds: np.ndarray, level: int = 1
    ) -> None:
        n_bits = (3 * len(events) + 1).bit_length()
        self._multiplier = mix64(np.uint64([level]) * GOLDEN_GAMMA)[0] | 1
        self._shift = 64 - n_bits
        self._table, slots = np.zeros(1 << n_bits, np.uint64), self._cells(events)
        self._table[slots] = log_odds
        self._table[slots[self._table[slots] != log_odds]] = _COLLISION_FLAG
        collisions = np.flatnonzero(self._table[slots] == _COLLISION_FLAG)
        self._next = (
            LogOddsTable(events[collisions], log_odds[collisions], level + 1)
            if len(collisions)
            else None
        )

    def log_odds(self, events: np.ndarray) -> np.ndarray:
        """Look up the stored log odds of each event."""
        log_odds = self._table.take(self._cells(events), mode="clip")
        if len(collisions := np.flatnonzero(log_odds == _COLLISION_FLAG)):
            log_odds[collisions] = self._next.log_odds(events[collisions])
        return log_odds

    def _cells(self, events: np.ndarray) -> np.ndarray:
        slots = events * self._multiplier
        slots >>= self._shift
        return slots.view(np.int64)
