"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each bit is predicted from several contexts: the preceding bytes and the current word prefix. The predictors
are corpus counts, which are additive and can be aggregated in parallel. Their log odds are mixed using a
weight set gated on the position within the word and the byte, and an adaptive probability map then refines
the result. The weights and the map are trained online as a text is read. They are reset for each text, so
its score does not depend on which other texts are in the same task.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from queuetally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, run_offsets
from queuetally.llm.context_counts import (
    QUANT_STEPS_PER_NAT,
    Counts,
    LogOddsTable,
    ContextPredictors,
)
from queuetally.llm.texts import Texts

_CONTEXT_ORDERS = (2, 4)
_N_CONTEXTS = len(_CONTEXT_ORDERS) + 1

# This byte never occurs in UTF-8. It pads the history before a text and is predicted as the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_HISTORY_BYTES = 8

_INITIAL_WEIGHTS = (0.15, 0.3, 0.6)
_GATE_BY_WORD_LENGTH = (0, 1, 1, 2, 2, 2, 3, 3, 3)
_MIXER_RATE, _MAP_RATE = 0.004, 0.002
# The mixed log odds are quantized to these levels, so the map and the loss are computed only once per level.
_LEVELS_PER_NAT, _TOP_LEVEL = 8, 95
_QUANT_LEVELS = np.arange(-_TOP_LEVEL, _TOP_LEVEL + 1)
_LOG_ODDS_BY_LEVEL = (
    (_QUANT_LEVELS + np.sign(_QUANT_LEVELS) / 2) / _LEVELS_PER_NAT
).astype(np.float32)
# The map has one gain per whole nat of log odds, regardless of sign.
_GAIN_INDEX_BY_LEVEL = np.abs(_QUANT_LEVELS) // _LEVELS_PER_NAT
_GAIN_LEVEL_MASK = np.eye(_GAIN_INDEX_BY_LEVEL.max() + 1, dtype=np.float32)[
    :, _GAIN_INDEX_BY_LEVEL
]
_BYTES_PER_UPDATE = 256
# Run extra updates at these early byte offsets so that the model also adapts to short texts.
_WARMUP_UPDATE_POSITIONS = (1, 2, 4, 8, 16, 32, 64, 128)
_TEXTS_PER_BATCH = 64
# Small steps allow memory reuse; allocating new memory can cost more than the sort.
_BYTES_PER_COUNTING_STEP = 1 << 19
# Hashing makes several passes, which are fastest on chunks that fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 15
_CHUNKS_PER_MERGE = 32


class _Stream(NamedTuple):
    """Texts joined by boundary bytes, with their start offsets and the word prefix length (at most 8) at each byte."""

    data: np.ndarray
    word_length: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Stream":
        boundary = bytes([_BOUNDARY_BYTE] * _HISTORY_BYTES)
        data = np.frombuffer(
            boundary.join([b"", *texts, bytes(_BYTES_PER_UPDATE)]), np.uint8
        )
        is_word_byte = (data > ord(" ")) & (data != _BOUNDARY_BYTE)
        in_word = np.ones(len(data) - _HISTORY_BYTES, bool)
        word_length = np.zeros(len(data), np.uint8)
        for lag in range(1, _HISTORY_BYTES + 1):
            in_word &= is_word_byte[_HISTORY_BYTES - lag : -lag]
            word_length[_HISTORY_BYTES:] += in_word.view(np.uint8)
        return cls(
            data,
            word_length,
            lengths_to_offsets(texts.lengths + _HISTORY_BYTES)[:-1] + _HISTORY_BYTES,
        )

    def blocks(
        self, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte, its packed 8-byte history and its word length for ``size`` positions from each start."""

        def gather_windows(values: np.ndarray, dtype: str, lag: int = 0) -> np.ndarray:
            return np.ndarray(
                (len(values) - size - lag + 1, size), dtype, values, strides=(1, 1)
            )[starts - lag]

        return (
            gather_windows(self.data, "u1"),
            gather_windows(self.data, "<u8", _HISTORY_BYTES),
            gather_windows(self.word_length, "u1"),
        )


def _fill_events(
    events: np.ndarray, byte: np.ndarray, history: np.ndarray, order: int | np.ndarray
) -> np.ndarray:
    """Fill ``events`` in place for one context type. ``order`` is a fixed order or an array of word prefix lengths."""
    np.right_shift(history, 8 * (_HISTORY_BYTES - order), out=events)
    if isinstance(order, int):
        # Tag the context with its order. Words never contain a byte this low, so context types stay distinct.
        events |= order << 56
    events *= GOLDEN_GAMMA
    events.view(np.uint8)[..., ::8] = byte
    return events


def _events(
    byte: np.ndarray, history: np.ndarray, word_length: np.ndarray
) -> np.ndarray:
    """Return the events for the given bytes, indexed by context type and position."""
    events = np.empty((_N_CONTEXTS, *byte.shape), "<u8")
    for context_events, order in zip(events, (*_CONTEXT_ORDERS, word_length)):
        _fill_events(context_events, byte, history, order)
    return events


def count_events(texts: Texts) -> Counts:
    """Count every byte of ``texts``, including each end-of-text marker, in each of its contexts.

    The longest fixed-order context contains the shorter ones, so only the longest n-grams are counted per position.
    Each distinct n-gram is then hashed once per order.
    """
    word_counts, ngram_counts = [], []
    for chunk_words, chunk_ngrams in chain.from_iterable(
        map(_count_chunks, texts.chunks(_BYTES_PER_COUNTING_STEP))
    ):
        word_counts.append(chunk_words)
        ngram_counts.append(chunk_ngrams)
        if len(word_counts) > _CHUNKS_PER_MERGE:
            word_counts, ngram_counts = [Counts.sum(word_counts)], [
                Counts.sum(ngram_counts)
            ]
    word_counts, ngram_counts = Counts.sum(word_counts), Counts.sum(ngram_counts)
    return Counts.sum(
        [
            word_counts,
            *(
                _count_events_for_order(ngram_counts, order)
                for order in _CONTEXT_ORDERS
            ),
        ]
    )


def _count_chunks(texts: Texts) -> Iterator[tuple[Counts, Counts]]:
    """Yield the word-context event counts and the n-gram counts for each chunk of bytes."""
    stream = _Stream.of(texts)
    data_end = len(stream.data) - _BYTES_PER_UPDATE
    padding = (
        (stream.starts + texts.lengths)[:, None] + np.arange(1, _HISTORY_BYTES)
    ).ravel()
    scratch = np.empty(min(data_end, _BYTES_PER_COUNTING_STEP), "<u8")
    for start, stop in pairwise(
        [*range(_HISTORY_BYTES, data_end, _BYTES_PER_COUNTING_STEP), data_end]
    ):
        keys = scratch[: stop - start]
        skip_indices = padding[(padding >= start) & (padding < stop)] - start
        history = np.ndarray(
            len(keys) + 1, "<u8", stream.data, start - _HISTORY_BYTES, strides=(1,)
        )
        columns = (
            keys,
            stream.data[start:stop],
            history[:-1],
            stream.word_length[start:stop],
        )
        for offset in range(0, len(keys), _HASH_CHUNK_BYTES):
            _fill_events(
                *(column[offset : offset + _HASH_CHUNK_BYTES] for column in columns)
            )
        word_counts = _count_keys_in_place(keys, skip_indices)
        yield word_counts, _count_keys_in_place(
            np.bitwise_and(
                history[1:], _history_mask(max(_CONTEXT_ORDERS) + 1), out=keys
            ),
            skip_indices,
        )


def _history_mask(n_bytes: int) -> int:
    """Return a mask for the most recent ``n_bytes`` of a packed history, which are its most significant bytes."""
    return (1 << 8 * n_bytes) - 1 << 8 * (_HISTORY_BYTES - n_bytes)


def _count_keys_in_place(keys: np.ndarray, skip_indices: np.ndarray) -> Counts:
    """Sort ``keys`` in place and count them. Those at ``skip_indices`` are overwritten to sort last and excluded."""
    keys[skip_indices] = np.iinfo(keys.dtype).max
    keys.sort()
    return Counts.of_sorted(keys[: len(keys) - len(skip_indices)])


def _count_events_for_order(ngram_counts: Counts, order: int) -> Counts:
    """Aggregate n-gram counts into events of a fixed ``order``. N-grams that share a suffix must be contiguous."""
    starts = run_offsets(ngram_counts.events & _history_mask(order + 1))[:-1]
    ngrams = ngram_counts.events[starts]
    events = _fill_events(np.empty_like(ngrams), ngrams >> 56, ngrams << 8, order)
    return Counts(events, np.add.reduceat(ngram_counts.counts, starts)).select(
        np.argsort(events)
    )


def compute_code_lengths(
    texts: Texts, table: ContextPredictors | LogOddsTable
) -> np.ndarray:
    """Return each text's code length in bits, including its end-of-text marker, using the log odds in ``table``."""
    strings = texts.to_arrow()
    lengths = texts.lengths + 1
    longest_first = np.argsort(-lengths)
    loss_nats = np.zeros(len(texts))
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        indices = longest_first[start : start + _TEXTS_PER_BATCH]
        loss_nats[indices] = _compute_batch_loss(
            _Stream.of(Texts.of(strings.take(indices))), lengths[indices], table
        )
    return loss_nats / np.log(2)


def _compute_batch_loss(
    stream: _Stream, lengths: np.ndarray, table: ContextPredictors | LogOddsTable
) -> np.ndarray:
    """Return the loss in nats of texts sorted by descending length. Each block is scored before it is trained on."""
    gate_by_length = np.array(_GATE_BY_WORD_LENGTH)
    n_gates = max(_GATE_BY_WORD_LENGTH) + 1
    gate_one_hot = np.eye(n_gates, dtype=np.float32)[gate_by_length]
    weights = np.tile(
        np.float32(_INITIAL_WEIGHTS).reshape(-1, 1, 1, 1), (1, len(lengths), n_gates, 8)
    )
    gains = np.ones((len(lengths), 1, len(_GAIN_LEVEL_MASK)), np.float32)
    loss_nats = np.zeros(len(lengths))
    update_offsets = [
        0,
        *_WARMUP_UPDATE_POSITIONS,
        *range(_BYTES_PER_UPDATE, lengths[0] + _BYTES_PER_UPDATE, _BYTES_PER_UPDATE),
    ]
    for start, stop in pairwise(update_offsets):
        if start >= lengths[0]:
            break
        n_active = np.count_nonzero(lengths > start)
        weights = weights[:, :n_active]
        gains = gains[:n_active]
        text_indices = np.arange(n_active, dtype=np.int32)[:, None]
        byte, history, word_length = stream.blocks(
            stream.starts[:n_active] + start, stop - start
        )
        # Log odds are in favour of the observed bit, so the error is always 1 minus its probability.
        log_odds = table.log_odds(_events(byte, history, word_length).ravel())
        inputs = (
            log_odds.view(np.int8)
            .reshape(_N_CONTEXTS, n_active, -1, 8)
            .astype(np.float32)
        )
        weight_sets = weights.reshape(_N_CONTEXTS, -1, 8) * (
            _LEVELS_PER_NAT / QUANT_STEPS_PER_NAT
        )
        weighted = weight_sets.take(
            gate_by_length.take(word_length) + text_indices * n_gates, axis=1
        )
        weighted *= inputs
        mixed = reduce(operator.iadd, weighted)
        levels = (
            mixed.clip(-_TOP_LEVEL, _TOP_LEVEL, out=mixed)
            .astype(np.int32)
            .reshape(n_active, -1)
        )
        levels += text_indices * len(_QUANT_LEVELS) + _TOP_LEVEL
        padding_bin = n_active * len(_QUANT_LEVELS)
        for text_index in range(np.count_nonzero(lengths >= stop), n_active):
            levels[text_index, 8 * (lengths[text_index] - start) :] = padding_bin
        levels = levels.ravel().astype(np.intp)
        bit_counts = (
            np.bincount(levels, minlength=padding_bin)[:padding_bin]
            .astype(np.float32)
            .reshape(n_active, 1, -1)
        )
        odds_against = np.exp(
            -_LOG_ODDS_BY_LEVEL * gains.take(_GAIN_INDEX_BY_LEVEL, axis=2)
        )
        loss_nats[:n_active] += (bit_counts * np.log(1 + odds_against)).sum(axis=(1, 2))

        # Scale the clipping threshold by block length, so shorter blocks make smaller weight and gain updates.
        max_update = 0.1 * (stop - start) / _BYTES_PER_UPDATE
        errors = odds_against / (1 + odds_against)
        inputs *= errors.take(levels, mode="clip").reshape(n_active, -1, 8)
        neg_gradients = gate_one_hot.take(word_length, axis=0).mT @ inputs
        weights = weights + (_MIXER_RATE / QUANT_STEPS_PER_NAT * neg_gradients).clip(
            -max_update, max_update
        )
        neg_gradients = (bit_counts * errors * _LOG_ODDS_BY_LEVEL) @ _GAIN_LEVEL_MASK.T
        gains = (
            gains + (_MAP_RATE * neg_gradients).clip(-max_update, max_update)
        ).clip(0.25, 2)
    return loss_nats
