"""Byte-level BPE encoding and lossless decoding from a token rank file. No operation requires a shuffle."""

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from queuetally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    shift_within_groups,
)
from queuetally.llm.piece_cache import PieceCache, cache_per_worker, split_in_chunks
from queuetally.llm.pretokenize import Pretokenizer
from queuetally.llm.texts import (
    Texts,
    list_array,
    iter_list_chunks,
    compute_text_columns,
)

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in the piece length, so longer pieces use the heap-based algorithm.
_MAX_VECTORIZED_PIECE_BYTES = 64
_CHUNK_BYTES = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


class PairMerger:
    """Encodes pieces as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = _build_token_lookup(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged_ids = np.array([*merges.values(), _NO_MERGE], np.int32)

    def __call__(self, pieces: Texts) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be non-empty; those in the vocabulary are never split."""
        strings = pieces.to_arrow()
        vocab_ids = pc.index_in(strings, self._tokens).fill_null(-1).to_numpy()
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (pieces.lengths <= _MAX_VECTORIZED_PIECE_BYTES)
        )
        results += self._merge_in_step(
            short_indices, Texts.of(strings.take(short_indices))
        )
        for index in np.flatnonzero(
            (vocab_ids < 0) & (pieces.lengths > _MAX_VECTORIZED_PIECE_BYTES)
        ):
            token_ids = self._merge_from_heap(strings[index].as_py())
            results.append(
                (np.full(len(token_ids), index), np.array(token_ids, np.int32))
            )
        indices, ids = map(np.concatenate, zip(*results))
        return list_array(
            ids[np.argsort(indices, kind="stable")],
            lengths_to_offsets(np.bincount(indices)),
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged_ids[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_in_step(
        self, indices: np.ndarray, pieces: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge to every piece per iteration, yielding piece indices and token ids as pieces finish."""
        ids = self._byte_ids.take(pieces.data)
        lengths = pieces.lengths
        pair_ranks = self._merged(
            ids, shift_within_groups(ids, pieces.offsets, _NO_MERGE, ahead=True)
        )
        while len(indices):
            offsets = lengths_to_offsets(lengths)
            pair_ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(pair_ranks, offsets[:-1])
            parents = offsets_to_parent_indices(offsets)
            active = min_ranks != _NO_MERGE
            keep = active[parents]
            yield indices[parents[~keep]], ids[~keep]
            left = np.flatnonzero(keep & (pair_ranks == min_ranks[parents]))
            left = left[run_offsets(parents[left])[:-1]]
            ids[left], keep[left + 1] = pair_ranks[left], False
            left = np.cumsum(keep)[left] - 1
            ids = ids[keep]
            pair_ranks = pair_ranks[keep]
            indices = indices[active]
            lengths = lengths[active] - 1
            changed = np.concatenate([left - 1, left])
            pair_ranks[changed] = self._merged(
                ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)]
            )

    def _merge_from_heap(self, piece: bytes) -> list[int]:
        stop_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        heap = []

        def push_candidate(mid: int) -> None:
            if (
                0 < mid < len(piece)
                and (merged := piece[start_by_stop[mid] : stop_by_start[mid]])
                in self._ranks
            ):
                heapq.heappush(
                    heap,
                    (self._ranks[merged], start_by_stop[mid], mid, stop_by_start[mid]),
                )

        for mid in range(len(piece)):
            push_candidate(mid)
        while heap:
            _, start, mid, stop = heapq.heappop(heap)
            if stop_by_start.get(start) == mid and stop_by_start[mid] == stop:
                del stop_by_start[mid], start_by_stop[mid]
                stop_by_start[start], start_by_stop[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return [self._ranks[piece[start:stop]] for start, stop in stop_by_start.items()]


class BpeEncoder:
    """Pretokenizes texts into pieces and caches the BPE encoding of each distinct piece."""

    def __init__(self, pretokenizer: Pretokenizer, ranks: dict[bytes, int]) -> None:
        self._pretokenizer = pretokenizer
        self._cache = PieceCache(PairMerger(ranks), capacity_bytes=24 << 20)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text."""
        return list_array(
            *self._cache.encode(*split_in_chunks(texts, self._pretokenizer.split))
        )


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a ``token_ids`` column. Special-token strings are encoded as ordinary text.

    Null or empty texts produce no tokens, and there is no limit on text or word length. Rows are encoded
    independently, regardless of ``doc_id``. Other columns pass through, an existing ``token_ids`` is replaced, and
    empty input produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(BpeEncoder, Pretokenizer(), ranks)
    )
    return docs.withColumns(
        compute_text_columns(
            lambda texts: [get_encoder().encode(texts)],
            "token_ids array<int>",
            chunk_bytes=_CHUNK_BYTES,
        )
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    compute_fn: Callable[[Texts, pa.ListArray, Texts], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``compute_fn`` from a batch of texts, token ids and decoded texts.

    Unlike ``encode_texts`` followed by ``decode``, this uses a single Python worker per task and therefore half the
    memory. Edge cases are handled as in ``encode_texts``.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(BpeEncoder, Pretokenizer(), ranks)
    )
    vocab = _build_token_lookup(ranks)

    def round_trip(texts: Texts) -> Sequence:
        ids = get_encoder().encode(texts)
        return compute_fn(
            texts, ids, Texts.of(pa.concat_arrays(_decode_batches(vocab, [ids])))
        )

    return docs.withColumns(
        compute_text_columns(round_trip, schema, chunk_bytes=_CHUNK_BYTES)
    )


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode arrays of token ids to bytes. A null array decodes to empty bytes; an unknown id raises an error."""
    vocab = _build_token_lookup(ranks)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _decode_batches(vocab, batches)

    return decode_ids(ids)


def token_byte_offsets(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Return the starting byte offset of each token, for mapping a slice of token ids back to its span of text."""
    vocab = _build_token_lookup(ranks)

    @arrow_udf("array<int>")
    def locate_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_bytes, offsets in _lookup_token_bytes(vocab, batches):
            starts = (
                token_bytes.offsets[:-1]
                - token_bytes.offsets[offsets][offsets_to_parent_indices(offsets)]
            )
            yield list_array(starts.astype(np.int32), offsets)

    return locate_ids(ids)


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    token_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [token_by_id.get(token_id) for token_id in range(max(token_by_id) + 1)],
        pa.large_binary(),
    )


def _decode_batches(
    vocab: pa.Array, batches: Iterable[pa.ListArray]
) -> Iterator[pa.Array]:
    for token_bytes, offsets in _lookup_token_bytes(vocab, batches):
        yield Texts(token_bytes.data, token_bytes.offsets[offsets]).to_arrow().cast(
            pa.binary()
        )


def _lookup_token_bytes(
    vocab: pa.Array, batches: Iterable[pa.ListArray]
) -> Iterator[tuple[Texts, np.ndarray]]:
    """Yield the bytes of each token and the list offsets, one chunk of id lists at a time."""
    for ids, offsets in iter_list_chunks(batches):
        token_bytes = vocab.take(ids)
        if token_bytes.null_count:
            raise ValueError("an id is no token of this vocabulary")
        yield Texts.of(token_bytes), offsets
