"""Cache token ids so that each distinct piece of text is tokenized once per worker rather than once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from queuetally.llm.arrays import lengths_to_offsets
from queuetally.llm.texts import Texts, flatten_lists


class PieceCache:
    """Cache of the token ids that ``encode`` returns for pieces of text.

    When the cache exceeds ``capacity_bytes``, the newest half is evicted, since frequent pieces tend to appear early.
    """

    def __init__(
        self, encode: Callable[[Texts], pa.ListArray], capacity_bytes: int = 64 << 20
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, pieces: Texts, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``pieces``, and the per-text ``offsets`` converted from pieces to token ids."""
        dict_encoded = pieces.to_arrow().dictionary_encode()
        cache_indices = lookup_indices(self._pieces, dict_encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(Texts.of(new_pieces))]
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        ids, piece_offsets = flatten_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids, piece_offsets[offsets]


def split_in_chunks(
    texts: Texts, split: Callable[[Texts], tuple[Texts, np.ndarray]]
) -> tuple[Texts, np.ndarray]:
    """Apply ``split`` to ``texts`` in small chunks so that its intermediate arrays fit in the CPU cache."""
    pieces, counts = [], []
    for chunk_pieces, offsets in map(split, texts.chunks(1 << 18)):
        pieces.append(chunk_pieces.to_arrow())
        counts += np.diff(offsets).tolist()
    return Texts.of(pa.chunked_array(pieces, pa.large_binary())), lengths_to_offsets(
        counts
    )


def lookup_indices(known: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index in ``known`` of each of ``distinct_values``, or -1 if it is absent.

    The hash table is built on ``distinct_values``, which is expected to be the smaller side.
    """
    matches = pc.index_in(known, distinct_values).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(distinct_values), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a function that calls ``factory`` once per Python worker and caches the result.

    The result is stored in a broadcast variable, which a worker retains only between the tasks that use it.
    """
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create
