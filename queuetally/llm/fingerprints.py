"""Order-sensitive document fingerprints using Order MinHash (Marçais et al., 2019).

Each k-mer in a text is tagged with its occurrence index, so repeats are significant. Each hash function
selects the few k-mers with the smallest hashes, and these are hashed together as a tuple in their original
order. Texts within a small edit distance match on many tuples. Unlike with plain MinHash, texts that contain
the same passages in a different order do not.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from queuetally.llm.arrays import GOLDEN_GAMMA, ranges, run_offsets, mix64, rolling_hash
from queuetally.llm.texts import compute_text_columns

_HEX_DIGITS_PER_TUPLE = 8
_CELLS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash sketch with ``n_tuples`` tuples of ``tuple_size`` k-mers, each ``kmer_bytes`` bytes long."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    n_tuples: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.tuple_size < self.kmer_bytes:
            raise ValueError("tuple_size must be at least 1 and less than kmer_bytes")

    def of_text(self, text: bytes) -> str:
        """Return the fingerprint of ``text``: the concatenated tuple hashes, eight hex digits each."""
        # Pad both ends with a byte that never occurs in UTF-8, so even an empty text has enough k-mers for a tuple.
        padding = b"\xff" * (self.kmer_bytes - 1)
        kmers = (
            rolling_hash(
                np.frombuffer(padding + text + padding, np.uint8), self.kmer_bytes
            )
            >> 32
        )
        min_positions = np.sort(
            self._least_places(_hash_kmer_occurrences(kmers)), axis=0
        )
        tuple_hashes = np.arange(self.n_tuples, dtype=np.uint64)
        for positions in min_positions:
            tuple_hashes = mix64(tuple_hashes * GOLDEN_GAMMA + kmers[positions])
        return tuple_hashes.astype(">u4").tobytes().hex()

    def _least_places(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_size`` smallest keys under each hash function (an odd multiplier)."""
        multipliers = (
            mix64(
                np.arange(1, self.n_tuples + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        positions = np.empty((self.tuple_size, self.n_tuples), np.int64)
        chunk_size = max(_CELLS_PER_CHUNK // len(keys), 1)
        for start in range(0, self.n_tuples, chunk_size):
            hashes = multipliers[start : start + chunk_size, None] * keys
            for row in positions:
                min_indices = row[start : start + chunk_size] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_indices] = np.iinfo(np.uint32).max
        return positions


def compute_fingerprint(
    text: Column | str, sketch: OrderMinHash = OrderMinHash()
) -> Column:
    """Compute the fingerprint of a text column. Equal texts have equal fingerprints, and null is treated as empty."""
    columns = compute_text_columns(
        lambda texts: [[sketch.of_text(value) for value in texts]],
        "fingerprint string",
        text,
    )
    return columns["fingerprint"]


def add_fingerprints(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column with the same length for every text, including null, empty and very long ones.

    Rows are processed independently, regardless of ``doc_id``. Other columns pass through, an existing
    ``fingerprint`` is replaced, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", compute_fingerprint("text", sketch))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of tuples on which two fingerprints match, from 0 to 1."""
    left_hashes, right_hashes = (
        regexp_extract_all(column, lit("." * _HEX_DIGITS_PER_TUPLE), 0)
        for column in (left, right)
    )
    matches = array_remove(
        zip_with(left_hashes, right_hashes, lambda x, y: x == y), False
    )
    return size(matches) * _HEX_DIGITS_PER_TUPLE / length(left)


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each 32-bit k-mer combined with its zero-based occurrence index."""
    sorted_kmers = np.sort(kmers << 32 | np.arange(len(kmers), dtype=np.uint64))
    run_lengths = np.diff(run_offsets(sorted_kmers >> 32))
    occurrence_indices = ranges(np.zeros_like(run_lengths), run_lengths).view(np.uint64)
    keys = np.empty(len(kmers), np.uint32)
    keys[sorted_kmers.astype(np.uint32)] = mix64(
        sorted_kmers >> 32 << 32 | occurrence_indices
    )
    return keys
