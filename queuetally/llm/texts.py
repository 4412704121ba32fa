"""A contiguous buffer for batches of strings, and Arrow UDF helpers for applying vectorised code to text columns."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from queuetally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
)

# Added to each row's size when chunking, which bounds the rows per chunk even when texts are short.
_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, values: pa.Array | pa.ChunkedArray | Sequence[str | bytes | None]
    ) -> "Texts":
        """Build from string or binary values. Strings are UTF-8 encoded and nulls become empty strings."""
        if not isinstance(values, (pa.Array, pa.ChunkedArray)):
            values = pa.array(values, pa.large_binary())
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        values = values.cast(pa.large_binary())
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        values = values.fill_null(b"") if values.null_count else values
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        content = self.data.tobytes()
        return (content[start:stop] for start, stop in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the strings."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, n_bytes: int) -> Iterator["Texts"]:
        """Yield consecutive chunks of about ``n_bytes``. Strings are never split, so a long one can exceed that."""
        cumulative_bytes = self.offsets[:-1] + _ROW_OVERHEAD_BYTES * np.arange(
            len(self)
        )
        for start, stop in pairwise(run_offsets(cumulative_bytes // n_bytes)):
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the substrings at the given byte ranges of ``data``, which may overlap."""
        return Texts(self.data[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def lowered(self) -> "Texts":
        """Return the strings with ASCII letters lowercased."""
        return Texts(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def words(
        self, dropped: np.ndarray | bool = False, breaks: np.ndarray | bool = False
    ) -> tuple["Texts", np.ndarray]:
        """Split the texts into words, returning the flattened words and per-text offsets into them.

        Splits on ASCII whitespace, on bytes in the ``dropped`` mask, and before bytes in the ``breaks`` mask.
        """
        in_word = ~((self.data == ord(" ")) | (self.data - ord("\t") < 5) | dropped)
        is_boundary = np.append(True, ~in_word)
        is_boundary[self.offsets] = True
        is_word_start = (is_boundary[:-1] | breaks) & in_word
        words = Texts(
            self.data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
        )
        return words, np.searchsorted(np.flatnonzero(is_word_start), self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string, computed by summing the hashes of its (position, byte) pairs."""
        positions = ranges(np.ones(len(self), np.int64), self.lengths).view(np.uint64)
        prefix_sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(
            mix64((positions << 8 | self.data) * GOLDEN_GAMMA), out=prefix_sums[1:]
        )
        return np.diff(prefix_sums[self.offsets])


def iter_text_chunks(
    batch: pa.RecordBatch, column: pa.Array, n_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield ``column`` in chunks of about ``n_bytes``, each paired with the matching slice of ``batch``."""
    for texts in Texts.of(column).chunks(n_bytes):
        yield batch[: len(texts)], texts
        batch = batch[len(texts) :]


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and per-list offsets into them. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def iter_list_chunks(
    batches: Iterator[pa.ListArray], n_values: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``flatten_lists`` output for consecutive chunks of about ``n_values`` values, never splitting a list."""
    for lists in batches:
        for start, stop in pairwise(
            run_offsets(flatten_lists(lists)[1][:-1] // n_values)
        ):
            yield flatten_lists(lists[start:stop])


def compute_text_columns(
    func: Callable[[Texts], Sequence],
    schema: str,
    text: Column | str = "text",
    chunk_bytes: int = 1 << 19,
) -> dict[str, Column]:
    """Compute the columns of ``schema`` in one pass over ``text`` and return them keyed by name.

    ``func`` receives about ``chunk_bytes`` of whole texts per call, which bounds its memory use
    regardless of the session's Arrow batch size. It must return one array per column.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in Texts.of(batch).chunks(chunk_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result = compute_columns(text_bytes(text))
    return {name: result[name] for name in struct.names}
