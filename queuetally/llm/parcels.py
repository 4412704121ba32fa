"""Pack small records into compressed per-shard payloads, which are much cheaper to shuffle than one row per record."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from queuetally.llm.arrays import run_offsets
from queuetally.llm.texts import Texts

SHARD_PAYLOAD_SCHEMA = "shard long, records binary, content binary"


def pack_by_shard(
    records: np.ndarray, shards: np.ndarray, content: Texts | None = None
) -> pa.RecordBatch:
    """Return one payload row per shard, holding its ``records`` and their ``content`` strings in input order."""
    order = np.argsort(shards, kind="stable")
    shard_offsets = run_offsets(shards[order])
    # Transpose into byte planes (all first bytes, then all second bytes, ...), which compress better than whole records.
    byte_planes = records[order].view(np.uint8).reshape(-1, records.itemsize).T
    packed_records = [
        byte_planes[:, start:end].tobytes() for start, end in pairwise(shard_offsets)
    ]
    packed_content = [None] * len(packed_records)
    if content is not None:
        content = Texts.of(content.to_arrow().take(order))
        packed_content = map(
            zstandard.ZstdCompressor().compress,
            Texts(content.data, content.offsets[shard_offsets]),
        )
    columns = [
        shards[order[shard_offsets[:-1]]],
        pa.array(packed_records, pa.binary()),
        pa.array(packed_content, pa.binary()),
    ]
    return pa.record_batch(columns, ["shard", "records", "content"])


def unpack_records(payloads: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of all ``payloads`` into one array."""
    byte_planes = [
        np.frombuffer(packed, np.uint8).reshape(record_dtype.itemsize, -1)
        for packed in Texts.of(payloads["records"])
    ]
    return np.concatenate([planes.T.ravel() for planes in byte_planes]).view(
        record_dtype
    )


def unpack_content(payloads: pa.Table) -> np.ndarray:
    """Decompress the content strings of all ``payloads`` into one byte array, in record order."""
    return np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, Texts.of(payloads["content"]))
        ),
        np.uint8,
    )
