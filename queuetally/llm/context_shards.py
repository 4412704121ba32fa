"""Sharded context counts for a corpus, and the distributed lookup that joins them to the texts being scored.

The most frequent contexts are broadcast to every task. For the rest, each block of texts sends its distinct events to
the shards that hold their contexts and receives their log odds. A bitmap of the block's common events is shuffled along
with these requests, so its events are extracted only once. Arrays are shuffled compressed, one row per block and shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, length, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from queuetally.llm.arrays import lengths_to_offsets
from queuetally.llm.context_counts import Counts, LogOddsTable, ContextPredictors
from queuetally.llm.context_mixing import count_events
from queuetally.llm.corpus import get_shuffle_partitions
from queuetally.llm.texts import Texts, list_array, text_bytes, iter_text_chunks
from queuetally.workspace import materialize

_COUNTS_SCHEMA = "shard long, events binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "shard long, events binary, block long, log_odds binary"
_TEXT_BYTES_PER_SHARD = 8 << 20
_BLOCK_BYTES = 8 << 20
# A task flushes its partial counts once it has buffered this many events.
_MAX_BUFFERED_EVENTS = 1 << 21


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: ``stored`` holds all counts, one row per shard, and ``common`` caches the frequent contexts."""

    common: Counts
    stored: DataFrame
    n_shards: int


def fit_context_mixing(
    training_df: DataFrame, max_common: int = 1 << 20
) -> ContextModel:
    """Count every byte in each of its contexts. ``max_common`` caps the in-memory events and does not affect scores.

    The number of shards scales with the corpus, which keeps the shard size bounded.
    """
    texts_df = training_df.select(text_bytes().alias("text"))
    n_bytes = texts_df.agg(F.sum(length("text") + 1)).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(training_df.sparkSession),
        -(-n_bytes // _TEXT_BYTES_PER_SHARD),
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition_events, n_shards), _COUNTS_SCHEMA
    )
    counts_df = materialize(
        partial_counts_df.groupBy("shard").applyInArrow(
            _merge_shard_counts, _COUNTS_SCHEMA
        )
    )
    # The histogram is safe to collect: n occurrences have fewer than sqrt(2n) distinct totals.
    histogram = (
        counts_df.mapInArrow(_compute_count_histograms, "total long, n_events long")
        .groupBy("total")
        .sum("n_events")
        .toArrow()
    )
    totals, n_events = (
        column.to_numpy()
        for column in histogram.sort_by([("total", "descending")]).columns
    )
    highest_rare = int(totals[np.cumsum(n_events) > max_common].max(initial=0))
    common_counts = counts_df.mapInArrow(
        partial(_filter_common_contexts, highest_rare), _COUNTS_SCHEMA
    ).toArrow()
    return ContextModel(
        Counts.sum(map(_unpack_counts, common_counts.to_pylist())), counts_df, n_shards
    )


def map_with_log_odds(
    docs: DataFrame,
    model: ContextModel,
    compute_fn: Callable[[Texts, LogOddsTable], Sequence],
    schema: str,
) -> DataFrame:
    """Return ``doc_id`` and the columns in ``schema`` for each input row.

    ``compute_fn`` receives a block of complete, lowercased texts and the log odds of all their events, and returns one
    array per column.
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        ContextPredictors(model.common)
    )
    n_shards = model.n_shards
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            bitmap, rare_events = common_broadcast.value.mark(
                count_events(_unpack_texts(block)).events
            )
            requests = [
                {"shard": shard, "events": _pack_events(rare_events[span])}
                for shard, span in _split_by_shard(rare_events, n_shards)
            ]
            # Give each bitmap its own negative shard id to avoid skewing them all into one task.
            requests.append({"shard": -1 - block["block"], "events": _compress(bitmap)})
            yield pa.RecordBatch.from_pylist(
                [row | {"block": block["block"]} for row in requests]
            )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        texts = _unpack_texts(block.drop_columns("doc_ids").to_pylist()[0])
        results = zip(
            compute_fn(
                texts,
                LogOddsTable(
                    *_unpack_lookup_results(responses, common_broadcast.value)
                ),
            ),
            fields,
            strict=True,
        )
        columns = {
            field.name: pa.array(values, field.type) for values, field in results
        }
        return pa.table({"doc_id": block["doc_ids"][0].values} | columns)

    texts_df = docs.select("doc_id", text_bytes().alias("text"))
    blocks_df = texts_df.mapInArrow(
        _pack_texts, f"doc_ids array<{id_type}>, lengths binary, content binary"
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        build_requests, "shard long, events binary, block long"
    )
    sharded_df = model.stored.unionByName(
        requests_df, allowMissingColumns=True
    ).repartition("shard")
    sharded_df = sharded_df.sortWithinPartitions("shard", asc_nulls_first("block"))
    responses_df = sharded_df.mapInArrow(_lookup_log_odds, _LOOKUP_RESULT_SCHEMA)
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_block, f"doc_id {id_type}, {schema}")
    )


def _count_partition_events(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_by_shard(counts: Counts) -> pa.RecordBatch:
        shards = _split_by_shard(counts.events, n_shards)
        return pa.RecordBatch.from_pylist(
            [_pack_counts(shard, counts.select(span)) for shard, span in shards]
        )

    buffered = Counts()
    for batch in batches:
        for chunk in Texts.of(batch["text"]).chunks(_BLOCK_BYTES):
            buffered = Counts.sum([buffered, count_events(chunk.lowered())])
            if len(buffered.events) >= _MAX_BUFFERED_EVENTS:
                yield pack_by_shard(buffered)
                buffered = Counts()
    if len(buffered.events):
        yield pack_by_shard(buffered)


def _merge_shard_counts(parts: pa.Table) -> pa.Table:
    counts = Counts.sum(map(_unpack_counts, parts.to_pylist()))
    return pa.Table.from_pylist([_pack_counts(parts["shard"][0].as_py(), counts)])


def _compute_count_histograms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for counts in map(_unpack_counts, _iter_rows(batches)):
        yield pa.record_batch(
            list(np.unique(counts.context_totals(), return_counts=True)),
            ["total", "n_events"],
        )


def _filter_common_contexts(
    highest_rare: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        counts = _unpack_counts(row)
        common_counts = counts.select(counts.context_totals() > highest_rare)
        yield pa.RecordBatch.from_pylist([_pack_counts(row["shard"], common_counts)])


def _lookup_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add log odds to each request row. A shard's counts row, if any, must immediately precede its requests."""
    predictors_by_shard = {}
    empty_predictors = ContextPredictors(Counts())
    for batch in batches:
        responses = []
        for row in _iter_rows([batch]):
            if row["block"] is None:
                predictors_by_shard = {
                    row["shard"]: ContextPredictors(_unpack_counts(row))
                }
                continue
            log_odds = b""
            if row["shard"] >= 0:
                log_odds = _compress(
                    predictors_by_shard.get(row["shard"], empty_predictors).log_odds(
                        _unpack_events(row["events"])
                    )
                )
            responses.append(
                {name: row[name] for name in ("shard", "events", "block")}
                | {"log_odds": log_odds}
            )
        if responses:
            yield pa.RecordBatch.from_pylist(responses)


def _unpack_lookup_results(
    responses: pa.Table, common_predictors: ContextPredictors
) -> list[np.ndarray]:
    """Return all events in a block, both common and rare, and their log odds."""
    bitmap_row, *rows = responses.sort_by("shard").to_pylist()
    parts = [
        (_unpack_events(row["events"]), _decompress(row["log_odds"]).view(np.uint64))
        for row in rows
    ]
    return list(
        map(
            np.concatenate,
            zip(common_predictors.marked(_decompress(bitmap_row["events"])), *parts),
        )
    )


def _split_by_shard(events: np.ndarray, n_shards: int) -> list[tuple[int, slice]]:
    """Range-partition sorted events into ``(shard, slice)`` pairs. A context never spans multiple shards."""
    lower_bounds = (
        (np.arange(n_shards, dtype=np.uint64) << 32) + (n_shards - 1)
    ) // n_shards << 32
    spans = pairwise([*np.searchsorted(events, lower_bounds), len(events)])
    return [
        (shard, slice(start, stop))
        for shard, (start, stop) in enumerate(spans)
        if start < stop
    ]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch, batch["text"], _BLOCK_BYTES):
            doc_ids = list_array(rows["doc_id"], np.array([0, len(rows)]))
            content = _compress(texts.lowered().data)
            yield pa.record_batch(
                {
                    "doc_ids": doc_ids,
                    "lengths": [_pack_int64(texts.lengths)],
                    "content": [content],
                }
            )


def _unpack_texts(block: dict) -> Texts:
    return Texts(
        _decompress(block["content"]),
        lengths_to_offsets(_unpack_int64(block["lengths"])),
    )


def _pack_counts(shard: int, counts: Counts) -> dict:
    return {
        "shard": shard,
        "events": _pack_events(counts.events),
        "counts": _pack_int64(counts.counts),
    }


def _unpack_counts(row: dict) -> Counts:
    return Counts(_unpack_events(row["events"]), _unpack_int64(row["counts"]))


def _pack_events(events: np.ndarray) -> bytes:
    return _pack_int64(np.diff(events, prepend=np.uint64(0)))


def _unpack_events(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack_int64(packed).view(np.uint64))


def _pack_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, first splitting them into byte planes for a better compression ratio."""
    return _compress(values.view(np.uint8).reshape(-1, 8).T)


def _unpack_int64(packed: bytes) -> np.ndarray:
    return _decompress(packed).reshape(8, -1).T.ravel().view(np.int64)


def _compress(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _decompress(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8)
