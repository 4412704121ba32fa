"""Exact substring deduplication using a suffix array sharded by content.

A suffix array over the whole corpus would shuffle several integers per byte. Instead:

1. Texts are split into ``segments``, and only their anchors (minimizers) are shuffled. A segment whose
   anchor occurs once contains no duplicates. The rest are *candidates* (the ``suspects`` column).
2. Candidates are partitioned by anchor. To avoid hot shards, those with a skewed anchor are first
   deduplicated to their earliest copies and re-segmented with longer anchors, down to single windows.
3. Each shard sorts the suffixes of its distinct segments by bucket-pointer refinement. Equal windows are
   then adjacent, and the earliest of them is the *original*.
4. Any candidate window that is not an original is a duplicate.

This runs as a single query plan with no state outside Spark's shuffles, and full texts are shuffled once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    expr,
    flatten,
    inline,
    octet_length,
    sort_array,
    struct,
    when,
)

from queuetally.llm.arrays import lengths_to_offsets, ranges, run_offsets, mix64
from queuetally.llm.corpus import (
    doc_id_sort_key,
    get_shuffle_partitions,
    unnest_row,
    nest_row,
)
from queuetally.llm.parcels import (
    SHARD_PAYLOAD_SCHEMA,
    pack_by_shard,
    unpack_content,
    unpack_records,
)
from queuetally.llm.segments import find_segments
from queuetally.llm.suffix_array import find_equal_prefix_groups, build_suffix_array
from queuetally.llm.texts import Texts, flatten_lists, text_bytes, iter_text_chunks
from queuetally.operators.key_filter import flag_possible_matches

# The checksum distinguishes and orders different texts that share an id.
_TEXT_JOIN_KEYS = ["doc", "checksum"]
_RUN_SCHEMA = (
    "doc long not null, checksum long not null, start int not null, size int not null"
)
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, anchor long not null, bytes binary"
_RUN_FIELDS = [("doc", "<i8"), ("checksum", "<i8"), ("start", "<i4"), ("size", "<i4")]
_SEGMENT_DTYPE = np.dtype([*_RUN_FIELDS, ("anchor", "<i8")])
_OCCURRENCE_DTYPE = np.dtype([*_RUN_FIELDS, ("anchor", "<i8"), ("repeats", "?")])

_CHUNK_BYTES = 1 << 18
_CORPUS_BYTES_PER_SHARD = 16 << 20
# Each shard is sorted in this many parts, each small enough to fit in the CPU cache.
_PARTS_PER_SHARD = 16
# Sentinel that replaces a candidate's part id when its anchor is skewed.
_SKEWED_MARKER = -1


def remove_repeats(docs: DataFrame, window: int = 100, crowd: int = 2048) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Adds ``removed``, the maximal removed spans as ``(start, stop)`` byte offsets; ``kept_bytes``, the
    remaining bytes; and ``kept_text``, the same without partial UTF-8 characters left at span boundaries.
    Matches never cross documents and are evaluated against the input, not the deduplicated output.
    ``crowd`` is the skew threshold: anchors with more segments are split, which does not affect results.

    Earlier means a smaller ``doc_id``, or an earlier offset in the same text. Null ids sort last, and
    different texts with the same id are ordered by CRC-32. Rows with the same id and text count as one
    document and get the same result. Nothing is removed from null, empty or short texts. Other columns
    pass through unless they share a name with a result column, and empty input gives empty output.
    """
    return unnest_row(
        _join_candidates_and_originals(docs, window, crowd),
        _build_result_columns(window),
    )


def strip_repeats(docs: DataFrame, window: int = 100, crowd: int = 2048) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``remove_repeats``, dropping rows whose text is entirely removed."""
    result = struct(
        *(column.alias(name) for name, column in _build_result_columns(window).items())
    )
    # Spark does not push filters through a generator, so the UDF is not evaluated a second time for the filter.
    rows = _join_candidates_and_originals(docs, window, crowd).select(
        "row", inline(array(result))
    )
    rows = rows.filter("kept_text != '' OR size(removed) = 0")
    return rows.select(
        col("row").withField("text", col("kept_text")).alias("row")
    ).select("row.*")


def _join_candidates_and_originals(
    docs: DataFrame, window: int, crowd: int
) -> DataFrame:
    if window < 2:
        raise ValueError("a window has two bytes at least")
    corpus_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        corpus_bytes // _CORPUS_BYTES_PER_SHARD,
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    rows = nest_row(docs, doc=doc_id_sort_key(), checksum=crc32(text_bytes()))

    # From here on the anchor only selects a part of a shard, so reduce it to a part id.
    candidates = _flag_skewed_anchors(
        _find_candidate_segments(rows, window, n_shards), crowd
    )
    part_id = when(col("crowded"), _SKEWED_MARKER).otherwise(
        col("anchor") % (n_shards * _PARTS_PER_SHARD)
    )
    rows = rows.join(
        _collect_runs_per_text(
            candidates.withColumn("anchor", part_id).drop("crowded"), "suspects"
        ),
        _TEXT_JOIN_KEYS,
        "left",
    )

    unskewed_payloads = rows.mapInArrow(
        partial(_pack_unskewed_candidates, window, n_shards), SHARD_PAYLOAD_SCHEMA
    )
    skewed_segments = _reduce_anchor_skew(
        rows.mapInArrow(partial(_extract_skewed_candidates, window), _SEGMENT_SCHEMA),
        window,
        crowd,
    )
    payloads = unskewed_payloads.union(
        skewed_segments.mapInArrow(
            partial(_pack_segments, n_shards), SHARD_PAYLOAD_SCHEMA
        )
    )
    originals = payloads.groupBy("shard").applyInArrow(
        lambda shard: _find_original_runs(shard, window), _RUN_SCHEMA
    )
    return rows.join(
        _collect_runs_per_text(originals, "originals"), _TEXT_JOIN_KEYS, "left"
    )


def _collect_runs_per_text(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect each text's runs of windows into an array. Runs are disjoint, so the text length bounds its size."""
    fields = [column for column in runs.columns if column not in _TEXT_JOIN_KEYS]
    return runs.groupBy(*_TEXT_JOIN_KEYS).agg(
        collect_set(struct(*fields)).alias(output_col)
    )


def _find_candidate_segments(rows: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    # Sort for determinism: a retried task must form the same batches to emit the same rows.
    texts = rows.select(
        *_TEXT_JOIN_KEYS, text_bytes("row.text").alias("bytes")
    ).sortWithinPartitions(*_TEXT_JOIN_KEYS)
    occurrences = texts.mapInArrow(
        partial(_pack_anchor_occurrences, window, n_shards), SHARD_PAYLOAD_SCHEMA
    )
    return occurrences.groupBy("shard").applyInArrow(
        _filter_repeated_occurrences, f"{_RUN_SCHEMA}, anchor long not null"
    )


def _pack_anchor_occurrences(
    window: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route the first occurrence of each anchor in a batch to that anchor's shard.

    Later occurrences are already known to repeat, so they are partitioned by text and offset to avoid hot keys.
    """
    for batch in batches:
        chunks = [np.zeros(0, _OCCURRENCE_DTYPE)]
        for rows, texts in iter_text_chunks(batch, batch["bytes"], _CHUNK_BYTES):
            text_idx, *fields = find_segments(texts, window, max(window // 3, 1))
            chunks.append(
                _build_records(
                    rows,
                    text_idx,
                    [*fields, np.zeros(len(text_idx), bool)],
                    _OCCURRENCE_DTYPE,
                )
            )
        occurrences = np.concatenate(chunks)
        _, first_idx, counts = np.unique(
            occurrences["anchor"], return_index=True, return_counts=True
        )
        occurrences["repeats"] = True
        occurrences["repeats"][first_idx] = counts > 1
        shard_keys = (
            mix64(
                (
                    occurrences["doc"]
                    + occurrences["checksum"]
                    + (occurrences["start"] >> 12)
                ).view(np.uint64)
            )
            >> 1
        )
        shard_keys[first_idx] = occurrences["anchor"][first_idx]
        yield pack_by_shard(occurrences, shard_keys.view(np.int64) % n_shards)


def _filter_repeated_occurrences(shard: pa.Table) -> pa.Table:
    occurrences = unpack_records(shard, _OCCURRENCE_DTYPE)
    _, anchor_idx, counts = np.unique(
        occurrences["anchor"], return_inverse=True, return_counts=True
    )
    repeated = occurrences[occurrences["repeats"] | (counts[anchor_idx] > 1)]
    return pa.table({name: repeated[name].copy() for name in _SEGMENT_DTYPE.names})


def _flag_skewed_anchors(segments: DataFrame, crowd: int) -> DataFrame:
    # Counting on start, rather than counting rows, stops Spark pruning an upstream aggregate, so its shuffle is reused.
    anchor_counts = segments.groupBy("anchor").agg(
        count_if(col("start") >= 0).alias("count")
    )
    return flag_possible_matches(
        segments, anchor_counts.filter(col("count") > crowd), ["anchor"], "crowded"
    )


def _pack_unskewed_candidates(
    window: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunks in batched(_extract_candidates(batch, window, crowded=False), 32):
            segments, content = zip(*chunks)
            segments = np.concatenate(segments)
            yield pack_by_shard(
                segments,
                segments["anchor"] % n_shards,
                Texts.of(pa.chunked_array(content)),
            )


def _extract_skewed_candidates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from starmap(
            _segments_to_batch, _extract_candidates(batch, window, crowded=True)
        )


def _extract_candidates(
    batch: pa.RecordBatch, window: int, crowded: bool
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for rows, texts in iter_text_chunks(
        batch, batch["row"].field("text"), _CHUNK_BYTES
    ):
        text_idx, candidates = (
            rows["suspects"].value_parent_indices().to_numpy(),
            rows["suspects"].flatten(),
        )
        mask = (candidates.field("anchor").to_numpy() == _SKEWED_MARKER) == crowded
        start, size, anchor = (
            candidates.field(name).to_numpy()[mask]
            for name in ("start", "size", "anchor")
        )
        content = texts.cut(texts.offsets[text_idx[mask]] + start, size + window - 1)
        yield _build_records(
            rows, text_idx[mask], [start, size, anchor], _SEGMENT_DTYPE
        ), content.to_arrow()


def _reduce_anchor_skew(segments: DataFrame, window: int, crowd: int) -> DataFrame:
    """Deduplicate and re-segment ``segments`` to remove anchor skew, keeping the earliest copy of every window."""

    def deduplicate(df: DataFrame) -> DataFrame:
        earliest = df.groupBy("anchor", "bytes").agg(
            F.min(struct(*_TEXT_JOIN_KEYS, "start", "size")).alias("origin")
        )
        return earliest.select("origin.*", "anchor", "bytes")

    def resegment_and_deduplicate(df: DataFrame, anchor_bytes: int) -> DataFrame:
        return deduplicate(
            df.mapInArrow(partial(_resegment, window, anchor_bytes), _SEGMENT_SCHEMA)
        )

    subsegments = _flag_skewed_anchors(
        resegment_and_deduplicate(deduplicate(segments), window - window // 6), crowd
    )
    return (
        subsegments.filter("NOT crowded")
        .drop("crowded")
        .unionByName(resegment_and_deduplicate(subsegments.filter("crowded"), window))
    )


def _resegment(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch, batch["bytes"], _CHUNK_BYTES):
            text_idx, start, size, anchor = find_segments(texts, window, anchor_bytes)
            content = texts.cut(texts.offsets[text_idx] + start, size + window - 1)
            subsegments = _build_records(
                rows,
                text_idx,
                [rows["start"].to_numpy()[text_idx] + start, size, anchor],
                _SEGMENT_DTYPE,
            )
            yield _segments_to_batch(subsegments, content.to_arrow())


def _pack_segments(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _SEGMENT_DTYPE.names], _SEGMENT_DTYPE
        )
        segments["anchor"] %= n_shards * _PARTS_PER_SHARD
        yield pack_by_shard(
            segments, segments["anchor"] % n_shards, Texts.of(batch["bytes"])
        )


def _build_records(
    rows: pa.RecordBatch,
    text_idx: np.ndarray,
    fields: list[np.ndarray],
    dtype: np.dtype,
) -> np.ndarray:
    return np.rec.fromarrays(
        [*(rows[name].to_numpy()[text_idx] for name in _TEXT_JOIN_KEYS), *fields], dtype
    )


def _segments_to_batch(segments: np.ndarray, content: pa.Array) -> pa.RecordBatch:
    columns = {name: segments[name].copy() for name in _SEGMENT_DTYPE.names}
    return pa.record_batch(columns | {"bytes": content.cast(pa.binary())})


def _find_original_runs(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in a shard that have no earlier occurrence."""
    segments = unpack_records(shard, _SEGMENT_DTYPE)
    content = Texts(
        unpack_content(shard), lengths_to_offsets(segments["size"] + window - 1)
    ).to_arrow()
    order = np.lexsort(
        [segments[name] for name in ("start", "checksum", "doc", "anchor")]
    )
    _, first_idx = np.unique(
        content.dictionary_encode().indices.to_numpy()[order], return_index=True
    )
    order = order[np.sort(first_idx)]
    parts = np.split(order, run_offsets(segments["anchor"][order])[1:-1])
    runs = np.concatenate(
        [
            _find_first_occurrences(
                segments[part], Texts.of(content.take(part)), window
            )
            for part in parts
        ]
    )
    return pa.table({name: runs[name].copy() for name, _ in _RUN_FIELDS})


def _find_first_occurrences(
    segments: np.ndarray, texts: Texts, window: int
) -> np.ndarray:
    """Return the runs of first-occurrence windows. Requires corpus order, so that the lowest offset is the earliest."""
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[ranges(texts.offsets[:-1], texts.lengths - window + 1)] = True
    suffixes = build_suffix_array(texts.data, window)
    window_starts = suffixes[is_window_start[suffixes]]
    is_original = np.zeros(len(texts.data), bool)
    is_original[
        np.minimum.reduceat(
            window_starts,
            find_equal_prefix_groups(texts.data, window_starts, window)[:-1],
        )
    ] = True
    start, stop = (
        np.flatnonzero(np.diff(is_original, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_idx = np.searchsorted(texts.offsets, start, "right") - 1
    runs = segments[segment_idx]
    runs["start"] += start - texts.offsets[segment_idx]
    runs["size"] = stop - start
    return runs


def _build_result_columns(window: int) -> dict[str, Column]:
    """Build the result columns from each text's candidate and original runs."""

    @arrow_udf(
        "removed array<struct<start: int, stop: int>>, kept binary, mended binary"
    )
    def cut_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
        result_type = pa.struct(
            {"removed": pa.list_(span_type), "kept": pa.binary(), "mended": pa.binary()}
        )
        for content, boundaries in batches:
            for rows, texts in iter_text_chunks(
                pa.record_batch({"edges": boundaries}), content, _CHUNK_BYTES
            ):
                values, offsets = flatten_lists(rows["edges"])
                boundary_lists = (
                    values[start:stop].tolist() for start, stop in pairwise(offsets)
                )
                yield pa.array(
                    [
                        _cut_repeats(text, text_boundaries, window)
                        for text, text_boundaries in zip(texts, boundary_lists)
                    ],
                    result_type,
                )

    stops = [
        expr(f"transform({runs_col}, run -> run.start + run.size)")
        for runs_col in ("suspects", "originals")
    ]
    boundaries = flatten(
        array_compact(array("suspects.start", "originals.start", *stops))
    )
    result = cut_repeats(text_bytes("row.text"), sort_array(boundaries))
    kept_text = coalesce(result["mended"], result["kept"]).cast("string")
    return {
        "removed": result["removed"],
        "kept_bytes": result["kept"],
        "kept_text": kept_text,
    }


def _cut_repeats(
    text: bytes, boundaries: list[int], window: int
) -> tuple[list[tuple[int, ...]], bytes, bytes | None]:
    """Return the removed spans, the kept bytes, and the kept bytes without invalid UTF-8 (``None`` if identical).

    Original runs lie inside candidate runs, so their combined sorted boundaries pair up into runs of duplicate windows.
    """
    cut_points = []
    for start, stop in batched(boundaries, 2):
        if start == stop:
            continue
        if cut_points and start <= cut_points[-1]:
            cut_points[-1] = stop + window - 1
        else:
            cut_points += [start, stop + window - 1]
    pieces = [
        text[start:stop] for start, stop in batched([0, *cut_points, len(text)], 2)
    ]
    kept_bytes = b"".join(pieces)
    valid_utf8 = "".join(piece.decode(errors="ignore") for piece in pieces).encode()
    return (
        list(batched(cut_points, 2)),
        kept_bytes,
        None if valid_utf8 == kept_bytes else valid_utf8,
    )
