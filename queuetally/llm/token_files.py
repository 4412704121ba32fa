"""Storage format for a tokenised corpus: token ids as frequency ranks, in a byte-aligned variable-length encoding.

The 256 most frequent tokens take one byte and the next 65,280 take two. A corpus has three Parquet directories:

* ``tokens``: one row per document, sorted by ``doc_id`` across files in filename order, with the ``control``
  and ``data`` bytes of its ranks (see ``stream_vbyte``), its ``shard``, and its ``offset`` within that shard.
* ``ranking``: the token ``id`` and ``count`` for each ``rank``.
* ``shards``: the number of tokens before each shard. Written last, so its presence marks a complete corpus.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8, spark_partition_id
from tokenizers import Tokenizer

from queuetally.llm import stream_vbyte
from queuetally.llm.arrays import lengths_to_offsets
from queuetally.llm.corpus import doc_id_sort_key
from queuetally.llm.piece_cache import PieceCache, cache_per_worker, split_in_chunks
from queuetally.llm.texts import (
    Texts,
    list_array,
    flatten_lists,
    text_bytes,
    iter_text_chunks,
)
from queuetally.workspace import new_run_path

_STAGING_SCHEMA = "doc_id long, checksum long, ids binary, counts binary"
_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, control binary, data binary"
_CHUNK_BYTES = 1 << 18
# Large chunks amortise each pass over the piece cache across many lookups.
_TOKENIZER_CHUNK_BYTES = 1 << 24
# Synthetic text covering the kinds of boundary that ``by_word`` splits on.
_PROBE_TEXT = "One, two.  Three...\n\tit's Über,x 4.5 . "
_NON_PLAIN_MARKER = "\0"


class TextEncoder:
    """Batch encoder for a ``tokenizers`` model, without special tokens, padding or truncation.

    With ``by_word``, each distinct word is tokenised once and cached, which is several times faster. The tokenizer
    must then drop whitespace and split letters from trailing punctuation; otherwise ``ValueError`` is raised.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._spellings = _CaseTranslationTable(self._tokenizer)
        self._cache = PieceCache(self._encode_words) if by_word else None
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = sorted(set(string.punctuation).difference(*added_tokens))
        self._is_mark = np.isin(np.arange(256), [*map(ord, punctuation)])
        probe = Texts.of(
            [
                _PROBE_TEXT,
                *(f"x{separator}x" for separator in added_tokens + punctuation),
            ]
        )
        if not np.array_equal(self.encode(probe)[0], self._encode_whole(probe)[0]):
            raise ValueError("this tokenizer looks across words; use by_word=False")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets into them. The texts must be valid UTF-8."""
        if self._cache is None:
            return self._encode_whole(texts)
        return self._cache.encode(*split_in_chunks(texts, self._split))

    def _split(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Split on whitespace, and between an ASCII or Latin-1 letter and a following punctuation mark."""
        data = texts.data
        is_letter_end = ((data | 0x20) - ord("a") < 26) | (
            (np.roll(data, 1) == 0xC3) & (data | 0x20 != 0xB7)
        )
        return texts.words(breaks=np.roll(is_letter_end, 1) & self._is_mark.take(data))

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return flatten_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )

    def _encode_words(self, words: Texts) -> pa.ListArray:
        """Tokenise each word. Plain-letter words bypass preprocessing, which costs twice as much as the model."""
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids = []
        offsets = [0]
        normalized_words = (
            b" ".join(words).decode().translate(self._spellings).split(" ")
        )
        for i, normalized in enumerate(normalized_words):
            if _NON_PLAIN_MARKER in normalized:
                word = (
                    words.data[words.offsets[i] : words.offsets[i + 1]]
                    .tobytes()
                    .decode()
                )
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                ids += map(get_id, tokenize(normalized))
            offsets.append(len(ids))
        return list_array(np.array(ids, np.int32), np.array(offsets))


class _CaseTranslationTable(dict):
    """Lazy ``str.translate`` table mapping each cased letter to its normalised, pre-tokenised form."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__({ord(" "): " "})
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, codepoint: int) -> str:
        self[codepoint], word = _NON_PLAIN_MARKER, f"x{chr(codepoint)}x"
        if self._splitter and unicodedata.category(chr(codepoint)) in ("Ll", "Lu"):
            match self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(word) if self._normalizer else word
            ):
                case [(normalized, _)] if normalized[0] == normalized[-1] == "x":
                    self[codepoint] = normalized[1:-1]
        return self[codepoint]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False
) -> None:
    """Tokenise each text, append ``end_id``, and write the corpus to ``path``, which must not already contain one.

    Tokens are ranked by frequency across all documents, with ties broken by the smaller id. Every row is written;
    a null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort last, and duplicates are ordered
    by the CRC-32 of their text. Other columns are ignored, and empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    build_encoder = partial(
        TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), by_word
    )
    n_ids = max(build_encoder().n_ids, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)

    # Tokenisation is the expensive step, so stage its output until the ranks are known.
    texts = docs.select(
        col("doc_id").cast("long"),
        crc32(text_bytes()),
        text_bytes(make_valid_utf8("text")),
    )
    tokenise = partial(
        _tokenise_and_count,
        cache_per_worker(spark, build_encoder),
        end_id,
        id_type,
        n_ids,
    )
    staging_path = new_run_path(spark, "token-ids")
    texts.toDF("doc_id", "checksum", "text").mapInArrow(
        tokenise, _STAGING_SCHEMA
    ).write.parquet(staging_path, compression="zstd")
    staged = spark.read.schema(_STAGING_SCHEMA).parquet(staging_path)

    ranking = _rank_ids(staged.select("counts").dropna(), n_ids)
    spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{path}/ranking")
    rank_of_id = np.argsort(ranking["id"].to_numpy()).astype(np.uint32)
    sort_keys = [doc_id_sort_key(), "checksum"]
    sorted_docs = (
        staged.filter("ids IS NOT NULL")
        .drop("counts")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = sorted_docs.mapInArrow(
        partial(_encode_ranks, id_type, rank_of_id), _ENCODED_SCHEMA
    )
    encoded.withColumn("shard", spark_partition_id()).write.parquet(
        f"{path}/tokens", compression="zstd"
    )

    shard_sizes = (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    tokens_before = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.withColumn("tokens_before", tokens_before).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the corpus at ``path`` as ``(doc_id, start, ids)``, where ``start`` is the document's global token offset.

    ``ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers, which is cheaper to transfer.
    """
    # Small enough to collect to the driver: one row per vocabulary entry and one per shard.
    id_of_rank = (
        spark.read.parquet(f"{path}/ranking")
        .toArrow()
        .sort_by("rank")["id"]
        .to_numpy()
        .astype("<i4")
    )
    shards = spark.read.parquet(f"{path}/shards").toArrow().sort_by("shard")
    shard_ids = shards["shard"].to_numpy()
    tokens_before = shards["tokens_before"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in iter_text_chunks(batch, batch["data"], _CHUNK_BYTES):
                counts = rows["n_tokens"].to_numpy()
                ranks = stream_vbyte.decode(Texts.of(rows["control"]), data, counts)
                start = (
                    tokens_before[np.searchsorted(shard_ids, rows["shard"].to_numpy())]
                    + rows["offset"].to_numpy()
                )
                ids = (_pack_ids if packed else list_array)(
                    id_of_rank.take(ranks), lengths_to_offsets(counts)
                )
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "start": start, "ids": ids}
                )

    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return spark.read.parquet(f"{path}/tokens").mapInArrow(decode, schema)


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        Texts(ids.view(np.uint8), offsets * ids.itemsize).to_arrow().cast(pa.binary())
    )


def _tokenise_and_count(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    id_type: np.dtype,
    n_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of token ``ids`` per text, then a final row with the partition's token ``counts``."""
    counts = np.zeros(n_ids, np.int64)
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "checksum": pa.int64(),
            "ids": pa.binary(),
            "counts": pa.binary(),
        }
    )
    for batch in batches:
        for rows, texts in iter_text_chunks(
            batch, batch["text"], _TOKENIZER_CHUNK_BYTES
        ):
            ids, offsets = encoder().encode(texts)
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            for start in range(0, len(ids), _CHUNK_BYTES):
                counts += np.bincount(
                    ids[start : start + _CHUNK_BYTES], minlength=n_ids
                )
            ids = _pack_ids(ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                [rows["doc_id"], rows["checksum"], ids, [None] * len(ids)],
                schema=schema,
            )
    yield pa.RecordBatch.from_pylist([{"counts": counts.tobytes()}], schema)


def _rank_ids(partition_counts: DataFrame, n_ids: int) -> pa.Table:
    """Rank the whole vocabulary by descending frequency, returning ``(rank, id, count)``."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = (
                Texts.of(batch["counts"])
                .data.view(np.int64)
                .reshape(-1, n_ids)
                .sum(axis=0)
            )
            yield pa.record_batch(
                {
                    "id": np.flatnonzero(batch_counts),
                    "count": batch_counts[batch_counts > 0],
                }
            )

    totals = (
        partition_counts.mapInArrow(sum_counts, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    ids = np.argsort(-counts, kind="stable")
    return pa.table({"rank": np.arange(n_ids), "id": ids, "count": counts[ids]})


def _encode_ranks(
    id_type: np.dtype, rank_of_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in batches:
        for rows, ids in iter_text_chunks(batch, batch["ids"], _CHUNK_BYTES):
            offsets = ids.offsets // id_type.itemsize
            streams = stream_vbyte.encode(
                rank_of_id.take(ids.data.view(id_type)), offsets
            )
            control, data = (stream.to_arrow().cast(pa.binary()) for stream in streams)
            metadata = {
                "doc_id": rows["doc_id"],
                "offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(metadata | {"control": control, "data": data})
            shard_offset += offsets[-1]
