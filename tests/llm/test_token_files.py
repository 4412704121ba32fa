import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from queuetally.llm import queries, stream_vbyte
from queuetally.llm.arrays import lengths_to_offsets
from queuetally.llm.piece_cache import PieceCache
from queuetally.llm.texts import Texts, list_array
from queuetally.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_rows,
    collect_sorted_tuples,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
BOUNDARY_TOKEN_IDS = [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1]


def load_encoder(tokenizer_name, by_word):
    return TextEncoder(
        Path(queries.get_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8"),
        by_word,
    )


def expected_rows(rows, tokenizer_name, eos_token_id):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for _, text in rows
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.fixture(scope="module")
def both_ways():
    return load_encoder(WORD_LEVEL, by_word=True), Tokenizer.from_file(
        queries.get_tokenizer_path(WORD_LEVEL)
    )


def test_stream_vbyte_control_and_data_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0C0B]), np.array([0, 5])
    )
    assert (list(control), list(data)) == (
        [bytes([0b11100100, 0b01])],
        [bytes(range(1, 13))],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 2**32 - 1), max_size=9
        ),
        max_size=5,
    )
)
def test_stream_vbyte_round_trips(sequences):
    values = np.array([*chain(*sequences)], np.uint32)
    counts = np.array([*map(len, sequences)], np.int64)
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(values, lengths_to_offsets(counts)), counts
        ).tolist()
        == values.tolist()
    )


def test_stream_vbyte_rejects_truncated_data():
    control, _ = stream_vbyte.encode(np.array([1, 300]), np.array([0, 2]))
    with pytest.raises(ValueError, match="data bytes"):
        stream_vbyte.decode(control, Texts.of([b"\x01\x2c"]), np.array([2]))


def test_cache_eviction_does_not_change_token_ids():
    cache = PieceCache(
        lambda pieces: pa.array(map(list, pieces), pa.list_(pa.int32())),
        capacity_bytes=60,
    )
    for pieces in ([b"ab", b"c", b"ab"], [b"def", b"c", b"g", b"h"], [b"h", b"ab"], []):
        assert bytes(
            cache.encode(Texts.of(pieces), np.array([0, len(pieces)]))[0].tolist()
        ) == b"".join(pieces)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("×÷!Ⅱß\0aJsé.,'1 \n ̌́İΣ\x1c한가") | st.text(), max_size=4))
def test_encoding_by_word_matches_reference_tokenizer(both_ways, texts):
    word_encoder, reference_tokenizer = both_ways
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert list_array(*word_encoder.encode(Texts.of(texts))).to_pylist() == expected


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="across words"):
        load_encoder(BYTE_LEVEL, by_word=True)


@pytest.mark.parametrize(("name", "end_id"), [(WORD_LEVEL, 2), (BYTE_LEVEL, 70_000)])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, conf, name, end_id):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = make_documents_df(
        spark, make_edge_case_rows(), clashing=["ids", "checksum", "shard"]
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        queries.get_tokenizer_path(name),
        end_id,
        by_word=name == WORD_LEVEL,
    )
    expected = expected_rows(make_edge_case_rows(), name, end_id)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == sort_rows(
        expected
    )

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert len(files) > 1
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [row[0] for row in expected]
    token_counts = Counter(chain(*(ids for _, _, ids in expected)))
    ranked_ids = pq.read_table(tmp_path / "ranking").sort_by("rank")["id"].to_pylist()
    assert ranked_ids[: len(token_counts)] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        queries.get_tokenizer_path(WORD_LEVEL),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_rows(read_rows(sample_dir), WORD_LEVEL, 2)
    ]
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, sample_dir)
    ) == sort_rows(expected)
