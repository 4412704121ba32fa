import hashlib
import sys
from itertools import accumulate, compress, pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from queuetally.llm import queries
from queuetally.llm.byte_bpe import (
    BpeEncoder,
    PairMerger,
    decode,
    encode_texts,
    token_byte_offsets,
)
from queuetally.llm.pretokenize import Pretokenizer
from queuetally.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
)

# The pre-tokenization pattern that the BPE rank files were built for.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text("'''srevlt  \n\t \x1c1½!é日😀", max_size=30)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "multilingual",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def encoder(pretokenizer, ranks):
    return BpeEncoder(pretokenizer, ranks)


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT, max_size=4))
def test_pretokenizer_matches_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(Texts.of(texts))
    pieces = [piece.decode() for piece in pieces]
    assert [pieces[start:stop] for start, stop in pairwise(offsets)] == [
        regex.findall(PRETOKENIZER_PATTERN, text) for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text() | st.text("aeht", min_size=55, max_size=150),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encoder.encode(Texts.of(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_character_classes_match_tiktoken_for_all_code_points(pretokenizer):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, sample_char in (
        (r"\p{L}", "a"),
        (r"\p{N}", "1"),
        (r"[^\s\p{L}\p{N}]", "!"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        _, offsets = pretokenizer.split(
            Texts.of([sample_char + char for char in all_chars])
        )
        same_class_chars = "".join(compress(all_chars, offsets[1:] - offsets[:-1] == 1))
        assert same_class_chars == bytes(matcher.encode_ordinary(all_chars)).decode()


def test_merger_prefers_leftmost_pair_and_preserves_whole_tokens():
    merger = PairMerger(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    pieces = Texts.of([b"aaa", b"xyz", b"xyzz", b"a" * 101])
    assert merger(pieces).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzz"),
        [256] * 50 + [97],
    ]


def test_edge_case_rows_round_trip_with_byte_offsets(spark, ranks, library):
    rows = [
        *make_edge_case_rows(),
        (20, "".join(filter(str.isalpha, generate_text(20, 5000)))),
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, rows, clashing=["token_ids"]), ranks
    )
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        expected.append((doc_id, ids, (text or "").encode(), offsets))
    actual = collect_sorted_tuples(
        encoded_df,
        "doc_id",
        "token_ids",
        decode("token_ids", ranks),
        token_byte_offsets("token_ids", ranks),
    )
    assert actual == sort_rows(expected)


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(PythonException, match="no token"):
        spark.sql("SELECT array(0, 1) AS ids").select(
            decode("ids", {b"a": 0, b"b": 2})
        ).collect()


def test_empty_table(spark, ranks):
    assert (
        encode_texts(make_documents_df(spark, []), ranks)
        .select(decode("token_ids", ranks))
        .collect()
        == []
    )


def test_sample_corpus_matches_tiktoken(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, library.encode_ordinary(text))
        for doc_id, text in read_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == sort_rows(expected)
