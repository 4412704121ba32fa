import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuetally.llm import queries
from queuetally.llm.repeated_passages import remove_repeats, strip_repeats
from queuetally.llm.segments import find_segments
from queuetally.llm.suffix_array import find_equal_prefix_groups, build_suffix_array
from queuetally.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
)

LOW_ENTROPY_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)


def brute_force_deduplicate(rows, window_size):
    """Remove previously seen byte windows and return ``(doc_id, removed spans, kept bytes)`` for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32(row[1]))
    ):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(text[start : start + window_size])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removed_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


@settings(deadline=None)
@given(LOW_ENTROPY_BYTES)
def test_build_suffix_array_sorts_all_suffixes(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_mid_pass_pointer_updates_keep_equal_windows_adjacent():
    rng = random.Random(0)
    data = b"".join(
        rng.choices([rng.randbytes(30) for _ in range(3)] + [b"\0" * 30], k=4000)
    )
    array = np.frombuffer(data, np.uint8)
    starts = build_suffix_array(array, depth=100)
    starts = starts[starts <= len(data) - 100]
    windows = [data[start : start + 100] for start in starts]
    assert windows == sorted(windows)
    assert len(find_equal_prefix_groups(array, starts, 100)) - 1 == len(set(windows))


@settings(deadline=None, max_examples=300)
@given(st.lists(LOW_ENTROPY_BYTES, max_size=4), st.integers(1, 9))
def test_duplicate_windows_share_an_anchor_present_in_multiple_segments(
    texts, anchor_bytes
):
    segments = find_segments(Texts.of(texts), 9, anchor_bytes)
    anchors_by_window = {}
    for text_index, start, size, anchor in zip(*segments):
        for position in range(start, start + size):
            anchors_by_window.setdefault(
                texts[text_index][position : position + 9], []
            ).append(anchor)
    assert sum(map(len, anchors_by_window.values())) == sum(
        max(len(text) - 8, 0) for text in texts
    )
    for anchors in anchors_by_window.values():
        assert len(set(anchors)) == 1
        assert len(anchors) == 1 or np.count_nonzero(segments.anchor == anchors[0]) > 1


def test_edge_case_rows_and_skewed_anchors_match_brute_force(spark):
    line = "x" + generate_text(20, 12)
    passage = generate_text(21, 40)
    rows = make_edge_case_rows() + [
        (
            100 + n,
            f"{generate_text(100 + n % 25, 20)} {line} {generate_text(200 + n % 35, 20)}",
        )
        for n in range(60)
    ]
    rows += [(300 + n, f"{generate_text(300 + n, 5)} {passage}") for n in range(20)]
    ascii_text = re.sub("[éü]", "e", generate_text(22))
    rows += [
        (400, ascii_text),
        (401, f"<{ascii_text[:99]}>"),
        (402, f"[{ascii_text[:100]}]"),
        (403, "ab" * 51),
    ]
    rows += [(404, ascii_text[200:260]), (405, ascii_text[260:320])]
    docs_df = make_documents_df(
        spark, rows, clashing=["removed", "row", "doc", "checksum", "suspects", "a.b"]
    )
    result_df = remove_repeats(docs_df, crowd=2)
    assert result_df.columns == [
        *docs_df.drop("removed").columns,
        "removed",
        "kept_bytes",
        "kept_text",
    ]
    actual = collect_sorted_tuples(result_df, "doc_id", "removed", "kept_bytes")
    assert actual == sort_rows(brute_force_deduplicate(rows, 100))
    kept_bytes_by_id = {doc_id: text for doc_id, _, text in actual}
    assert (
        len(kept_bytes_by_id[401]),
        kept_bytes_by_id[402],
        kept_bytes_by_id[403],
        len(kept_bytes_by_id[405]),
    ) == (101, b"[]", b"ab", 60)


def test_strip_repeats_keeps_whole_characters_and_drops_fully_removed_texts(spark):
    rows = [(1, "é0123456789è"), (2, "<©0123456789é>"), (3, "0123456789"), (4, None)]
    result_df = strip_repeats(
        make_documents_df(spark, rows, clashing=["kept_text"]), window=10
    )
    assert collect_sorted_tuples(result_df, "text", "kept_text") == [
        ("", "extra"),
        ("<>", "extra"),
        (rows[0][1], "extra"),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_rejects_single_byte_window(spark):
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeats(make_documents_df(spark, []), window=1)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_deduplicate(rows, 100)
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir)
    ) == sort_rows(expected)
