import math
import tracemalloc
from collections import Counter
from importlib.resources import files
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from queuetally.llm import context_counts, context_mixing, queries
from queuetally.llm.context_counts import Counts, ContextPredictors
from queuetally.llm.context_mixing import compute_code_lengths, count_events
from queuetally.llm.context_shards import fit_context_mixing
from queuetally.llm.lm_scoring import fit_unigrams, score_documents
from queuetally.llm.texts import Texts
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    make_documents_table,
    make_documents_df,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
    write_dataset,
)

UNIGRAM_SCORES_SQL = (
    files("queuetally.llm")
    .joinpath("sql/unigram_scores.sql")
    .read_text(encoding="utf-8")
)


def build_predictors(texts):
    return ContextPredictors(count_events(Texts.of(texts).lowered()))


def assert_baseline_matches_sql(scores_df, rows, data_dir):
    docs_table = make_documents_table(rows).append_column(
        "held_out", [[assign_fold(doc_id) == 1 for doc_id, _ in rows]]
    )
    pq.write_table(docs_table, data_dir / "documents.parquet")
    assert_matches_sql(
        scores_df.select(scores_df.columns[:6]), UNIGRAM_SCORES_SQL, str(data_dir)
    )


@pytest.fixture(scope="module")
def table():
    return build_predictors([generate_text(seed, 500) for seed in range(100, 140)])


def test_short_text_probabilities_sum_to_nearly_one():
    predictors = build_predictors([b"", b"a", b"b", b"ab", b"ba"] * 200)
    texts = [
        b"",
        *(bytes([byte]) for byte in range(255)),
        *(bytes([a, b]) for a in b"abc" for b in range(255)),
    ]
    assert 0.97 < np.sum(2.0 ** -compute_code_lengths(Texts.of(texts), predictors)) <= 1


def test_unseen_in_domain_text_has_fewer_bits_per_byte_than_reversed_text(table):
    texts = Texts.of([generate_text(1), generate_text(1)[::-1]])
    forward_bits_per_byte, reversed_bits_per_byte = (
        compute_code_lengths(texts, table) / texts.lengths
    )
    assert forward_bits_per_byte < 2.5 < 5 < reversed_bits_per_byte


def test_mixer_adapts_within_text_and_resets_between_texts(table):
    out_of_domain_text = generate_text(1, 300)[::-1]
    (standalone_bits,) = compute_code_lengths(Texts.of([out_of_domain_text]), table)
    single_bits, doubled_bits, _ = compute_code_lengths(
        Texts.of([out_of_domain_text, out_of_domain_text * 2, ""]), table
    )
    assert doubled_bits - single_bits < 0.95 * single_bits
    assert standalone_bits == single_bits


def test_mixer_adapts_within_short_text(table):
    out_of_domain_text = generate_text(1).encode()[:40][::-1]
    bits_per_repeat = np.diff(
        compute_code_lengths(
            Texts.of([out_of_domain_text * n_repeats for n_repeats in range(1, 7)]),
            table,
        )
    )
    # With fixed weights, every repeat would have the same code length. Only the last two have no weight update between them.
    assert (np.diff(bits_per_repeat) < -0.1).tolist() == [True, True, True, False]


def test_unrelated_training_text_does_not_affect_score(spark, tmp_path_factory):
    # Synthetic noise with a million contexts. Both corpora use the same padding around it, and the prose shares no other context with it.
    noise = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FFF, 300_000))
    )

    def score_prose(filler):
        rows = [
            (None, generate_text(1, 2000)),
            (None, f"一一一{filler}一一一"),
            (1, generate_text(2)),
        ]
        scores_df = queries.language_model_scores(
            spark, write_dataset(tmp_path_factory.mktemp("noise"), rows)
        )
        return collect_sorted_tuples(scores_df.filter("doc_id = 1"), "score")

    assert score_prose(noise) == score_prose("")


def test_contexts_are_counted_separately():
    texts = Texts.of([text for _, text in make_edge_case_rows()])
    expected = Counter()
    for text in texts:
        padded, word = b"\xff" * 4 + text + b"\xff", b""
        for position, byte in enumerate(padded[4:], 4):
            expected.update(
                [
                    padded[position - 2 : position + 1],
                    padded[position - 4 : position + 1],
                    (word, byte),
                ]
            )
            word = (word + bytes([byte]))[-8:] if byte > ord(" ") else b""
    assert sorted(count_events(texts).counts) == sorted(expected.values())


@pytest.mark.parametrize("step", [3, 7, 100])
def test_counts_are_independent_of_chunk_size(monkeypatch, step):
    texts = Texts.of(
        [generate_text(1, 40), "", None, "\x00\x00 é", generate_text(2, 40)]
    )
    expected = count_events(texts)
    monkeypatch.setattr(context_mixing, "_BYTES_PER_COUNTING_STEP", step)
    assert all(map(np.array_equal, count_events(texts), expected))


def test_fixed_order_contexts_are_counted_in_single_pass():
    texts = Texts.of([generate_text(1, 100)] * 200)
    with patch.object(
        context_counts, "run_offsets", wraps=context_counts.run_offsets
    ) as run_offsets_spy:
        counts = count_events(texts)
    n_bytes = (texts.lengths + 1).sum()
    assert counts.counts.sum() == 3 * n_bytes
    assert (
        sum(len(call.args[0]) for call in run_offsets_spy.call_args_list)
        < 2.1 * n_bytes
    )


def test_count_events_peak_memory_is_below_twice_input_size():
    texts = Texts.of([generate_text(1, 1000)] * 1000)
    tracemalloc.start()
    try:
        count_events(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * len(texts.data)


def test_counts_merge_across_key_ranges():
    samples = [
        np.random.default_rng(size).integers(0, 400_000, size, np.uint64)
        for size in (0, 3, 100_000, 300_000)
    ]
    merged_counts = Counts.sum(map(Counts.of, samples))
    assert all(
        map(
            np.array_equal,
            merged_counts,
            np.unique(np.concatenate(samples), return_counts=True),
        )
    )


@pytest.mark.parametrize(
    "training",
    [[], [generate_text(1)], [generate_text(2)]],
    ids=["nothing", "other", "same"],
)
def test_bitmap_and_unseen_events_reconstruct_all_events(training):
    predictors = build_predictors(training)
    events = count_events(Texts.of([generate_text(2)]).lowered()).events
    bitmap, unseen_events = predictors.mark(events)
    seen_events, log_odds = predictors.marked(bitmap)
    assert np.array_equal(np.sort(np.append(seen_events, unseen_events)), events)
    assert np.array_equal(log_odds, predictors.log_odds(seen_events))


def test_log_odds_match_smoothed_counts_for_seen_and_unseen_bytes():
    seen_bytes, context = b"aaabbz\x00\xff", 7 << 8
    predictors = ContextPredictors(
        Counts.of(
            np.uint64(
                [context - 1, *(context + byte for byte in seen_bytes), context + 256]
            )
        )
    )
    log_odds = (
        predictors.log_odds(context + np.arange(256, dtype=np.uint64))
        .view(np.int8)
        .reshape(256, 8)
    )
    for (byte, bit), actual in np.ndenumerate(log_odds):
        prefix_counts = Counter(seen_byte >> 7 - bit for seen_byte in seen_bytes)
        prefix = byte >> 7 - bit
        assert actual == round(
            16
            * math.log(
                (prefix_counts[prefix] + 0.4) / (prefix_counts[prefix ^ 1] + 0.4)
            )
        )


def test_distributed_counts_match_local_counts(spark):
    distributed_counts = fit_context_mixing(
        make_documents_df(spark, make_edge_case_rows())
    ).common
    assert all(
        map(
            np.array_equal,
            distributed_counts,
            count_events(
                Texts.of([text for _, text in make_edge_case_rows()]).lowered()
            ),
        )
    )


@pytest.mark.parametrize("max_common", [0, 2000, 10**6])
def test_sharded_context_scores_match_in_memory_scores(spark, max_common):
    training_rows, (ids, texts) = make_edge_case_rows()[:6], zip(*make_edge_case_rows())
    model = fit_context_mixing(make_documents_df(spark, training_rows), max_common)
    assert min(max_common, 1) <= len(model.common.events) <= max_common
    scores_df = score_documents(
        make_documents_df(spark, make_edge_case_rows()),
        fit_unigrams(make_documents_df(spark, training_rows)),
        model,
    )
    bits = compute_code_lengths(
        Texts.of(texts).lowered(), build_predictors([text for _, text in training_rows])
    )
    expected = sorted(zip((doc_id or 0 for doc_id in ids), -bits * math.log10(2)))
    np.testing.assert_allclose(
        sorted(
            collect_sorted_tuples(scores_df.fillna(0), "doc_id", "log10_probability")
        ),
        expected,
        rtol=1e-12,
    )


def test_joined_unigram_scores_match_in_memory_scores(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(), clashing=["row", "others", "n_tokens"]
    )
    context_model = fit_context_mixing(docs_df.filter("doc_id < 7"))
    join_model, in_memory_model = (
        fit_unigrams(docs_df.filter("doc_id < 7"), max_common)
        for max_common in (20, 10**6)
    )
    assert 0 < join_model.common.num_rows <= 20 and in_memory_model.rare.isEmpty()
    join_scores, in_memory_scores = (
        collect_sorted_tuples(score_documents(docs_df, model, context_model).fillna(0))
        for model in (join_model, in_memory_model)
    )
    np.testing.assert_allclose(join_scores, in_memory_scores, rtol=1e-12)


def test_edge_case_rows(spark, tmp_path_factory):
    scores_df = queries.language_model_scores(
        spark, write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_rows())
    )
    assert_baseline_matches_sql(
        scores_df, make_edge_case_rows(), tmp_path_factory.mktemp("flagged")
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scores_df, "score")
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    models = fit_unigrams(empty_df), fit_context_mixing(empty_df)
    assert score_documents(empty_df, *models).collect() == []
    (scored_row,) = collect_sorted_tuples(
        score_documents(make_documents_df(spark, [(1, "a b")]), *models)
    )
    assert scored_row == pytest.approx((1, 3, 0, 0, -32 * math.log10(2), 8))


def test_sample_corpus(spark, sample_dir, tmp_path):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_baseline_matches_sql(scores_df, read_rows(sample_dir), tmp_path)
    assert (
        np.median(collect_sorted_tuples(scores_df.filter("held_out"), "bits_per_byte"))
        < 3
    )
