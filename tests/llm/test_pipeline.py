from collections import Counter

import pytest

import corpus_pipeline
from queuetally.llm import queries
from queuetally.llm.byte_bpe import decode
from queuetally.workspace import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    write_dataset,
)
from tests.llm.test_quality_classifier import LABELLED_DOCS, make_low_quality_text

REPEATED_PASSAGE = generate_text(30, 60)
SEEDED_DOCS = [
    (20, make_low_quality_text(20)),
    (21, generate_text(21, 200)),
    (22, generate_text(21, 200) + " one more"),
    (23, f"{generate_text(23)} {REPEATED_PASSAGE}"),
    (24, f"{generate_text(24)}\n{REPEATED_PASSAGE}"),
]
CONFLICTING_COLUMNS = [
    "quality",
    "row",
    "digest",
    "removed",
    "kept_text",
    "unit",
    "copies",
    "token_ids",
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        (row[0], row[1], None if row[0] in (7, 8) else "web")
        for row in (*make_edge_case_rows(), *SEEDED_DOCS, *LABELLED_DOCS)
    ]
    labels = [(doc_id, label, 0) for doc_id, _, label in LABELLED_DOCS]
    data_dir = write_dataset(tmp_path_factory.mktemp("corpus"), rows, labels)
    results = [make_documents_df(spark, rows, CONFLICTING_COLUMNS)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))


def test_all_stages_except_last_preserve_columns(outputs):
    for docs_df in outputs[1:-1]:
        assert docs_df.dtypes == outputs[0].dtypes
        assert set(collect_sorted_tuples(docs_df, *CONFLICTING_COLUMNS)) == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }


def test_removes_low_quality_and_blank_documents(outputs):
    retained_ids = count_doc_ids(outputs[1])
    assert not {2, 3, 4, 20, *range(140, 170)} & set(retained_ids)
    assert {1, 5, 6, 7, 8, None, 21, 22, 23, 24, *range(100, 140)} <= set(retained_ids)


def test_removes_exact_and_near_duplicates(outputs):
    assert count_doc_ids(outputs[1]) - count_doc_ids(outputs[2]) == Counter([6, 7, 22])


def test_keeps_only_first_occurrence_of_repeated_passage(outputs):
    texts = dict(
        collect_sorted_tuples(
            outputs[3].filter("n_chars = length(text)"), "doc_id", "text"
        )
    )
    assert (texts[23], texts[24]) == (SEEDED_DOCS[3][1], generate_text(24) + "\n")


def test_mix_includes_each_document_at_most_twice(outputs):
    copy_counts = Counter(collect_sorted_tuples(outputs[4]))
    assert set(copy_counts) <= set(collect_sorted_tuples(outputs[3])) and set(
        copy_counts.values()
    ) == {1, 2}


def test_token_ids_decode_to_mixed_texts(outputs):
    decoded_col = decode("token_ids", queries.load_multilingual_ranks()).cast("string")
    assert collect_sorted_tuples(
        outputs[5].filter("round_trips"), "doc_id", decoded_col
    ) == collect_sorted_tuples(outputs[4], "doc_id", "text")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_dataset(tmp_path, [])).collect() == []
    )
