import numpy as np
import pytest

from queuetally.llm import queries
from queuetally.llm.corpus import sample_labelled_documents
from queuetally.llm.quality_classifier import fit_knn_model, score_quality, count_terms
from queuetally.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
    write_dataset,
)


def make_low_quality_text(seed):
    """Generate synthetic low-quality text: a navigation menu for odd seeds, repeated words for even seeds."""
    words = generate_text(seed, 40).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(word for word in words[:10] for _ in range(8))
    )


LABELLED_DOCS = [(n, generate_text(n), 1) for n in range(100, 140)] + [
    (n, make_low_quality_text(n), 0) for n in range(140, 170)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id, _, label in LABELLED_DOCS]
    )
    return fit_knn_model(
        make_documents_df(spark, [row[:2] for row in LABELLED_DOCS]),
        labels_df,
        dimensions=16,
        neighbours=20,
    )


def test_knn_scores_match_brute_force(model):
    scores = model.score(Texts.of([text for _, text, _ in LABELLED_DOCS]))
    for vector, score in zip(model.vectors, scores):
        neighbours = sorted(
            (
                (float(vector @ candidate), label)
                for candidate, label in zip(model.vectors, model.labels)
            )
        )[-20:]
        assert score == pytest.approx(
            np.average([n[1] for n in neighbours], weights=[n[0] for n in neighbours]),
            abs=1e-4,
        )
    assert 0 < scores[-1] < 0.3


def test_terms_do_not_leak_between_texts():
    texts = ["one two", "", "two one two one two", "one two"]
    assert np.array_equal(
        count_terms(Texts.of(texts)),
        np.vstack([count_terms(Texts.of([text])) for text in texts]),
    )


def test_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (20, make_low_quality_text(20)),
        (21, make_low_quality_text(21)),
    ]
    actual = collect_sorted_tuples(
        score_quality(make_documents_df(spark, rows, clashing=["quality"]), model),
        "doc_id",
        "quality",
    )
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert scores[2] == scores[3] == scores[4] == 0
    assert scores[1] == pytest.approx(scores[6])
    assert min(scores[1], scores[5]) > 0.7 and max(scores[20], scores[21]) < 0.3


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (1, 1),
            (5, None),
            (6, 7),
            (7, 0),
            (8, 0),
            (12, 0),
            (None, 1),
            (99, 1),
        ],
    )
    assert collect_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 10), "doc_id", "label"
    ) == [(1, 1), (12, 0), (7, 0), (8, 0)]
    assert collect_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 4, balanced=True), "label"
    ) == [(0,), (0,), (1,)]


def test_model_without_labels_accepts_non_blank_text(spark):
    model = fit_knn_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model.score(Texts.of(["some words", ""])).tolist() == [0.5, 0]
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    results = []
    for flip in (0, 1):
        labels = [
            (doc_id, label ^ (flip and assign_fold(doc_id) == 0), 0)
            for doc_id, _, label in LABELLED_DOCS
        ]
        data_dir = write_dataset(
            tmp_path_factory.mktemp("labelled"),
            [row[:2] for row in LABELLED_DOCS],
            labels,
        )
        results.append(collect_sorted_tuples(queries.quality_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert all(
        held_out == (assign_fold(doc_id) == 0) for doc_id, held_out, _, _ in results[0]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = dict(
        collect_sorted_tuples(
            queries.quality_scores(spark, sample_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        row
        for row in read_rows(sample_dir, "labels", ["doc_id", "quality"])
        if row[0] in predictions
    ]
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) > 0.93
    assert (
        np.mean([predictions[doc_id] == 0 for doc_id, label in labels if label == 0])
        > 0.7
    )
