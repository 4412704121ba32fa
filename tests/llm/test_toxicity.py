import random

import numpy as np
import pytest

from queuetally.llm import gru, queries
from queuetally.llm.texts import Texts
from queuetally.llm.toxicity import fit_toxicity, score_toxicity, train_model
from tests.llm.corpora import (
    make_documents_df,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
)

# Synthetic words used as placeholders for insults in these tests.
INSULTS = ["grumblefork", "snargwit", "blothead"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def train_toxicity_model(steps):
    labels = np.arange(240) % 3 == 0
    texts = [
        make_toxic_text(seed) if label else generate_text(seed, 60)
        for seed, label in enumerate(labels, 100)
    ]
    return train_model(Texts.of(texts), labels, steps)


@pytest.fixture(scope="module")
def model():
    return train_toxicity_model(steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("place", [0, 23, 31, 32, 10_000, 20_000])
def test_detects_insult_at_any_position_in_long_text(model, place):
    words = generate_text(1, 20_000).split()
    texts = Texts.of(
        [" ".join(words), " ".join([*words[:place], "Snargwit!", *words[place:]])]
    )
    (clean_score, toxic_score), (_, window_start) = model.score(texts)
    assert clean_score < 0.5 <= toxic_score
    assert window_start <= place < window_start + 32


def test_training_is_deterministic():
    texts = Texts.of([make_toxic_text(1), generate_text(2)])
    assert (
        train_toxicity_model(5).score(texts)[0].tolist()
        == train_toxicity_model(5).score(texts)[0].tolist()
    )


def test_scores_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (20, make_toxic_text(20))]
    scores = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, rows, clashing=["toxicity"]), model),
        "doc_id",
        "toxicity",
    )
    assert len(scores) == len(rows)
    assert [doc_id for doc_id, score in scores if not 0 <= score < 0.5] == [20]
    assert {(2, 0), (3, 0), (4, 0), (None, 0)} <= set(scores)
    assert model.score(Texts.of(["", "?!"]))[0].tolist() == [0, 0]


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, label int"),
    )
    assert model.score(Texts.of([make_toxic_text(1)]))[0][0] < 0.01
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predicted = dict(
        collect_sorted_tuples(
            queries.toxicity_scores(spark, sample_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    assert {assign_fold(doc_id) for doc_id in predicted} == {0}
    labels = [
        row
        for row in read_rows(sample_dir, "labels", ["doc_id", "toxic"])
        if row[0] in predicted
    ]
    assert np.mean([predicted[doc_id] == label for doc_id, label in labels]) > 0.9
    assert np.mean([predicted[doc_id] for doc_id, label in labels if label]) > 0.5
