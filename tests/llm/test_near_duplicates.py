import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuetally.llm import queries
from queuetally.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from queuetally.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from queuetally.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
    split_words,
)


def count_shingles(text, width=5):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    )


def probability_jaccard_similarity(left, right):
    x, y = (
        np.array([counts[shingle] for shingle in left | right])
        for counts in (left, right)
    )
    weight_pair_counts = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return sum(
        n / np.maximum(x / left_weight, y / right_weight).sum()
        for (left_weight, right_weight), n in weight_pair_counts.items()
    )


def brute_force_clusters(rows):
    """Return ``(doc_id, class_id)`` rows, clustering on the exact similarity of pairs with high weighted shingle overlap."""
    shingle_counts = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    shared_weights = Counter()
    for row_index, shingles in enumerate(shingle_counts):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    for shingle, row_indices in inverted_index.items():
        for left, right in combinations(row_indices, 2):
            shared_weights[left, right] += shingle_counts[left][shingle]
    labels = list(range(len(rows)))
    for (left, right), weight in shared_weights.items():
        if (
            weight >= 0.7 * shingle_counts[left].total()
            and probability_jaccard_similarity(
                shingle_counts[left], shingle_counts[right]
            )
            >= 0.8 - 1e-12
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids_by_cluster = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_cluster[label] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (doc_id, min(ids_by_cluster[label], default=None))
        for label, (doc_id, _) in zip(labels, rows)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.text("ab \n", max_size=60), st.text("ab \n", max_size=60))
def test_probability_jaccard_matches_reference(left, right):
    shingles = build_weighted_shingles(Texts.of([left, right]), 2)
    expected = probability_jaccard_similarity(
        count_shingles(left, 2), count_shingles(right, 2)
    )
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b b b c c"),
        (generate_text(1, 900), apply_random_edits(generate_text(1, 900), 200, 0)),
    ],
    ids=["same words in other numbers", "edited"],
)
def test_signature_match_rate_approximates_probability_jaccard(texts):
    left, right = compute_signatures(build_weighted_shingles(Texts.of(texts), 1), 4096)
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard_similarity(*(count_shingles(text, 1) for text in texts)),
        abs=0.03,
    )


def test_signature_is_independent_of_other_texts_in_batch():
    standalone, batched = (
        compute_signatures(build_weighted_shingles(Texts.of(texts), 5), 64)
        for texts in ([generate_text(1)], ["", generate_text(1)])
    )
    assert standalone[0].tolist() == batched[1].tolist()


@pytest.mark.parametrize(
    "nearness",
    [NearDuplicateConfig(block_bytes=20_000), NearDuplicateConfig(block_texts=3)],
    ids=["bytes", "texts"],
)
def test_splitting_group_into_blocks_preserves_clusters(spark, nearness):
    base_text = generate_text(0, 150)
    variants = [apply_random_edits(base_text, n % 9, n) for n in range(70)]
    variants += [
        apply_random_edits(text, 1, 100 + n) for n, text in enumerate(variants[::3])
    ]
    rows = list(enumerate(variants))
    expected = brute_force_clusters(rows)
    assert 10 < len({cluster_id for _, cluster_id in expected}) < 50
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), nearness)
    assert collect_sorted_tuples(clusters_df, "doc_id", "class_id") == expected


def test_many_short_near_duplicates_are_clustered_across_blocks(spark):
    near_duplicate_rows = [
        (n, f"{generate_text(0, 40)} page{n}") for n in range(1, 1001)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [(0, generate_text(1, 40)), *near_duplicate_rows])
    )
    assert Counter(collect_sorted_tuples(clusters_df, "class_id")) == {
        (0,): 1,
        (1,): 1000,
    }


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(words)),
        (21, "\n".join(words[:84])),
        (22, " ".join(words[-83:])),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["class_id", "digest", "node", "row"]
    )
    actual = collect_sorted_tuples(
        cluster_near_duplicates(docs_df).filter("digest = 'extra'"),
        "doc_id",
        "class_id",
    )
    assert actual == brute_force_clusters(rows)
    assert {(21, 20), (22, 22), (4, 2), (6, 1)} <= set(actual)


def test_keeps_exactly_one_row_per_cluster(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=["place", "doc"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (1, 2, 5, 7, 8, 8, None, -11, 12, 2**40)
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(read_rows(sample_dir))
