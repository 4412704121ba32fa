from collections import Counter
from itertools import combinations
from textwrap import wrap

import numpy as np
import pytest
from pyspark.sql.functions import lit

from queuetally.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

HIGH_PRECISION_SKETCH = OrderMinHash(n_tuples=4096)


def estimate_similarity(left, right, sketch=HIGH_PRECISION_SKETCH):
    return np.mean(
        np.array(wrap(sketch.of_text(left.encode()), 8))
        == wrap(sketch.of_text(right.encode()), 8)
    )


def exact_match_probability(left, right):
    """Return the probability that both texts sample the same two (k-mer, occurrence) pairs in the same order."""

    def get_kmer_positions(text):
        padded = b"\xff" * 7 + text.encode() + b"\xff" * 7
        occurrences = Counter()
        positions = {}
        for position in range(len(padded) - 7):
            kmer = padded[position : position + 8]
            occurrences[kmer] += 1
            positions[kmer, occurrences[kmer]] = position
        return positions

    left_positions = get_kmer_positions(left)
    right_positions = get_kmer_positions(right)
    n_kmers = len(left_positions | right_positions)
    shared_kmers = [kmer for kmer in left_positions if kmer in right_positions]
    n_concordant_pairs = sum(
        right_positions[first] < right_positions[second]
        for first, second in combinations(shared_kmers, 2)
    )
    return n_concordant_pairs / (n_kmers * (n_kmers - 1) / 2)


@pytest.mark.parametrize(
    "other",
    [
        generate_text(1) + generate_text(2),
        generate_text(1) + generate_text(3),
        generate_text(2) + generate_text(1),
        generate_text(1) + "edit" + generate_text(2),
        generate_text(4),
    ],
    ids=["equal", "half replaced", "halves swapped", "one insertion", "unrelated"],
)
def test_similarity_approximates_exact_match_probability(other):
    text = generate_text(1) + generate_text(2)
    assert estimate_similarity(text, other) == pytest.approx(
        exact_match_probability(text, other), abs=0.03
    )


def test_similarity_is_sensitive_to_order_and_repetition():
    text = generate_text(1) + generate_text(2)
    unordered_sketch = OrderMinHash(tuple_size=1, n_tuples=1024)
    assert (
        estimate_similarity(text, generate_text(2) + generate_text(1), unordered_sketch)
        > 0.9
        > 0.6
        > estimate_similarity(text, generate_text(2) + generate_text(1))
    )
    assert estimate_similarity(text, text * 4, unordered_sketch) < 0.35


def test_edge_case_rows(spark):
    sketch = OrderMinHash()
    fingerprints_df = add_fingerprints(
        make_documents_df(spark, make_edge_case_rows(), clashing=["fingerprint"])
    )
    actual = collect_sorted_tuples(
        fingerprints_df,
        "doc_id",
        "fingerprint",
        fingerprint_similarity(
            "fingerprint", lit(sketch.of_text(generate_text(8).encode()))
        ),
    )
    assert actual == sort_rows(
        (
            doc_id,
            sketch.of_text((text or "").encode()),
            float(estimate_similarity(text or "", generate_text(8), sketch)),
        )
        for doc_id, text in make_edge_case_rows()
    )
    assert {len(fingerprint) for _, fingerprint, _ in actual} == {8 * sketch.n_tuples}


def test_fingerprint_covers_end_of_long_text():
    assert (
        0.05
        < estimate_similarity(
            generate_text(1, 20_000) + generate_text(2, 10_000),
            generate_text(1, 20_000) + "x" * 70_000,
            OrderMinHash(),
        )
        < 0.6
    )


def test_empty_table(spark):
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
