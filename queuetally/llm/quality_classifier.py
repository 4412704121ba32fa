"""Document quality classifier using k-nearest neighbours (kNN) in a latent semantic space.

Each text has three feature groups: hashed words, character-class trigrams, and the distances between
repeated word bigrams. The space is the truncated SVD of a labelled sample's TF-IDF matrix. The sample's
vectors are sent to every task, which compares each document with all of them, so scoring needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from queuetally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    shift_within_groups,
)
from queuetally.llm.corpus import WORD_PATTERN, sample_labelled_documents
from queuetally.llm.texts import Texts, list_array, flatten_lists, compute_text_columns

# Character classes. One extra class covers all other ASCII; non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
# Column offsets of the word, character-class trigram and repeat-distance features.
_FEATURE_GROUP_OFFSETS = lengths_to_offsets([1024, _N_CHAR_CLASSES**3, 32])
_N_TERMS = int(_FEATURE_GROUP_OFFSETS[-1])
_NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class KnnModel:
    """Fitted kNN model: IDF weights, the SVD ``basis``, and the training sample's unit ``vectors`` and ``labels``."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: Texts) -> np.ndarray:
        """Return the cosine-weighted fraction of label 1 among each text's nearest neighbours, including ties."""
        counts = count_terms(texts)
        scores = np.full(len(texts), _NEUTRAL_SCORE)
        if len(self.labels):
            similarities = (
                _normalize_rows(_apply_tfidf(counts, self.idf) @ self.basis)
                @ self.vectors.T
            )
            kth = max(len(self.labels) - self.neighbours, 0)
            min_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
            text_idx, neighbour_idx = np.nonzero(
                similarities >= np.maximum(min_similarity, 0)
            )
            votes = similarities[text_idx, neighbour_idx]
            positive, total = (
                np.bincount(text_idx, weights, len(texts))
                for weights in (votes * self.labels[neighbour_idx], votes)
            )
            np.divide(positive, total, out=scores, where=total > 0)
        return scores * counts[:, : _FEATURE_GROUP_OFFSETS[1]].any(axis=1)


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4096,
    dimensions: int = 64,
    neighbours: int = 7,
) -> KnnModel:
    """Fit the model on at most ``max_rows`` labelled documents that contain words; see ``sample_labelled_documents``.

    Model size depends only on the parameters: about 1.5 MB with the defaults.
    """

    def compute_term_counts(texts: Texts) -> list:
        return [
            list_array(count_terms(texts).ravel(), np.arange(len(texts) + 1) * _N_TERMS)
        ]

    sample = sample_labelled_documents(docs, labels, max_rows)
    sample = sample.filter(sample["text"].rlike(WORD_PATTERN)).withColumns(
        compute_text_columns(compute_term_counts, "counts array<float>")
    )
    sample = sample.drop("text").toArrow().sort_by("doc_id")
    counts = flatten_lists(sample["counts"].combine_chunks())[0].reshape(-1, _N_TERMS)
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _apply_tfidf(counts, idf)
    basis = _top_singular_vectors(tfidf, dimensions)
    return KnnModel(
        idf,
        basis,
        _normalize_rows(tfidf @ basis),
        sample["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: KnnModel) -> DataFrame:
    """Add a ``quality`` score between 0 and 1.

    Null texts and texts without words score 0; texts with no neighbours score 0.5. Runtime is proportional to
    text length. Each row is scored independently from its text, so null and duplicate ids have no effect.
    Other columns pass through, an existing ``quality`` is replaced, and empty input gives empty output.
    """
    return docs.withColumns(
        compute_text_columns(
            lambda texts: [model.score(texts)], "quality double", chunk_bytes=1 << 18
        )
    )


def count_terms(texts: Texts) -> np.ndarray:
    """Return the document-term count matrix, with one row per text."""
    words, word_offsets = texts.lowered().words()
    hashes = words.hashes()
    word_text_idx = offsets_to_parent_indices(word_offsets)
    bigram_keys = (
        mix64(
            shift_within_groups(hashes, word_offsets, 0) + word_text_idx.view(np.uint64)
        )
        + hashes
    )
    feature_groups = [
        (word_text_idx, (hashes % np.uint64(_FEATURE_GROUP_OFFSETS[1])).view(np.int64)),
        (offsets_to_parent_indices(texts.offsets), _char_class_trigrams(texts)),
        (word_text_idx, _bucket_repeat_distances(bigram_keys)),
    ]
    counts = [
        np.bincount(text_idx * width + term_idx, minlength=len(texts) * width).reshape(
            -1, width
        )
        for (text_idx, term_idx), width in zip(
            feature_groups, np.diff(_FEATURE_GROUP_OFFSETS)
        )
    ]
    return np.hstack(counts, dtype=np.float32)


def _char_class_trigrams(texts: Texts) -> np.ndarray:
    class_by_byte = np.where(np.arange(256) < 128, len(_CHAR_CLASSES), 0).astype(
        np.int16
    )
    for class_id, chars in enumerate(_CHAR_CLASSES):
        class_by_byte[list(chars.encode())] = class_id
    trigrams = class_ids = class_by_byte.take(texts.data)
    for _ in range(2):
        class_ids = shift_within_groups(
            class_ids, texts.offsets, class_by_byte[ord("\n")]
        )
        trigrams = trigrams * _N_CHAR_CLASSES + class_ids
    return trigrams


def _bucket_repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each key's previous occurrence, or 0 for a first occurrence."""
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys), np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)
    return np.frexp(distances)[1]


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF with square-root frequencies, L2-normalising each feature group so that words do not dominate."""
    return np.hstack(
        [
            _normalize_rows(group)
            for group in np.split(
                np.sqrt(counts) * idf, _FEATURE_GROUP_OFFSETS[1:-1], axis=1
            )
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], dimensions + 16), np.float32
    )
    for _ in range(3):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:dimensions].T
    )
