"""Toxicity scoring with a bidirectional GRU over word and character n-gram embeddings.

Each word's embedding is concatenated with the mean of its character 6-gram embeddings, so unseen variants
of a known insult are still detected. Texts are scored in overlapping windows and take the maximum window
score. Labels are document-level, so training also backpropagates through the highest-scoring window.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from queuetally.llm import gru
from queuetally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    rolling_hash,
)
from queuetally.llm.corpus import sample_labelled_documents
from queuetally.llm.texts import Texts, compute_text_columns

_WINDOW, _STRIDE = 32, 24
_N_HIDDEN, _N_EMBEDDED = 8, 8
_GRAM, _GRAM_BITS = 6, 18
_MIN_DOCS_PER_WORD = 2
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.3
_LABEL_NOISE = 0.05
_WINDOWS_PER_BATCH = 512
_PADDING_ID = -1


class _WindowedTexts(NamedTuple):
    """Texts split into sliding windows. Each window holds right-padded indices into the distinct ``words``."""

    words: Texts
    windows: np.ndarray
    window_offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary, word embeddings (the last row is for unknown words), 6-gram embeddings and GRU weights."""

    vocabulary: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: gru.Weights

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window probability and the word index at which that window starts."""
        windowed = _read(texts)
        vectors = self.embed(
            self.word_rows(windowed.words), *_hash_char_ngrams(windowed.words)
        )
        logits = self.window_logits(vectors, windowed.windows)
        non_empty = np.flatnonzero(np.diff(windowed.window_offsets))
        top_indices = _argmax_windows(logits, windowed.window_offsets)
        scores = np.zeros(len(texts))
        window_starts = np.zeros(len(texts), np.int64)
        scores[non_empty] = gru.sigmoid(logits[top_indices].astype(np.float64))
        window_starts[non_empty] = (
            top_indices - windowed.window_offsets[non_empty]
        ) * _STRIDE
        return scores, window_starts

    def word_rows(self, words: Texts) -> np.ndarray:
        """Look up each word's row index in ``word_vectors``."""
        return (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def embed(
        self, word_rows: np.ndarray, ngrams: np.ndarray, ngram_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the input vector for each word, plus a final zero vector for padding."""
        vectors = np.zeros((len(word_rows) + 1, 2 * _N_EMBEDDED), np.float32)
        vectors[:-1, :_N_EMBEDDED] = self.word_vectors.take(word_rows, axis=0)
        pooled = np.add.reduceat(
            self.gram_vectors.take(ngrams, axis=0), ngram_offsets[:-1]
        )
        vectors[:-1, _N_EMBEDDED:] = pooled / np.diff(ngram_offsets)[:, None]
        return vectors

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the logit of every window, in batches."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate([self.trace(vectors, batch).logits for batch in batches])

    def trace(self, vectors: np.ndarray, windows: np.ndarray) -> gru.ForwardCache:
        """Run the forward pass over a batch of windows."""
        return gru.forward(
            self.network, vectors.take(windows.T, axis=0).mT, windows.T != _PADDING_ID
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 4096,
    steps: int = 800,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` documents, skipping any longer than ``max_bytes``.

    Each class is capped at half of the sample; see ``sample_labelled_documents``. With no toxic examples, the
    model scores every text as non-toxic.
    """
    eligible_docs = docs.filter(octet_length("text").between(1, max_bytes))
    sample = (
        sample_labelled_documents(eligible_docs, labels, max_rows, balanced=True)
        .toArrow()
        .sort_by("doc_id")
    )
    return train_model(
        Texts.of(sample["text"]), sample["label"].to_numpy(), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``worst_window``, the word index at which the highest-scoring window starts.

    Null texts and texts without words score 0. Long texts are not truncated. Each row is scored independently
    from its text, so null and duplicate ids have no effect. Other columns pass through unless they share a name
    with an output column, and empty input produces empty output.
    """
    return docs.withColumns(
        compute_text_columns(
            model.score, "toxicity double, worst_window long", chunk_bytes=1 << 21
        )
    )


def train_model(
    texts: Texts, labels: np.ndarray, steps: int, seed: int = 0, batch_size: int = 32
) -> ToxicityModel:
    """Minimise the log loss of each text's highest-scoring window, using Adam for the GRU and SGD for embeddings.

    SGD updates an embedding in proportion to the word's frequency, which avoids overfitting to rare words.
    """
    rng = np.random.default_rng(seed)
    windowed = _read(texts)
    ngrams, ngram_offsets = _hash_char_ngrams(windowed.words)
    model = _init_model(windowed, labels, ngrams, ngram_offsets, rng)
    word_rows = model.word_rows(windowed.words)
    n_ngrams = np.diff(ngram_offsets)
    n_windows = np.diff(windowed.window_offsets)
    clean_indices, toxic_indices = (
        np.flatnonzero((labels == label) & (n_windows > 0)) for label in (0, 1)
    )
    if not (len(clean_indices) and len(toxic_indices)):
        model.network["output"][:], model.network["output_bias"][:] = 0, (
            10 if len(toxic_indices) else -10
        )
        return model
    optimizer = _Adam(model.network)
    n_toxic = batch_size // 3
    for step in range(steps):
        batch = np.concatenate(
            [
                rng.choice(toxic_indices, n_toxic),
                rng.choice(clean_indices, batch_size - n_toxic),
            ]
        )
        windows = windowed.windows[
            ranges(windowed.window_offsets[batch], n_windows[batch])
        ]
        is_word = windows != _PADDING_ID
        word_ids, windows[is_word] = np.unique(windows[is_word], return_inverse=True)
        # Word dropout forces the network to learn from character n-grams too.
        rows = np.where(
            rng.random(len(word_ids)) < 0.1, len(model.vocabulary), word_rows[word_ids]
        )
        vectors = model.embed(
            rows,
            ngrams[ranges(ngram_offsets[word_ids], n_ngrams[word_ids])],
            lengths_to_offsets(n_ngrams[word_ids]),
        )
        top_windows = windows[
            _argmax_windows(
                model.window_logits(vectors, windows),
                lengths_to_offsets(n_windows[batch]),
            )
        ]
        cache = model.trace(vectors, top_windows)
        gradients, d_inputs = gru.backward(
            model.network,
            cache,
            _noisy_log_loss_gradient(cache.logits, labels[batch]) / len(batch),
        )

        lr_scale = 1 - step / steps
        optimizer.update(gradients, _NETWORK_RATE * lr_scale)
        active_words = top_windows[top_windows != _PADDING_ID]
        updates = d_inputs.transpose(2, 0, 1)[top_windows != _PADDING_ID] * (
            _EMBEDDING_RATE * lr_scale
        )
        np.subtract.at(model.word_vectors, rows[active_words], updates[:, :_N_EMBEDDED])
        ngram_counts = n_ngrams[word_ids[active_words]]
        ngram_updates = np.repeat(
            updates[:, _N_EMBEDDED:] / ngram_counts[:, None].astype(np.float32),
            ngram_counts,
            axis=0,
        )
        np.subtract.at(
            model.gram_vectors,
            ngrams[ranges(ngram_offsets[word_ids[active_words]], ngram_counts)],
            ngram_updates,
        )
    return model


def _noisy_log_loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss gradient under label noise, down-weighting labels the model confidently disagrees with."""
    probs = gru.sigmoid(logits)
    likelihood = np.where(labels, 1 - _LABEL_NOISE, _LABEL_NOISE).astype(logits.dtype)
    return probs - probs * likelihood / (
        probs * likelihood + (1 - probs) * (1 - likelihood)
    )


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: gru.Weights) -> None:
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def update(self, gradients: gru.Weights, learning_rate: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._n_steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._n_steps) / denominator
            )


def _read(texts: Texts) -> _WindowedTexts:
    """Lowercase the texts, split them on whitespace and ASCII punctuation, and group the words into windows."""
    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))
    words, word_offsets = texts.lowered().words(dropped=is_punctuation.take(texts.data))
    encoded = words.to_arrow().dictionary_encode()
    n_words = np.diff(word_offsets)
    n_windows = np.where(
        n_words > 0, 1 - np.minimum(_WINDOW - n_words, 0) // _STRIDE, 0
    )
    window_offsets = lengths_to_offsets(n_windows)
    text_indices = offsets_to_parent_indices(window_offsets)
    positions = (
        word_offsets[text_indices]
        + _STRIDE * ranges(np.zeros_like(n_windows), n_windows)
    )[:, None] + np.arange(_WINDOW)
    positions[positions >= word_offsets[text_indices + 1, None]] = len(words)
    windows = np.append(encoded.indices.to_numpy(), np.int32(_PADDING_ID)).take(
        positions
    )
    return _WindowedTexts(Texts.of(encoded.dictionary), windows, window_offsets)


def _hash_char_ngrams(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 6-grams of the space-padded words and per-word offsets into them."""
    padded_offsets = lengths_to_offsets(np.maximum(words.lengths + 2, _GRAM))
    padded = np.full(padded_offsets[-1] + _GRAM, ord(" "), np.uint8)
    padded[ranges(padded_offsets[:-1] + 1, words.lengths)] = words.data
    n_ngrams = np.diff(padded_offsets) - _GRAM + 1
    hashes = rolling_hash(padded, _GRAM)[ranges(padded_offsets[:-1], n_ngrams)]
    return (hashes >> 64 - _GRAM_BITS).astype(np.int32), lengths_to_offsets(n_ngrams)


def _argmax_windows(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the highest-logit window for each non-empty text, taking the first on ties."""
    return np.lexsort((-logits, offsets_to_parent_indices(offsets)))[
        offsets[:-1][np.diff(offsets) > 0]
    ]


def _init_model(
    windowed: _WindowedTexts,
    labels: np.ndarray,
    ngrams: np.ndarray,
    ngram_offsets: np.ndarray,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialise the model, warm-starting embeddings from how confidently each term is associated with toxic texts."""
    doc_freqs = np.zeros((2, len(windowed.words) + 1))
    for label, windows in zip(
        labels, np.split(windowed.windows, windowed.window_offsets[1:-1])
    ):
        doc_freqs[int(label), windows] += 1
    doc_freqs = doc_freqs[:, :-1]
    vocab_indices = np.flatnonzero(doc_freqs.sum(axis=0) >= _MIN_DOCS_PER_WORD)
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)

    def init_embeddings(
        clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        vectors = np.zeros((len(clean_counts), _N_EMBEDDED), np.float32)
        vectors[:, 0] = (
            3
            * np.maximum(
                _wilson_lower_bound(toxic_counts, clean_counts + toxic_counts)
                - base_rate,
                0,
            )
            / (1 - base_rate)
        )
        return vectors

    ngram_freqs = [
        np.bincount(
            ngrams, counts[offsets_to_parent_indices(ngram_offsets)], 1 << _GRAM_BITS
        )
        for counts in doc_freqs
    ]
    return ToxicityModel(
        windowed.words.to_arrow().take(vocab_indices),
        init_embeddings(*np.pad(doc_freqs[:, vocab_indices], ((0, 0), (0, 1)))),
        init_embeddings(*ngram_freqs),
        gru.init_weights(2 * _N_EMBEDDED, _N_HIDDEN, rng),
    )


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 2.5
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z**2 / 4
    )
    return (successes + z**2 / 2 - margin) / (trials + z**2)
