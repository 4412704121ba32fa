"""Score documents with language models trained on a corpus: a context-mixing model and a word unigram baseline.

Both models lowercase ASCII letters and count every training text. Both grow with the corpus, so only their most
frequent contexts and words are sent to every task; the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
    size,
)

from queuetally.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from queuetally.llm.context_counts import LogOddsTable
from queuetally.llm.context_mixing import compute_code_lengths
from queuetally.llm.context_shards import ContextModel, map_with_log_odds
from queuetally.llm.piece_cache import lookup_indices
from queuetally.llm.texts import Texts, list_array, text_bytes
from queuetally.workspace import materialize

_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 32
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Unigram ``(word, count)`` rows, split into an in-memory ``common`` table and a ``rare`` DataFrame.

    Each text also contributes one end-of-text token.
    """

    common: pa.Table
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_unigrams(training_docs: DataFrame, max_common: int = 1 << 19) -> UnigramModel:
    """Fit a unigram model by counting all words.

    At most ``max_common`` short words are held in memory. This limit does not affect scores.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                chunk.lowered().words()[0].to_arrow()
                for chunk in Texts.of(batch[0]).chunks(_CHUNK_BYTES)
            ]
            distinct_words, counts = (
                pa.chunked_array(words, pa.large_binary()).value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": distinct_words.cast(pa.binary()), "count": counts}
            )

    partial_counts = training_docs.select(text_bytes()).mapInArrow(
        count_words, "word binary, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word counts.
    count_histogram = (
        vocabulary.groupBy("count").agg(F.count("*").alias("n_words")).toArrow()
    )
    count, n_words = (
        column.to_numpy()
        for column in count_histogram.sort_by([("count", "descending")]).columns
    )
    max_rare_count = int(count[np.cumsum(n_words) > max_common].max(initial=0))
    is_common = (col("count") > max_rare_count) & (
        length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    n_texts = training_docs.count()
    return UnigramModel(
        common=vocabulary.filter(is_common).toArrow(),
        rare=vocabulary.filter(~is_common),
        n_texts=n_texts,
        n_tokens=int(count @ n_words) + n_texts,
        n_distinct=int(n_words.sum()) + (n_texts > 0),
    )


def score_documents(
    docs: DataFrame, unigram_model: UnigramModel, context_model: ContextModel
) -> DataFrame:
    """Return each row's ``doc_id`` and the scores of its text under both models.

    ``log10_probability`` and ``bits_per_byte`` come from the context-mixing model. ``n_tokens``, ``n_known`` and
    ``unigram_log10`` come from the unigram baseline, which uses additive smoothing of 0.5. End-of-text counts as
    one byte and one token, so null and empty texts also have finite scores. Models fitted on no rows give every bit
    a probability of 0.5 and every token a probability of 1. Rows are scored independently, even if their ids are
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    common_words = Texts.of(unigram_model.common["word"]).to_arrow()
    common_counts = unigram_model.common["count"].to_numpy()

    def score_batch(texts: Texts, log_odds: LogOddsTable) -> list:
        encoded, offsets = _dictionary_encode_words(texts)
        counts = np.append(common_counts, 0)[
            lookup_indices(common_words, encoded.dictionary)
        ]
        indices = encoded.indices.to_numpy()
        gains = np.bincount(
            offsets_to_parent_indices(offsets),
            np.log10(1 + counts / _SMOOTHING)[indices],
            len(texts),
        )
        is_unmatched = (counts == 0)[indices]
        unmatched_words = list_array(
            encoded.dictionary.take(indices[is_unmatched]).cast(pa.binary()),
            lengths_to_offsets(is_unmatched)[offsets],
        )
        return [
            compute_code_lengths(texts, log_odds),
            texts.lengths + 1,
            np.diff(offsets),
            gains,
            unmatched_words,
        ]

    schema = (
        "bits double, n_bytes long, n_words long, gain double, others array<binary>"
    )
    partial_scores = map_with_log_odds(docs, context_model, score_batch, schema)
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", explode("others").alias("word"))
        .join(unigram_model.rare, "word")
        .groupBy("row")
    )
    rare_scores = rare_scores.agg(
        F.count("*").alias("n_rare"),
        F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
    )

    # Score every token as out-of-vocabulary, then add the log-probability gain from its count.
    oov_log10 = np.log10(
        _SMOOTHING
        / (unigram_model.n_tokens + _SMOOTHING * (unigram_model.n_distinct + 1))
    )
    end_token_gain = np.log10(1 + unigram_model.n_texts / _SMOOTHING)
    n_tokens = col("n_words") + 1
    scored = (
        partial_scores.withColumn("others", size("others"))
        .join(rare_scores, "row", "left")
        .fillna(0, ["n_rare", "rare_gain"])
    )
    return scored.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (expr("n_words - others + n_rare") + int(unigram_model.n_texts > 0)).alias(
            "n_known"
        ),
        (
            n_tokens * float(oov_log10)
            + expr("gain + rare_gain")
            + float(end_token_gain)
        ).alias("unigram_log10"),
        expr("-bits * log10(2) AS log10_probability"),
        expr("bits / n_bytes AS bits_per_byte"),
    )


def _dictionary_encode_words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as one dictionary-encoded array, and each text's offsets into it."""
    words, offsets = zip(*(chunk.words() for chunk in texts.chunks(_CHUNK_BYTES)))
    encoded = pa.concat_arrays(
        [chunk_words.to_arrow() for chunk_words in words]
    ).dictionary_encode()
    return encoded, lengths_to_offsets(np.concatenate(list(map(np.diff, offsets))))
