"""Queries that run the corpus operators with production settings on a data directory's ``documents`` and ``labels``.

Each query returns one narrow row per document, with digests in place of texts and token id lists.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, sha2, size

from queuetally.llm import byte_bpe, lm_scoring, mixing, quality_rules
from queuetally.llm.context_shards import fit_context_mixing
from queuetally.llm.corpus import in_fold, read_documents, read_labels
from queuetally.llm.near_duplicates import cluster_near_duplicates
from queuetally.llm.quality_classifier import KnnModel, fit_knn_model, score_quality
from queuetally.llm.repeated_passages import remove_repeats
from queuetally.llm.texts import Texts, text_bytes
from queuetally.llm.token_files import read_token_files, write_token_files
from queuetally.llm.toxicity import fit_toxicity, score_toxicity
from queuetally.workspace import materialize, new_run_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# Folds (each a fifth of the ids) held out from classifier and language model training.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
END_OF_DOCUMENT_ID = 2


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level BPE vocabulary."""
    return byte_bpe.read_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> KnnModel:
    """Train the quality classifier on the labelled ``docs`` outside the test fold."""
    return fit_knn_model(
        docs, _read_training_labels(docs.sparkSession, data_dir, "quality")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, cyclic source weights 3, 1, 2, and at most two copies per document."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (3, 1, 2)), budget=1.5, max_copies=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier passages of 100+ bytes, and a digest of the remainder."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's smallest id."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its result under the base and current policies."""
    metrics_df = materialize(
        quality_rules.compute_quality_metrics(read_documents(spark, data_dir))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failures"))
    remaining_cols = [name for name in metrics_df.columns if name not in leading_cols]
    return quality_rules.apply_policy(metrics_df).select(
        *leading_cols,
        base_failed.alias("base_failed"),
        "kept",
        "policy_version",
        *remaining_cols,
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = new_run_path(spark, "token-files")
    vocab_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir),
        path,
        vocab_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from the kNN classifier."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        score_quality(docs, train_quality_model(docs, data_dir)),
        "quality",
        QUALITY_THRESHOLD,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    plan = plan_standard_mix(read_documents(spark, data_dir))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the word offset of its most toxic passage."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        score_toxicity(docs, model), "toxicity", TOXICITY_THRESHOLD, "worst_window"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its byte-level BPE ids and decoded bytes."""
    ranks = load_multilingual_ranks(tokenizer_dir)
    id_strings = pa.array(np.arange(max(ranks.values()) + 1)).cast(pa.string())

    def compute_digests(texts: Texts, ids: pa.ListArray, decoded: Texts) -> list:
        joined_ids = Texts.of(
            pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, id_strings.take(ids.values)), ","
            )
        )
        hashes = (
            [hashlib.sha256(value).hexdigest() for value in strings]
            for strings in (joined_ids, decoded)
        )
        return [ids.value_lengths(), *hashes]

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return byte_bpe.encode_and_decode(docs, ranks, compute_digests, schema).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and a word unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    train_df = docs.filter(~held_out)
    unigrams = lm_scoring.fit_unigrams(train_df)
    return lm_scoring.score_documents(
        docs, unigrams, fit_context_mixing(train_df)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_name: str
) -> DataFrame:
    return read_labels(spark, data_dir, label_name).filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float, *extra_cols: str
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
        *extra_cols,
    )
