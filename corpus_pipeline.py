"""Training data pipeline: quality filtering, document and passage deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Every stage treats null text as empty, never truncates long text, sorts
null ids last, passes other columns through unchanged, and returns an empty result for empty input.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from queuetally.llm.byte_bpe import encode_and_decode
from queuetally.llm.corpus import read_documents, nest_row
from queuetally.llm.mixing import apply_mix
from queuetally.llm.near_duplicates import drop_near_duplicates
from queuetally.llm.quality_classifier import score_quality
from queuetally.llm.queries import (
    QUALITY_THRESHOLD,
    load_multilingual_ranks,
    train_quality_model,
    plan_standard_mix,
)
from queuetally.llm.repeated_passages import strip_repeats
from queuetally.llm.texts import Texts
from queuetally.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with no words. Identical texts score the same."""
    scored_df = score_quality(
        nest_row(docs, text=col("text")), train_quality_model(docs, sf_dir)
    )
    return scored_df.filter(col("quality") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and one copy of any duplicate row."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that repeat an earlier 100-byte span, drop emptied documents and recompute ``n_chars``."""
    return strip_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that every source, including null, approximates its target."""
    return apply_mix(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""

    def build_token_columns(
        texts: Texts, token_ids: pa.ListArray, decoded_texts: Texts
    ) -> list:
        return [
            token_ids,
            token_ids.value_lengths(),
            [
                text == decoded
                for text, decoded in zip(texts, decoded_texts, strict=True)
            ],
        ]

    schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    return encode_and_decode(
        docs, load_multilingual_ranks(), build_token_columns, schema
    ).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
