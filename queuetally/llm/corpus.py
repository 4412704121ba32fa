"""Readers for the document tables, and helpers shared by the operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_N_FOLDS = 5
_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from the labels table, using a ``label_col`` such as ``quality`` or ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(label_col).alias("label")
    )


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, out of five. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(fold)


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort and join key. Rows with a null id sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def nest_row(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys``, to avoid column name collisions in joins."""
    return docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unnest_row(nested_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and append ``results``, replacing any columns of the same name."""
    result_cols = [column.alias(name) for name, column in results.items()]
    return nested_df.select(
        col("row").dropFields(*results).alias("row"), *result_cols
    ).select("row.*", *results)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as ``(doc_id, label, text)``.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and
    the minimum text. If ``balanced``, each class is capped at half of ``max_rows``.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )

    def sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
        return df.orderBy(xxhash64("doc_id"), "doc_id").limit(n_rows)

    if balanced:
        sampled_labels = sample_rows(
            valid_labels.filter("label = 0"), max_rows // 2
        ).union(sample_rows(valid_labels.filter("label = 1"), max_rows // 2))
    else:
        sampled_labels = sample_rows(valid_labels, max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
