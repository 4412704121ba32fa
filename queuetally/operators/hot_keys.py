"""Salted joins that spread skewed keys across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from queuetally.operators.key_filter import flag_possible_matches


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    hot_rows: int = 1 << 20,
) -> DataFrame:
    """Compute ``df.join(lookup_df, join_keys, how)``, salting keys that have more than ``hot_rows`` rows.

    Only the ``lookup_df`` rows of hot keys are replicated. Detecting them takes an extra pass over the key columns,
    so ``df`` should be materialized. The salt is derived from the input partition id, which spreads even identical
    rows and stays deterministic across task retries.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        df.groupBy(*join_keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > hot_rows)
    )
    salts_per_key = when(col("_is_hot"), n_salts).otherwise(1)
    df, lookup_df = (
        flag_possible_matches(side, hot_keys_df, join_keys, "_is_hot")
        for side in (df, lookup_df)
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key).drop(
        "_is_hot"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    ).drop("_is_hot")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
