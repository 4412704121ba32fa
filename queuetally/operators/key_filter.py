"""Bloom-style prefiltering that drops non-matching rows before they are shuffled for a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 1 << 18


def prefilter_by_key(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key occurs in ``other_df`` (null-safe), plus some false positives."""
    return (
        flag_possible_matches(df, other_df, join_keys, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def flag_possible_matches(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that depends only on the key and is true for every key in ``other_df``, plus some false positives.

    The keys are hashed into a bounded-size bitmap, which is broadcast so ``df`` is not shuffled. The false positive
    rate is about 6% at a million keys. With many more keys the filter loses selectivity but remains correct.
    """
    key_hash = xxhash64(*join_keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    return joined_df.withColumn(
        flag_col, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")
