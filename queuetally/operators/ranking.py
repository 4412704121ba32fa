"""Exact row numbers and percentiles for groups too large for one task.

A window over a whole group, or over a whole table, sorts it on a single executor. These operators
split each group into slices, rank within each slice, and run the group-wide window over slice totals only.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from queuetally.workspace import materialize

# Number of consecutive integer values in each slice of a distribution.
_VALUES_PER_SLICE = 4096


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    size_column: str | None = None,
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number by ``order_by`` within each group (or over all rows).

    The columns in ``within`` must not be null. ``size_column`` names an optional column for the
    number of rows in the group.
    """
    sort_cols = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return with_presorted_position(sorted_df, spark_partition_id(), within, size_column)


def with_presorted_position(
    df: DataFrame,
    slice_id: Column,
    within: Sequence[str] = (),
    size_column: str | None = None,
) -> DataFrame:
    """Like ``with_position``, but skip the shuffle for rows that are already sorted.

    Each slice, such as a sorted file, must be read by one task. Slices are ordered by the value of
    ``slice_id``.
    """
    slice_key = [*within, "_slice"]
    # Generated ids and sampled range boundaries are non-deterministic, so materialize before counting.
    sliced_df = materialize(
        df.withColumns({"_slice": slice_id, "_serial": monotonically_increasing_id()})
    )
    group_window = Window.partitionBy(*within)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets_df = materialize(
        sliced_df.groupBy(*slice_key)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *slice_key,
            (rows_before - col("_first")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    size_cols = [col("_size").alias(size_column)] if size_column else []
    return sliced_df.join(offsets_df, slice_key).select(
        expr("_serial + _offset + 1 AS position"), *df.columns, *size_cols
    )


def build_cumulative_distribution(
    df: DataFrame, within: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return ``weight``, ``weight_below`` and ``total_weight`` per group and distinct integer in ``value_col``.

    Equal values are partially aggregated before the shuffle, so a very frequent value does not cause skew.
    """
    slice_key = [*within, "_slice"]
    histogram_df = materialize(
        df.groupBy(*within, value_col)
        .agg(expr(f"sum({weight}) AS weight"))
        .withColumn("_slice", expr(f"div({value_col}, {_VALUES_PER_SLICE})"))
    )
    group_window = Window.partitionBy(*within)
    slice_totals_df = materialize(
        histogram_df.groupBy(*slice_key)
        .agg(F.sum("weight").alias("weight"))
        .select(
            *slice_key,
            (
                F.sum("weight").over(group_window.orderBy("_slice")) - col("weight")
            ).alias("_before"),
            F.sum("weight").over(group_window).alias("total_weight"),
        )
    )
    weight_below_in_slice = F.sum("weight").over(
        Window.partitionBy(*slice_key).orderBy(value_col)
    ) - col("weight")
    return histogram_df.join(slice_totals_df, slice_key).select(
        *within,
        value_col,
        "weight",
        (col("_before") + weight_below_in_slice).alias("weight_below"),
        "total_weight",
    )


def exact_percentiles(value_col: str, quantiles: Mapping[str, str]) -> list[Column]:
    """Build percentile aggregates over the output of ``build_cumulative_distribution``.

    Each returns the smallest value whose cumulative weight reaches the quantile. ``quantiles`` maps an output
    column name to a quantile given as a string, such as ``"0.999"``, so the comparison uses exact integer arithmetic.
    """
    agg_exprs = []
    for name, quantile_str in quantiles.items():
        quantile = Fraction(quantile_str)
        condition = f"(weight_below + weight) * {quantile.denominator} >= total_weight * {quantile.numerator}"
        agg_exprs.append(expr(f"min({value_col}) FILTER (WHERE {condition}) AS {name}"))
    return agg_exprs
