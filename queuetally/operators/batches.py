"""Validate, deduplicate and classify batch rows. The first write of a key wins; values are not compared."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from queuetally.functions.text import is_present
from queuetally.functions.times import timestamp_ntz_literal
from queuetally.operators.limits import NO_LIMITS, ColumnLimits, first_limit_violation
from queuetally.schemas import KPI_KEY, KPI_ROWS

# The values of the ``outcome`` column.
INSERTED = "inserted"
DUPLICATE = "duplicate"
REJECTED = "rejected"
AUDIT_COUNTS = ["total", "inserted", "duplicates", "rejected"]


def with_reject_reason(df: DataFrame, has_bad_value: Column | None = None) -> DataFrame:
    """Add ``reject_reason``: ``null_key`` or ``bad_value`` for rows that cannot be stored, otherwise null.

    A row with an incomplete key would never match a stored row, so every load would insert it again.
    """
    has_key = isnotnull("hour_local") & is_present("agent") & is_present("queue")
    reason = when(~has_key, "null_key")
    if has_bad_value is not None:
        reason = reason.when(has_bad_value, "bad_value")
    return df.withColumn("reject_reason", reason)


def split_rejected_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejected)`` based on ``reject_reason``."""
    return df.filter("reject_reason IS NULL").drop("reject_reason"), df.filter(
        "reject_reason IS NOT NULL"
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str] = KPI_KEY
) -> DataFrame:
    """Return the batch rows whose key is not in ``stored_df``."""
    return batch_df.join(_distinct_keys(stored_df, key), list(key), "left_anti")


def filter_duplicate_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str] = KPI_KEY
) -> DataFrame:
    """Return the batch rows whose key is in ``stored_df``, once each even if the key is stored multiple times."""
    return batch_df.join(_distinct_keys(stored_df, key), list(key), "left_semi")


def filter_new_rows_null_safe(
    batch_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``filter_new_rows``, but compare nullable keys with null-safe equality."""
    join_condition = expr(" AND ".join(f"batch.{name} <=> seen.{name}" for name in key))
    return batch_df.alias("batch").join(
        existing_df.select(*key).alias("seen"), join_condition, "left_anti"
    )


def dedup_batch(
    df: DataFrame, order_by: Sequence[str], key: Sequence[str] = KPI_KEY
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Partial aggregation deduplicates each task's rows pre-shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    )
    return deduped_df.select(*key, "_first.*").select(*df.columns)


def with_stored_flag(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add ``is_stored``, which is true if the row's key is in ``stored_df`` and null otherwise."""
    return batch_df.join(
        _distinct_keys(stored_df, KPI_KEY).withColumn("is_stored", lit(True)),
        KPI_KEY,
        "left",
    )


def classify_batch(
    batch_df: DataFrame, stored_df: DataFrame, limits: ColumnLimits = NO_LIMITS
) -> DataFrame:
    """Add ``reject_reason``, ``bad_column`` and ``outcome`` to a batch with distinct keys, in a single join.

    The target's ``limits`` apply only to new rows: a row with a stored key is a duplicate regardless of its values.
    """
    violation = when(
        expr("reject_reason IS NULL AND is_stored IS NULL"),
        first_limit_violation(limits),
    )
    outcome = (
        when(isnotnull("reject_reason"), REJECTED)
        .when(col("is_stored"), DUPLICATE)
        .otherwise(INSERTED)
    )
    return (
        with_stored_flag(with_reject_reason(batch_df), stored_df)
        .withColumn("broken", violation)
        .withColumn("reject_reason", coalesce("reject_reason", "broken.reason"))
        .withColumns({"bad_column": col("broken.bad_column"), "outcome": outcome})
        .drop("is_stored", "broken")
    )


def stamp_load_time(kpis_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Select the stored schema: the 24 KPI columns plus a ``loaded_at`` timestamp shared by the whole run."""
    return kpis_df.select(
        *KPI_ROWS.names, timestamp_ntz_literal(loaded_at).alias("loaded_at")
    )


def load_audit(classified_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return ``status``, ``backfilled`` and batch row counts by outcome for each queue in ``ranges_df``."""
    counts_df = classified_df.groupBy("queue").agg(
        expr("count(*) AS total"),
        expr(f"count_if(outcome = '{INSERTED}') AS inserted"),
        expr(f"count_if(outcome = '{DUPLICATE}') AS duplicates"),
        expr(f"count_if(outcome = '{REJECTED}') AS rejected"),
    )
    return (
        ranges_df.join(counts_df, "queue", "left")
        .fillna(0, subset=AUDIT_COUNTS)
        .selectExpr(
            "queue",
            "if(total = 0, 'empty', 'ok') AS status",
            "backfilled",
            *AUDIT_COUNTS,
        )
    )


def _distinct_keys(stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys. Duplicates are combined before the shuffle, which the join then reuses."""
    # Force a sort-merge join: keys compress so well that the planner would otherwise broadcast millions of them.
    return stored_df.select(*key).distinct().hint("merge")
