"""Incremental load ranges per queue. High-water marks are derived from the KPI table, so they cannot go stale."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from queuetally.functions.times import (
    HOUR_S,
    interval_literal,
    local_to_utc,
    subtract_lookback,
    timestamp_ntz_literal,
    utc_to_local,
)
from queuetally.operators.filters import (
    ReadableSource,
    TimeRange,
    filter_queue_ranges,
    filter_by_time_ranges,
    collect_queue_names,
    build_time_ranges,
)
from queuetally.schemas import BY_LOCAL_HOUR, BY_UTC_START
from queuetally.settings import LoadSettings
from queuetally.workspace import materialize_in_memory

# An active queue is expected to have a stored hour within this window of the current time.
_RECENT_WINDOW = timedelta(days=3)


def get_latest_stored_hours(stored_df: DataFrame) -> DataFrame:
    """Return the latest stored hour of each queue as ``hwm_local``."""
    return stored_df.groupBy("queue").agg(F.max("hour_local").alias("hwm_local"))


def high_water_marks(
    kpi_table: ReadableSource, queues: DataFrame, now_local: datetime
) -> DataFrame:
    """Add ``hwm_local`` to ``queues``; it is null for a queue that has never been loaded.

    Scanning the last few days, or the last day reported by the table, finds the high-water mark of nearly every
    queue. Older history is scanned only for the remaining queues, so an hourly load does not read years of data.
    """
    queue_names = collect_queue_names(queues)
    cutoff_date = (now_local - _RECENT_WINDOW).date()
    last_days = (
        {} if isinstance(kpi_table, DataFrame) else kpi_table.last_days(queue_names)
    )
    bounds = [
        (name, datetime.combine(last_days.get(name, cutoff_date), time.min), None)
        for name in queue_names
    ]
    recent_df = materialize_in_memory(
        queues.join(
            get_latest_stored_hours(
                filter_by_time_ranges(
                    kpi_table, build_time_ranges(bounds), BY_LOCAL_HOUR
                )
            ),
            "queue",
            "left",
        )
    )
    inactive_df = recent_df.filter("hwm_local IS NULL").drop("hwm_local")
    older_df = get_latest_stored_hours(
        filter_by_time_ranges(
            kpi_table,
            [TimeRange(queues=collect_queue_names(inactive_df))],
            BY_LOCAL_HOUR,
        )
    )
    return materialize_in_memory(
        recent_df.filter("hwm_local IS NOT NULL").unionByName(
            inactive_df.join(older_df, "queue", "left")
        )
    )


def load_ranges(
    kpi_table: ReadableSource, queues: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return each queue's ``start_utc`` (high-water mark minus the lookback) and ``end_utc`` (the current time).

    A queue that has never been loaded starts at the configured start date. The lookback may extend before that date.
    """
    hwm_df = high_water_marks(kpi_table, queues, settings.loaded_at)
    incremental_start = subtract_lookback("hwm_utc", settings.lookback_hours)
    return hwm_df.withColumn(
        "hwm_utc", local_to_utc("hwm_local", settings.zone)
    ).select(
        "queue",
        "queue_ord",
        "hwm_local",
        coalesce(incremental_start, timestamp_ntz_literal(settings.start_utc)).alias(
            "start_utc"
        ),
        timestamp_ntz_literal(settings.end_utc).alias("end_utc"),
        lit(False).alias("backfilled"),
    )


def build_history_ranges(queues: DataFrame, settings: LoadSettings) -> DataFrame:
    """Build ranges from the start date to the current time for all queues, ignoring their high-water marks."""
    bounds = {
        "start_utc": timestamp_ntz_literal(settings.start_utc),
        "end_utc": timestamp_ntz_literal(settings.end_utc),
    }
    return materialize_in_memory(queues).withColumns(bounds | {"backfilled": lit(True)})


def apply_backfill_ranges(
    ranges_df: DataFrame, triggered_df: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Reset the ranges of the queues in ``triggered_df`` to the start date and flag them as ``backfilled``."""
    flags_df = triggered_df.selectExpr("queue", "true AS triggered").distinct()
    updates = {
        "start_utc": when(
            col("triggered"), timestamp_ntz_literal(settings.start_utc)
        ).otherwise(col("start_utc")),
        "backfilled": isnotnull("triggered"),
    }
    return materialize_in_memory(
        ranges_df.join(flags_df, "queue", "left").withColumns(updates).drop("triggered")
    )


def apply_load_ranges(source: ReadableSource, ranges_df: DataFrame) -> DataFrame:
    """Keep the source rows that start within their own queue's range, both ends inclusive."""
    return filter_queue_ranges(
        source, ranges_df.select("queue", "start_utc", "end_utc"), BY_UTC_START
    )


def filter_stored_by_ranges(
    kpi_table: ReadableSource, ranges_df: DataFrame, zone: str
) -> DataFrame:
    """Return the stored rows whose keys a load over ``ranges_df`` could produce again.

    The margin covers a range that starts mid-hour and a DST transition at either end.
    """
    margin = interval_literal(2 * HOUR_S)
    bounds_df = ranges_df.select(
        "queue",
        utc_to_local("start_utc", zone) - margin,
        utc_to_local("end_utc", zone) + margin,
    )
    return filter_queue_ranges(kpi_table, bounds_df, BY_LOCAL_HOUR)
