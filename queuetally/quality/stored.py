"""Checks on the stored KPI table for stale or missing rows caused by insert-only loads with a short lookback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lead, struct, to_date, when

from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.times import (
    HOUR_S,
    interval_literal,
    floor_to_hour,
    hours_between,
    seconds_between,
    utc_to_local,
)
from queuetally.operators.agents import with_registered_flag
from queuetally.operators.batches import filter_new_rows
from queuetally.operators.filters import filter_summary_rows
from queuetally.operators.ranges import get_latest_stored_hours
from queuetally.operators.ranking import (
    build_cumulative_distribution,
    exact_percentiles,
)
from queuetally.operators.rollup import prepare_activity, with_local_hour
from queuetally.schemas import KPI_KEY, KPI_NAMES
from queuetally.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ZONE
from queuetally.workspace import materialize_in_memory


def reconcile_stored_kpis(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the keys that are unchanged, changed, missing from the table or orphaned in it, per day and queue.

    A duplicated key is unchanged only if all its rows match. Duplicates are collapsed in a single
    aggregation by key, so each side is shuffled once and the join reuses both shuffles.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    checksum = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in KPI_NAMES)})"
    stored_by_key = (
        stored.filter("agent IS NOT NULL")
        .withColumn("checksum", expr(checksum))
        .groupBy(*KPI_KEY)
        .agg(
            expr(
                f"struct({', '.join(f'min({name}) AS {name}' for name in KPI_NAMES)}) AS stored"
            ),
            expr("min(checksum) = max(checksum) AS copies_agree"),
            expr("sum(received) AS stored_received"),
        )
    )
    comparison = (
        recomputed.select(*KPI_KEY, struct(*KPI_NAMES).alias("fresh"))
        .join(stored_by_key, KPI_KEY, "full")
        .selectExpr(
            *KPI_KEY,
            "fresh IS NOT NULL AS is_fresh",
            "stored IS NOT NULL AS is_stored",
            "copies_agree AND fresh <=> stored AS agrees",
            "coalesce(fresh.received, 0) AS fresh_received",
            "coalesce(stored_received, 0) AS stored_received",
        )
    )
    return comparison.groupBy(to_date("hour_local").alias("date_local"), "queue").agg(
        expr("count_if(agrees) AS n_same"),
        expr("count_if(is_fresh AND is_stored AND NOT agrees) AS n_changed"),
        expr("count_if(NOT is_stored) AS n_missing"),
        expr("count_if(NOT is_fresh) AS n_orphan"),
        *build_sum_aggregates("fresh_received", "stored_received"),
    )


def keys_missed_by_lookback(
    recomputed: DataFrame,
    stored: DataFrame,
    registry: DataFrame,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Find recomputed keys that are not stored and trail their queue's high-water mark by more than the lookback."""
    beyond_lookback = (
        recomputed.join(materialize_in_memory(get_latest_stored_hours(stored)), "queue")
        .withColumn("hours_behind", hours_between("hour_local", "hwm_local"))
        .filter(col("hours_behind") > lookback_hours)
    )
    missed = with_registered_flag(filter_new_rows(beyond_lookback, stored), registry)
    return missed.select(*KPI_KEY, "hours_behind", "received", "registered")


def queue_load_status(
    stats: DataFrame,
    stored: DataFrame,
    queues: DataFrame,
    zone: str = DEFAULT_ZONE,
    max_lag_hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Report the load status of every configured, stored or source queue, with the calls after its high-water mark.

    Loads silently skip queues that are not configured, so ``unconfigured`` takes precedence.
    The other statuses are ``no_data``, ``never_loaded``, ``behind`` and ``current``.
    """
    high_water_marks = materialize_in_memory(get_latest_stored_hours(stored))
    source_summary = (
        prepare_activity(stats, zone)
        .groupBy("queue", "hour_local")
        .agg(*build_sum_aggregates("received"))
        .join(high_water_marks, "queue", "left")
        .groupBy("queue")
        .agg(
            F.max("hour_local").alias("source_hour"),
            *build_sum_aggregates(pending="if(hour_local <= hwm_local, 0, received)"),
        )
    )
    status = (
        when(isnull("queue_ord"), "unconfigured")
        .when(isnull("source_hour"), "no_data")
        .when(isnull("hwm_local"), "never_loaded")
        .when(col("hours_behind") > max_lag_hours, "behind")
        .otherwise("current")
    )
    return (
        source_summary.join(high_water_marks, "queue", "full")
        .join(queues, "queue", "full")
        .withColumn("hours_behind", hours_between("hwm_local", "source_hour"))
        .withColumn("pending_received", expr("coalesce(pending, 0)"))
        .select(
            "queue",
            status.alias("status"),
            "source_hour",
            "hwm_local",
            "hours_behind",
            "pending_received",
        )
    )


def hours_stored_incomplete(
    stats: DataFrame, stored: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Find stored keys first written before all their source rows had arrived, and count the late-arriving calls."""
    first_loads = stored.groupBy(*KPI_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    return (
        prepare_activity(stats, zone)
        .groupBy(*KPI_KEY, "arrived_at_utc")
        .agg(*build_sum_aggregates("received", n_rows="1"))
        .join(first_loads, KPI_KEY)
        .withColumn("arrived_at", utc_to_local("arrived_at_utc", zone))
        .groupBy(*KPI_KEY, "loaded_at")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(arrived_at > loaded_at, n_rows, 0)) AS n_late_rows"),
            expr("sum(if(arrived_at > loaded_at, received, 0)) AS late_received"),
            expr("max(arrived_at) AS complete_at"),
        )
        .filter("n_late_rows > 0")
    )


def stored_hour_gaps(
    stats: DataFrame, stored: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Find gaps in each queue's stored hourly history. A gap with source rows indicates missed loads, not inactivity.

    Both inputs are reduced to one row per queue and hour and unioned into a single timeline. Each
    source hour is then assigned to the preceding stored hour, which avoids a range join.
    """
    stored_hours = stored.select(
        "queue", floor_to_hour("hour_local").alias("hour_local")
    ).distinct()
    source_hours = (
        with_local_hour(filter_summary_rows(stats), zone)
        .groupBy("queue", "hour_local")
        .agg(
            *build_sum_aggregates(
                n_rows="1", calls="coalesce(n_answered, 0) + coalesce(n_abandoned, 0)"
            )
        )
    )
    timeline = stored_hours.withColumn("stored_hour", col("hour_local")).unionByName(
        source_hours, allowMissingColumns=True
    )
    queue_window = Window.partitionBy("queue")
    return (
        timeline.withColumn(
            "last_stored", F.max("stored_hour").over(queue_window.orderBy("hour_local"))
        )
        .groupBy("queue", "last_stored")
        .agg(
            *build_sum_aggregates(
                n_source_rows="if(hour_local > last_stored, n_rows, 0)",
                received="if(hour_local > last_stored, calls, 0)",
            )
        )
        .withColumn("gap_start", col("last_stored") + interval_literal(HOUR_S))
        .withColumn(
            "gap_end", lead("last_stored").over(queue_window.orderBy("last_stored"))
        )
        .withColumn("n_hours", hours_between("gap_start", "gap_end"))
        .filter("n_hours > 0")
        .select("queue", "gap_start", "gap_end", "n_hours", "n_source_rows", "received")
    )


def load_delay_by_day(stored: DataFrame, overdue_s: int = 2 * HOUR_S) -> DataFrame:
    """Summarize the delay from the end of each hour to its load time, per day and queue.

    A negative delay means the hour was stored before it ended.
    """
    delays = stored.select(
        to_date("hour_local").alias("date_local"),
        "queue",
        seconds_between("hour_local + INTERVAL 1 HOUR", "loaded_at").alias("delay_s"),
    )
    return (
        build_cumulative_distribution(delays, ["date_local", "queue"], "delay_s")
        .groupBy("date_local", "queue")
        .agg(
            *build_sum_aggregates(
                n_rows="weight",
                n_early="if(delay_s < 0, weight, 0)",
                n_overdue=f"if(delay_s > {overdue_s}, weight, 0)",
            ),
            *exact_percentiles(
                "delay_s", {"median_delay_s": "0.5", "max_delay_s": "1"}
            ),
        )
    )
