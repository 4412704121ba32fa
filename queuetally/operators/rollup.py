"""Aggregate interval rows into hourly sums and KPIs with one scan and one shuffle."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, rtrim, to_date, trunc

from queuetally.functions.kpis import (
    SUM_TERMS,
    build_counter_aggregates,
    build_kpi_columns,
    build_sum_aggregates,
)
from queuetally.functions.text import is_present
from queuetally.functions.times import SLOT_S, local_bucket_start
from queuetally.operators.filters import (
    filter_agent_allowlist,
    filter_queues,
    filter_summary_rows,
    filter_time_range,
    filter_valid_summary_rows,
)
from queuetally.schemas import COUNTERS, KPI_KEY, KPI_NAMES
from queuetally.settings import DEFAULT_ZONE


def with_local_hour(stats: DataFrame, zone: str) -> DataFrame:
    """Add ``hour_local``: the UTC hour in which the interval starts, converted to ``zone``."""
    return stats.withColumn(
        "hour_local", local_bucket_start("interval_start_utc", zone)
    )


def with_local_calendar(stats: DataFrame, zone: str) -> DataFrame:
    """Add ``hour_local``, half-hour ``slot_local``, ``date_local`` and Monday ``week_start`` from the interval start."""
    return (
        with_local_hour(stats, zone)
        .withColumn(
            "slot_local", local_bucket_start("interval_start_utc", zone, SLOT_S)
        )
        .withColumn("date_local", to_date("slot_local"))
        .withColumn("week_start", trunc("date_local", "week"))
    )


def prepare_activity(stats: DataFrame, zone: str) -> DataFrame:
    """Return valid summary rows with calendar columns, null counters filled with zero, and ``received``.

    This is the input to most reports.
    """
    rows = with_local_calendar(filter_valid_summary_rows(stats), zone).fillna(
        0, subset=list(COUNTERS)
    )
    return rows.withColumn("received", expr("n_answered + n_abandoned"))


def prepare_logged_in_activity(stats: DataFrame, zone: str) -> DataFrame:
    """Apply ``prepare_activity`` to the intervals in which the agent was logged in."""
    return prepare_activity(stats.filter("t_logged_in > 0"), zone)


def hourly_rollup(stats: DataFrame, zone: str, *extra_keys: str) -> DataFrame:
    """Compute ``n_rows`` and the 20 sums per local hour, agent and queue, without filtering the input.

    Partial aggregation runs before the shuffle, so a high-volume agent or queue does not cause skew.
    When daylight saving time ends, the two hours with the same local timestamp are merged into one row.
    """
    grouped = with_local_hour(stats, zone).groupBy(*KPI_KEY, *extra_keys)
    return grouped.agg(expr("count(*) AS n_rows"), *build_counter_aggregates())


def merge_into_rollup(
    sums: DataFrame, stats: DataFrame, zone: str, *extra_keys: str
) -> DataFrame:
    """Merge new source rows into an existing ``hourly_rollup`` result in a single shuffle."""
    group_keys = [*KPI_KEY, *extra_keys]
    sum_terms = {"n_rows": "1L"} | SUM_TERMS
    new_rows = with_local_hour(stats, zone).selectExpr(*group_keys, *sum_terms.values())
    return (
        sums.select(*group_keys, *sum_terms)
        .union(new_rows)
        .groupBy(*group_keys)
        .agg(*build_sum_aggregates(*sum_terms))
    )


def to_kpis(
    sums: DataFrame, *extra_cols: str, names: Iterable[str] = KPI_NAMES
) -> DataFrame:
    """Convert hourly sums to KPI rows, with ``extra_cols`` passed through after the KPI columns."""
    return sums.select(*KPI_KEY, *build_kpi_columns(names), *extra_cols)


def hourly_agent_sums(
    stats: DataFrame,
    queues: DataFrame,
    start_utc: datetime,
    end_utc: datetime,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Sum the summary rows per local hour, agent and listed queue.

    Both range bounds are inclusive and apply to interval starts. Rows without an agent are excluded.
    """
    rows = filter_queues(
        filter_time_range(filter_summary_rows(stats), start_utc, end_utc), queues
    )
    return hourly_rollup(rows.filter(is_present("agent")), zone)


def hourly_agent_kpis(
    stats: DataFrame,
    queues: DataFrame,
    start_utc: datetime,
    end_utc: datetime,
    zone: str = DEFAULT_ZONE,
    agents: DataFrame | None = None,
) -> DataFrame:
    """Compute the 21 KPIs from ``hourly_agent_sums``, optionally filtered to the listed ``agents``."""
    sums = hourly_agent_sums(stats, queues, start_utc, end_utc, zone)
    return to_kpis(sums if agents is None else filter_agent_allowlist(sums, agents))


def ignore_case_and_padding(rows: DataFrame) -> DataFrame:
    """Normalize keys to match a case-insensitive collation: trim trailing spaces and lowercase agent and queue."""
    lowercased = {name: lower(rtrim(name)) for name in ("agent", "queue")}
    trimmed = {name: rtrim(name) for name in ("hkey3", "hkey4")}
    return rows.withColumns(
        {
            name: value
            for name, value in (lowercased | trimmed).items()
            if name in rows.columns
        }
    )
