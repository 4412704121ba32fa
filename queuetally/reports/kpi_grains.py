"""KPI aggregations at grains other than hour, agent and queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, substring_index, trunc

from queuetally.functions.kpis import (
    CALL_KPI_NAMES,
    build_counter_aggregates,
    build_kpi_columns,
    build_sum_aggregates,
)
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.rollup import with_local_calendar
from queuetally.schemas import CALL_COUNTERS
from queuetally.settings import DEFAULT_ZONE


def daily_agent_kpis(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the 21 KPIs and the number of hours with data, per local day, agent and queue."""
    group_cols = ["date_local", "agent", "queue"]
    # A day's hours fit in one bitmask, which avoids the second shuffle of a distinct count.
    n_hours = expr(
        "bigint(bit_count(bit_or(shiftleft(1, hour(slot_local))))) AS n_hours"
    )
    daily_totals = (
        with_local_calendar(filter_valid_summary_rows(stats), zone)
        .groupBy(*group_cols)
        .agg(n_hours, *build_counter_aggregates())
    )
    return daily_totals.select(*group_cols, "n_hours", *build_kpi_columns())


def hourly_queue_kpis(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the 21 KPIs and the distinct agent count per local hour and queue.

    Agents are counted separately so that only the key columns are shuffled at the agent grain.
    A single aggregation would carry all 20 sums through that shuffle.
    """
    group_cols = ["hour_local", "queue"]
    grouped = with_local_calendar(filter_valid_summary_rows(stats), zone).groupBy(
        *group_cols
    )
    agent_counts = grouped.agg(count_distinct("agent").alias("n_agents"))
    return (
        grouped.agg(*build_counter_aggregates())
        .join(agent_counts, group_cols)
        .select(*group_cols, "n_agents", *build_kpi_columns())
    )


def monthly_kpi_subtotals(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute monthly call KPIs and distinct agent counts by queue, by provider, by line and in total.

    Queue names have the form ``PROVIDER_line``. Rolled-up dimensions are shown as ``*``.
    """
    agent_months = (
        with_local_calendar(filter_valid_summary_rows(stats), zone)
        .groupBy(trunc("date_local", "month").alias("month_start"), "queue", "agent")
        .agg(*build_sum_aggregates(*CALL_COUNTERS))
        .withColumn("provider", substring_index("queue", "_", 1))
        .withColumn("line", expr("substring(queue, length(provider) + 2)"))
    )
    grouping_sets = [
        ["month_start", *dimensions]
        for dimensions in (["provider", "line"], ["provider"], ["line"], [])
    ]
    subtotals = agent_months.groupingSets(
        grouping_sets, "month_start", "provider", "line"
    ).agg(
        expr(
            "elt(int(grouping_id()) + 1, 'queue', 'provider', 'line', 'total') AS level"
        ),
        count_distinct("agent").alias("n_agents"),
        *build_sum_aggregates(*CALL_COUNTERS),
    )
    dimension_cols = [
        expr(f"coalesce({name}, '*') AS {name}") for name in ("provider", "line")
    ]
    return subtotals.select(
        "month_start",
        "level",
        *dimension_cols,
        "n_agents",
        *build_kpi_columns(CALL_KPI_NAMES),
    )
