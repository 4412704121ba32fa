"""Agent performance reports: rankings and peer comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    row_number,
    weekday,
)

from queuetally.functions.arithmetic import idiv, pct
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.hot_keys import salted_join
from queuetally.operators.ranking import (
    build_cumulative_distribution,
    exact_percentiles,
)
from queuetally.operators.rollup import prepare_activity, with_local_calendar
from queuetally.schemas import OUTBOUND_COUNTERS
from queuetally.settings import DEFAULT_ZONE
from queuetally.workspace import materialize, materialize_in_memory

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def talk_time_board(stats_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return average talk seconds per week, queue and agent, pivoted by weekday, plus the weekly average."""
    weekday_avg_cols = [
        idiv(
            f"sum(if(weekday = {day_index}, t_talk, 0))",
            f"sum(if(weekday = {day_index}, n_answered, 0))",
        ).alias(f"{day_name}_s")
        for day_index, day_name in enumerate(_WEEKDAYS)
    ]
    return (
        prepare_activity(stats_df, zone)
        .withColumn("weekday", weekday("date_local"))
        .groupBy("week_start", "queue", "agent")
        .agg(
            *build_sum_aggregates(answered="n_answered"),
            *weekday_avg_cols,
            idiv("sum(t_talk)", "sum(n_answered)").alias("week_s"),
        )
    )


def agent_leaderboard(
    stats_df: DataFrame, zone: str = DEFAULT_ZONE, top_n: int = 5
) -> DataFrame:
    """Return the top agents by answered calls per week and queue, breaking ties by lower talk time.

    Each task keeps only its local ``top_n`` rows per group before the shuffle, so a large queue is
    never sorted in a single partition.
    """
    group_cols = ["week_start", "queue"]
    weekly_df = materialize(
        prepare_activity(stats_df, zone)
        .groupBy(*group_cols, "agent")
        .agg(*build_sum_aggregates(answered="n_answered", talk_s="t_talk"))
        .filter("answered > 0")
    )
    rank_col = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("answered"), "talk_s", "agent")
    )
    top_agents_df = weekly_df.withColumn("place", rank_col).filter(
        col("place") <= top_n
    )
    return top_agents_df.join(
        weekly_df.groupBy(*group_cols).agg(
            *build_sum_aggregates(all_answered="answered")
        ),
        group_cols,
    ).select(
        *group_cols,
        col("place").cast("long"),
        "agent",
        "answered",
        "talk_s",
        pct("answered", "all_answered").alias("share_pct"),
    )


def agent_queue_totals(stats_df: DataFrame) -> DataFrame:
    """Return ``answered`` and ``talk_s`` totals for each queue and agent with at least one answered call."""
    return (
        filter_valid_summary_rows(stats_df)
        .groupBy("queue", "agent")
        .agg(*build_sum_aggregates(answered="n_answered", talk_s="coalesce(t_talk, 0)"))
        .filter("answered > 0")
    )


def agent_queue_benchmark(stats_df: DataFrame) -> DataFrame:
    """Return each agent's average talk time per queue, the peer average, and the share of faster peers."""
    agent_totals_df = materialize(
        agent_queue_totals(stats_df).withColumn(
            "avg_talk_s", idiv("talk_s", "answered")
        )
    )
    queue_totals_df = materialize_in_memory(
        agent_totals_df.groupBy("queue").agg(
            *build_sum_aggregates(queue_answered="answered", queue_talk_s="talk_s")
        )
    )
    return (
        salted_join(
            agent_totals_df,
            build_cumulative_distribution(agent_totals_df, ["queue"], "avg_talk_s"),
            ["queue", "avg_talk_s"],
        )
        .join(queue_totals_df, "queue")
        .select(
            "queue",
            "agent",
            "answered",
            "avg_talk_s",
            idiv("queue_talk_s - talk_s", "queue_answered - answered").alias(
                "peer_avg_talk_s"
            ),
            expr("try_divide(weight_below, total_weight - 1) AS faster_share"),
        )
    )


def heavy_manual_dialers(stats_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return agents whose weekly manual outbound calls are at or above that week's exact 95th percentile."""
    weekly_df = materialize(
        with_local_calendar(
            filter_valid_summary_rows(stats_df).dropna(subset=list(OUTBOUND_COUNTERS)),
            zone,
        )
        .groupBy("week_start", "agent")
        .agg(
            *build_sum_aggregates(
                manual_out_calls="n_out - n_out_acd", manual_out_s="t_out - t_out_acd"
            )
        )
    )
    percentiles_df = materialize(
        build_cumulative_distribution(weekly_df, ["week_start"], "manual_out_calls")
        .groupBy("week_start")
        .agg(
            *exact_percentiles(
                "manual_out_calls", {"week_p50": "0.5", "week_p95": "0.95"}
            )
        )
    )
    return (
        weekly_df.join(percentiles_df, "week_start")
        .filter("manual_out_calls > 0 AND manual_out_calls >= week_p95")
        .withColumn("avg_manual_out_s", idiv("manual_out_s", "manual_out_calls"))
        .select(
            "week_start",
            "agent",
            "manual_out_calls",
            "avg_manual_out_s",
            "week_p50",
            "week_p95",
        )
    )


def new_agent_ramp_up(
    stats_df: DataFrame, zone: str = DEFAULT_ZONE, established_within_days: int = 7
) -> DataFrame:
    """Compare new agents' average talk time per queue and tenure week with the queue's established agents.

    Agents who appear within the first ``established_within_days`` of the data count as established.
    """
    cohorts_df = materialize(
        prepare_activity(stats_df, zone)
        .groupBy("agent", "queue", "date_local")
        .agg(*build_sum_aggregates("n_answered", "t_talk"))
        .withColumn("first_date", F.min("date_local").over(Window.partitionBy("agent")))
        .groupBy(
            "queue",
            "first_date",
            expr("div(datediff(date_local, first_date), 7) AS tenure_week"),
        )
        .agg(
            count_distinct("agent").alias("n_agents"),
            *build_sum_aggregates("n_answered", "t_talk"),
        )
    )
    is_new_agent = (
        datediff("first_date", cohorts_df.agg(F.min("first_date")).scalar())
        >= established_within_days
    )
    avg_talk_col = idiv("sum(t_talk)", "sum(n_answered)")
    established_df = (
        cohorts_df.filter(~is_new_agent)
        .groupBy("queue")
        .agg(avg_talk_col.alias("established_avg_talk_s"))
    )
    return (
        cohorts_df.filter(is_new_agent)
        .groupBy("queue", "tenure_week")
        .agg(
            *build_sum_aggregates("n_agents", answered="n_answered"),
            avg_talk_col.alias("avg_talk_s"),
        )
        .join(established_df, "queue", "left")
    )
