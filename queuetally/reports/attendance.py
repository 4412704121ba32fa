"""Agent attendance reports. The source repeats an agent's total time for every queue served, so it is deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, when

from queuetally.functions.arithmetic import pct
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.times import HOUR_S, SLOT_S, interval_literal
from queuetally.operators.rollup import prepare_activity, prepare_logged_in_activity
from queuetally.settings import DEFAULT_ZONE
from queuetally.workspace import materialize

_TIME_USE_EXPRESSIONS = {
    "logged_in_s": "t_logged_in",
    "available_s": "t_available",
    "talk_s": "t_on_acd + t_on_other_acd",
    "dnd_s": "t_dnd",
    "acw_s": "t_acw",
    "unavailable_s": "t_on_non_acd + t_not_available",
}


def agent_daily_time_use(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sum the seconds in each state per agent and day, using the maximum across queues for each half hour."""
    group_cols = ["agent", "date_local"]
    activity = prepare_activity(stats, zone)
    durations = (
        activity.groupBy(*group_cols, "slot_local")
        .agg(
            *(
                expr(f"max({expression}) AS {name}")
                for name, expression in _TIME_USE_EXPRESSIONS.items()
            )
        )
        .groupBy(*group_cols)
        .agg(*build_sum_aggregates(*_TIME_USE_EXPRESSIONS))
    )
    queue_counts = activity.groupBy(*group_cols).agg(
        count_distinct("queue").alias("n_queues")
    )
    return queue_counts.join(durations, group_cols).withColumn(
        "occupancy_pct", pct("talk_s + acw_s", "talk_s + acw_s + available_s")
    )


def agent_shifts(
    stats: DataFrame, zone: str = DEFAULT_ZONE, max_step_hours: int = 2
) -> DataFrame:
    """Sessionize each agent's logged-in half hours into shifts.

    Consecutive slots belong to the same shift if they start at most ``max_step_hours`` apart.
    """
    agent_window = Window.partitionBy("agent")
    slot_window = agent_window.orderBy("slot_local")
    is_shift_start = expr(
        f"previous IS NULL OR slot_local > previous + INTERVAL {max_step_hours * HOUR_S} SECONDS"
    )
    return (
        prepare_logged_in_activity(stats, zone)
        .groupBy("agent", "slot_local", "queue")
        .agg(*build_sum_aggregates(answered="n_answered"))
        .withColumn("previous", lag("slot_local").over(slot_window))
        .withColumn(
            "shift_start",
            F.max(when(is_shift_start, col("slot_local"))).over(slot_window),
        )
        .groupBy("agent", "shift_start")
        .agg(
            (F.max("slot_local") + interval_literal(SLOT_S)).alias("shift_end"),
            expr("count_if(slot_local IS DISTINCT FROM previous) AS n_slots"),
            count_distinct("queue").alias("n_queues"),
            *build_sum_aggregates("answered"),
        )
        .withColumn(
            "rest",
            col("shift_start")
            - lag("shift_end").over(agent_window.orderBy("shift_start")),
        )
        .withColumn("rest_minutes", expr("div(rest, INTERVAL 1 MINUTE)"))
        .drop("rest")
    )


def agents_on_duty(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count logged-in agents per queue and half hour; ``effective_agents`` splits shared agents among their queues."""
    return (
        prepare_logged_in_activity(stats, zone)
        .select("agent", "queue", "slot_local")
        .distinct()
        .withColumn(
            "n_queues", count("*").over(Window.partitionBy("agent", "slot_local"))
        )
        .withColumn(
            "previous",
            lag("slot_local").over(
                Window.partitionBy("agent", "queue").orderBy("slot_local")
            ),
        )
        .groupBy("queue", "slot_local")
        .agg(
            expr("count(*) AS n_agents"),
            expr("count_if(n_queues = 1) AS n_dedicated"),
            expr(
                f"count_if(previous IS DISTINCT FROM slot_local - INTERVAL {SLOT_S} SECONDS) AS n_joined"
            ),
            expr("sum(1D / n_queues) AS effective_agents"),
        )
    )


def agent_retention_cohorts(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute weekly retention for cohorts of agents grouped by their first active week."""
    active_counts = materialize(
        prepare_logged_in_activity(stats, zone)
        .select("agent", "week_start")
        .distinct()
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("agent"))
        )
        .groupBy("cohort_week", "week_start")
        .agg(count("*").alias("n_active"))
    )
    exploded_weeks = expr(
        "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (weeks_since, week_start)"
    )
    week_spine = (
        active_counts.filter("week_start = cohort_week")
        .withColumn("last_week", active_counts.agg(F.max("week_start")).scalar())
        .select("cohort_week", col("n_active").alias("cohort_size"), exploded_weeks)
    )
    return (
        week_spine.join(active_counts, ["cohort_week", "week_start"], "left")
        .fillna(0, subset=["n_active"])
        .selectExpr(
            "cohort_week",
            "bigint(weeks_since) AS weeks_since",
            "cohort_size",
            "n_active",
        )
        .withColumn("retained_pct", pct("n_active", "cohort_size"))
    )
