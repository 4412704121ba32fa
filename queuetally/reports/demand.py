"""Reports on call volume, talk time and abandonment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    try_divide,
    when,
)

from queuetally.functions.arithmetic import idiv, pct
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.times import epoch_hours
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.ranking import (
    build_cumulative_distribution,
    exact_percentiles,
)
from queuetally.operators.rollup import prepare_activity
from queuetally.settings import DEFAULT_ZONE
from queuetally.workspace import materialize

HOURS_PER_WEEK = 168


def aggregate_queue_hours(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sum calls, talk time and logged-in time per queue and local hour. Hours without rows are omitted."""
    return (
        prepare_activity(stats, zone)
        .groupBy("queue", "hour_local")
        .agg(
            *build_sum_aggregates(
                "received",
                "t_talk",
                "t_logged_in",
                answered="n_answered",
                abandoned="n_abandoned",
            )
        )
    )


def rolling_queue_trend(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute rolling 7-day volume, abandon rate, talk time and week-over-week volume change per queue and day."""
    measures = ["received", "n_abandoned", "n_answered", "t_talk"]
    date_window = Window.partitionBy("queue").orderBy("date_local")
    daily_totals = (
        prepare_activity(stats, zone)
        .groupBy("queue", "date_local")
        .agg(*build_sum_aggregates(*measures))
    )
    # Zero-fill missing dates by expanding each day with data up to the next one.
    filled_days = (
        daily_totals.withColumn(
            "until", coalesce(lead("date_local").over(date_window) - 1, "date_local")
        )
        .withColumn("day", explode(sequence("date_local", "until")))
        .selectExpr(
            "queue",
            "day AS date_local",
            *(f"if(day = date_local, {name}, 0) AS {name}" for name in measures),
        )
    )
    rolling_totals = filled_days.withColumns(
        {
            f"{name}_7d": F.sum(name).over(date_window.rowsBetween(-6, 0))
            for name in measures
        }
    )
    prior_week_received = when(
        row_number().over(date_window) >= 14, lag("received_7d", 7).over(date_window)
    )
    return rolling_totals.withColumn("week_before", prior_week_received).select(
        "queue",
        "date_local",
        "received",
        "received_7d",
        pct("n_abandoned_7d", "received_7d").alias("abandon_pct_7d"),
        idiv("t_talk_7d", "n_answered_7d").alias("avg_talk_s_7d"),
        pct("received_7d - week_before", "week_before").alias("change_pct"),
    )


def intraday_profile(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute mean call volume by weekday (Monday is 1) and hour, giving 168 rows per queue."""
    hourly_totals = materialize(
        prepare_activity(stats, zone)
        .groupBy(
            "queue",
            expr("24L * weekday(date_local) + hour(slot_local) AS hour_of_week"),
        )
        .agg(
            *build_sum_aggregates("received"),
            F.min("date_local").alias("first_date"),
            F.max("date_local").alias("last_date"),
        )
    )
    date_span = hourly_totals.selectExpr(
        "struct(min(first_date) AS first, datediff(max(last_date), min(first_date)) AS days)"
    )
    hour_spine = (
        hourly_totals.select("queue")
        .distinct()
        .selectExpr(
            "queue", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS hour_of_week"
        )
    )
    return (
        hour_spine.join(hourly_totals, ["queue", "hour_of_week"], "left")
        .withColumn("span", date_span.scalar())
        .selectExpr(
            "queue",
            "div(hour_of_week, 24) + 1 AS weekday",
            "hour_of_week % 24 AS hour_of_day",
            "coalesce(received, 0) AS received",
            "div(span.days + 7 - pmod(div(hour_of_week, 24) - weekday(span.first), 7), 7) AS n_days",
        )
        .withColumn("mean_received", try_divide("received", "n_days"))
        .withColumn(
            "week_share",
            try_divide("received", F.sum("received").over(Window.partitionBy("queue"))),
        )
    )


def busy_hour(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Find the 60-minute window with the most calls per queue and day, taking the earliest on a tie.

    Windows start on the hour or half hour and are selected from half-hourly totals. The expensive
    distinct agent count then runs on the selected windows only.
    """
    group_cols = ["queue", "date_local"]
    activity = prepare_activity(stats, zone)
    candidates = (
        activity.groupBy(*group_cols, "slot_local")
        .agg(*build_sum_aggregates("received", abandoned="n_abandoned"))
        .withColumn(
            "busy_start",
            expr("explode(array(slot_local, slot_local - INTERVAL 30 MINUTES))"),
        )
        .filter("NOT (minute(busy_start) = 30 AND hour(busy_start) = 23)")
        .groupBy(*group_cols, "busy_start")
        .agg(*build_sum_aggregates("received", "abandoned"))
    )
    # Candidates that start on the hour cover the day exactly once, so they sum to the daily total.
    busy_hours = materialize(
        candidates.groupBy(*group_cols)
        .agg(
            expr(
                "min_by(struct(busy_start, received, abandoned), struct(-received, busy_start)) AS best"
            ),
            *build_sum_aggregates(
                day_received="if(minute(busy_start) = 0, received, 0)"
            ),
        )
        .filter("day_received > 0")
        .select(*group_cols, "best.*", "day_received")
    )
    agent_counts = (
        activity.join(busy_hours.select(*group_cols, "busy_start"), group_cols)
        .filter(
            "slot_local >= busy_start AND slot_local < busy_start + INTERVAL 1 HOUR"
        )
        .groupBy(*group_cols)
        .agg(count_distinct("agent").alias("n_agents"))
    )
    return busy_hours.join(agent_counts, group_cols).select(
        *group_cols, "busy_start", "received", "abandoned", "n_agents", "day_received"
    )


def talk_time_percentiles(stats: DataFrame) -> DataFrame:
    """Compute exact talk time percentiles per queue, weighting each row's mean talk time by its answered calls."""
    answered_rows = filter_valid_summary_rows(stats).filter(
        "n_answered > 0 AND t_talk >= 0"
    )
    quantiles = {"p10_s": "0.1", "p50_s": "0.5", "p90_s": "0.9", "p99_s": "0.99"}
    return (
        build_cumulative_distribution(
            answered_rows.withColumn("talk_s", idiv("t_talk", "n_answered")),
            ["queue"],
            "talk_s",
            weight="n_answered",
        )
        .groupBy("queue")
        .agg(
            *build_sum_aggregates(n_calls="weight"),
            *exact_percentiles("talk_s", quantiles),
        )
    )


def abandon_spikes(
    stats: DataFrame,
    zone: str = DEFAULT_ZONE,
    factor: int = 2,
    min_calls: int = 10,
    min_baseline_calls: int = 50,
) -> DataFrame:
    """Find consecutive hours in which a queue's abandon rate is at least ``factor`` times its trailing 7-day rate."""
    hour_window = Window.partitionBy("queue").orderBy("hour_number")
    baseline_window = hour_window.rangeBetween(-HOURS_PER_WEEK, -1)
    spikes = (
        aggregate_queue_hours(stats, zone)
        .withColumn("hour_number", epoch_hours("hour_local"))
        .withColumns(
            {
                f"usual_{name}": F.sum(name).over(baseline_window)
                for name in ("received", "abandoned")
            }
        )
        .filter(
            f"received >= {min_calls} AND usual_received >= {min_baseline_calls} AND usual_abandoned > 0"
        )
        .filter(
            "CAST(abandoned AS DECIMAL(19, 0)) * usual_received"
            f" >= CAST(usual_abandoned AS DECIMAL(19, 0)) * received * {factor}"
        )
    )
    return (
        spikes.withColumn("run", col("hour_number") - row_number().over(hour_window))
        .groupBy("queue", "run")
        .agg(
            F.min("hour_local").alias("first_hour"),
            count("*").alias("n_hours"),
            *build_sum_aggregates("received", "abandoned"),
        )
        .drop("run")
    )
