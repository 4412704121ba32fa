"""Seasonal forecast of hourly call volume per queue.

The forecast for an hour is the queue's weekly call volume at that hour of day, multiplied by that
weekday's share of weekly calls. Each factor pools many observations, so the product is far less
noisy than a seasonal naive forecast (the same hour one week earlier).
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    lit,
    to_date,
    transform,
    zip_with,
)

from queuetally.reports.demand import HOURS_PER_WEEK

# Hyperparameter grids. Decay is a week's weight relative to the following week; pooling is the shrinkage of a queue's
# weekday shares toward the global shares. The first value of each is the default when validation is not possible.
_DECAY_GRID = (0.6, 0.3, 0.9)
_POOLING_GRID = (0.5, 0.0, 1.0)


def train_forecast(queue_hours: DataFrame, first_day: date) -> DataFrame:
    """Fit one row of seasonal factors per queue from the ``aggregate_queue_hours`` rows before ``first_day``.

    ``decay`` and ``pooling`` are chosen by grid search, holding out the last training week for validation.
    """
    validation_start = first_day - timedelta(weeks=1)
    predictions = _predict_week_ahead(
        _fit_factors(queue_hours, validation_start, _DECAY_GRID, _POOLING_GRID),
        queue_hours,
        validation_start,
    )
    errors = predictions.groupBy("decay", "pooling").agg(
        expr("round(sum(abs(forecast - actual)), 6) AS error")
    )
    best = errors.orderBy("error", "decay", "pooling").first()
    return _fit_factors(
        queue_hours,
        first_day,
        [best.decay if best else _DECAY_GRID[0]],
        [best.pooling if best else _POOLING_GRID[0]],
    )


def forecast_week(
    model: DataFrame, queue_hours: DataFrame, first_day: date
) -> DataFrame:
    """Forecast the 168 hours from ``first_day`` for each modelled queue, alongside actual and previous-week calls."""
    return _predict_week_ahead(model, queue_hours, first_day).drop("decay", "pooling")


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of a baseline that repeats the previous week."""
    return forecasts.selectExpr(
        "sum(abs(forecast - actual)) AS model",
        "sum(abs(last_week - actual)) AS baseline",
    )


def _fit_factors(
    queue_hours: DataFrame,
    first_day: date,
    decays: Sequence[float],
    poolings: Sequence[float],
) -> DataFrame:
    """Fit each queue's seasonal factors for every combination of ``decays`` and ``poolings`` in a single pass."""
    weighted = (
        queue_hours.withColumn(
            "days_back", datediff(lit(first_day), to_date("hour_local"))
        )
        .filter("days_back > 0")
        .withColumn("decay", explode(lit(list(decays))))
        .withColumn(
            "calls", expr("greatest(received, 0) * pow(decay, div(days_back - 1, 7))")
        )
    )
    by_hour = _sum_calls_by_index("hour(hour_local)", 24)
    by_weekday = _sum_calls_by_index("weekday(hour_local)", 7)
    queue_totals = weighted.groupBy("queue", "decay").agg(
        by_hour.alias("by_hour"),
        by_weekday.alias("by_weekday"),
        expr("greatest(max(days_back) / 7, 1) AS weeks"),
    )
    overall = array(
        *(
            F.sum(col("by_weekday")[day]).over(Window.partitionBy("decay"))
            for day in range(7)
        )
    )
    total_weight = expr("(1 - pow(decay, weeks)) / (1 - decay)")
    pooling = col("pooling")
    shares = zip_with(
        _normalize_to_shares("by_weekday"),
        _normalize_to_shares("overall"),
        lambda share, global_share: share + pooling * (global_share - share),
    )
    queue_totals = queue_totals.withColumn("overall", overall).withColumn(
        "pooling", explode(lit(list(poolings)))
    )
    return queue_totals.select(
        "queue",
        "decay",
        "pooling",
        transform("by_hour", lambda calls: calls / total_weight).alias(
            "weekly_calls_by_hour"
        ),
        shares.alias("weekday_shares"),
    )


def _predict_week_ahead(
    model: DataFrame, queue_hours: DataFrame, first_day: date
) -> DataFrame:
    join_keys = ["queue", "hour_local"]
    forecast_hours = model.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS offset"
    ).selectExpr(
        "*", f"TIMESTAMP_NTZ '{first_day}' + INTERVAL 1 HOUR * offset AS hour_local"
    )
    lagged_calls = queue_hours.selectExpr(
        "queue", "hour_local + INTERVAL 7 DAYS AS hour_local", "received AS last_week"
    )
    return (
        forecast_hours.join(
            queue_hours.selectExpr(*join_keys, "received AS actual"), join_keys, "left"
        )
        .join(lagged_calls, join_keys, "left")
        .selectExpr(
            *join_keys,
            "decay",
            "pooling",
            "coalesce(actual, 0) AS actual",
            "coalesce(last_week, 0) AS last_week",
            "weekly_calls_by_hour[hour(hour_local)] * weekday_shares[weekday(hour_local)] AS forecast",
        )
    )


def _sum_calls_by_index(index_expr: str, size: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(if({index_expr} = {i}, calls, 0))' for i in range(size))})"
    )


def _normalize_to_shares(calls_col: str) -> Column:
    total = f"aggregate({calls_col}, 0D, (total, part) -> total + part)"
    return expr(
        f"transform({calls_col}, part -> coalesce(try_divide(part, {total}), 0))"
    )
