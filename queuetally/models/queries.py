"""Entry points that run the models on a data directory. Fitted models are saved and reloaded before use."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from queuetally.models import abandon_risk, forecast, sketches, talk_pace, time_mix
from queuetally.reports.demand import aggregate_queue_hours
from queuetally.reports.performance import agent_queue_totals
from queuetally.settings import DEFAULT_ZONE
from queuetally.sources.dataset import Dataset
from queuetally.workspace import materialize, new_run_path

log = logging.getLogger(__name__)

# Default first day of the holdout period, which is excluded from training.
HOLDOUT_START_DATE = date(2025, 8, 25)


def approx_active_agents(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    model_path: str | None = None,
) -> DataFrame:
    """Estimate distinct agents per queue by day, week and month from stored daily sketches."""
    table = sketches.agent_sketch_table(spark, _resolve_model_path(spark, model_path))
    table.replace(
        sketches.build_daily_agent_sketches(Dataset(spark, data_dir).stats, zone)
    )
    return sketches.approx_active_agents(table.read())


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of five hourly KPIs per queue over the stored history, for setting targets."""
    return sketches.approx_kpi_quantiles(Dataset(spark, data_dir).stored)


def adjusted_agent_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's talk time relative to peers, adjusted for queue difficulty."""
    return talk_pace.compute_adjusted_talk_time(
        agent_queue_totals(Dataset(spark, data_dir).stats)
    )


def forecast_queue_calls(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    first_day: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each queue's hourly calls for the week starting on ``first_day``, alongside the actuals."""
    queue_hours = materialize(
        aggregate_queue_hours(Dataset(spark, data_dir).stats, zone).select(
            "queue", "hour_local", "received"
        )
    )
    model = _save_and_reload(
        forecast.train_forecast(queue_hours, first_day), model_path
    )
    forecasts = materialize(forecast.forecast_week(model, queue_hours, first_day))
    log.info(
        "Total absolute error: forecast %s, last week %s",
        *forecast.evaluate_forecast(forecasts).first()
    )
    return forecasts


def predict_abandon_risk(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    first_day: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability of an abandonment rate above 10% for each queue and hour from ``first_day`` onward."""
    examples = materialize(
        abandon_risk.build_risk_examples(
            aggregate_queue_hours(Dataset(spark, data_dir).stats, zone)
        )
    )
    is_holdout = to_date("hour_local") >= first_day
    training = examples.filter(~is_holdout)
    path = _resolve_model_path(spark, model_path)
    abandon_risk.train_risk_model(training).save(path)
    scored = abandon_risk.score_risk(
        PipelineModel.load(path), examples.filter(is_holdout)
    )
    log.info(
        "Mean squared error: model %s, breach rate %s",
        *abandon_risk.evaluate_risk_model(scored, training).first()
    )
    return scored


def agent_work_profiles(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster agents into four profiles by how they spend their logged-in time."""
    agent_shares = materialize(
        time_mix.compute_time_shares(Dataset(spark, data_dir).stats, "agent")
    )
    return time_mix.assign_profiles(
        agent_shares,
        _save_and_reload(time_mix.train_profiles(agent_shares), model_path),
    )


def unusual_agent_days(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    model_path: str | None = None,
) -> DataFrame:
    """Score each agent-day by how far its time mix deviates from the baseline."""
    daily_shares = materialize(
        time_mix.compute_time_shares(
            Dataset(spark, data_dir).stats, "agent", "date_local", zone=zone
        )
    )
    return time_mix.score_days(
        daily_shares,
        _save_and_reload(time_mix.fit_baseline_mix(daily_shares), model_path),
    )


def _resolve_model_path(spark: SparkSession, chosen: str | None) -> str:
    path = chosen or new_run_path(spark, "model")
    log.info("Saving the model to %s", path)
    return path


def _save_and_reload(model: DataFrame, model_path: str | None) -> DataFrame:
    path = _resolve_model_path(model.sparkSession, model_path)
    model.write.parquet(path)
    return model.sparkSession.read.schema(model.schema).parquet(path)
