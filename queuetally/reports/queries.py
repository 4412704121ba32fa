"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from queuetally.reports import attendance, demand, kpi_grains, performance, staffing
from queuetally.settings import DEFAULT_ZONE
from queuetally.sources.dataset import Dataset


def daily_agent_kpis(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the 21 KPIs per local day, agent and queue."""
    return kpi_grains.daily_agent_kpis(Dataset(spark, data_dir).stats, zone)


def hourly_queue_kpis(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the 21 KPIs and the headcount per local hour and queue."""
    return kpi_grains.hourly_queue_kpis(Dataset(spark, data_dir).stats, zone)


def monthly_kpi_subtotals(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return monthly call KPIs per queue, with subtotals by provider and by line, and a grand total."""
    return kpi_grains.monthly_kpi_subtotals(Dataset(spark, data_dir).stats, zone)


def rolling_queue_trend(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return rolling seven-day call volume, abandon rate and talk time per queue and day."""
    return demand.rolling_queue_trend(Dataset(spark, data_dir).stats, zone)


def intraday_profile(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each queue's mean call volume by weekday and hour, for shift planning."""
    return demand.intraday_profile(Dataset(spark, data_dir).stats, zone)


def busy_hour(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """The busiest sixty minutes of each queue and day."""
    return demand.busy_hour(Dataset(spark, data_dir).stats, zone)


def talk_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact call-weighted percentiles of talk time per queue."""
    return demand.talk_time_percentiles(Dataset(spark, data_dir).stats)


def abandon_spikes(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return periods in which a queue's abandon rate was at least twice that of the preceding week."""
    return demand.abandon_spikes(Dataset(spark, data_dir).stats, zone)


def talk_time_board(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return average talk seconds per week, queue and agent, pivoted by weekday."""
    return performance.talk_time_board(Dataset(spark, data_dir).stats, zone)


def agent_leaderboard(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the top five agents by answered calls per queue and week."""
    return performance.agent_leaderboard(Dataset(spark, data_dir).stats, zone)


def agent_queue_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's average talk time with that of their peers in the same queue."""
    return performance.agent_queue_benchmark(Dataset(spark, data_dir).stats)


def heavy_manual_dialers(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return agents whose manual outbound calls are at or above the weekly 95th percentile."""
    return performance.heavy_manual_dialers(Dataset(spark, data_dir).stats, zone)


def new_agent_ramp_up(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare new agents' talk time with that of established agents, by tenure week."""
    return performance.new_agent_ramp_up(Dataset(spark, data_dir).stats, zone)


def agent_daily_time_use(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each agent's daily time breakdown, without double-counting time across queues."""
    return attendance.agent_daily_time_use(Dataset(spark, data_dir).stats, zone)


def agent_shifts(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the shifts each agent worked. A shift can span multiple queues and cross midnight."""
    return attendance.agent_shifts(Dataset(spark, data_dir).stats, zone)


def agents_on_duty(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return headcount per queue and half hour, with shared agents split among their queues."""
    return attendance.agents_on_duty(Dataset(spark, data_dir).stats, zone)


def agent_retention_cohorts(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return weekly agent retention, with cohorts defined by the week an agent was first seen."""
    return attendance.agent_retention_cohorts(Dataset(spark, data_dir).stats, zone)


def queue_agent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of agents each queue pair shares, and how often they serve both at once."""
    return staffing.queue_agent_overlap(Dataset(spark, data_dir).stats)


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pools of queues and agents that share staff and must be planned together."""
    return staffing.staffing_pools(Dataset(spark, data_dir).stats)


def required_staffing(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the number of agents required per queue and hour to answer 80% of calls within 20 seconds."""
    return staffing.required_staffing(Dataset(spark, data_dir).stats, zone)
