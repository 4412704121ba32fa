"""Trace individual hourly KPIs alongside their input sums, reading only the required counters."""

from pyspark.sql import DataFrame, SparkSession

from queuetally.functions.kpis import get_kpi_inputs
from queuetally.operators.rollup import hourly_agent_sums, to_kpis
from queuetally.settings import SNAPSHOT_SETTINGS, LoadSettings
from queuetally.sources.dataset import Dataset


def trace_kpi(
    name: str, data: Dataset, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the KPI ``name`` per hour, agent and queue, followed by its input sums."""
    hourly_sums = hourly_agent_sums(
        data.stats, data.queues, settings.start_utc, settings.end_utc, settings.zone
    )
    return to_kpis(hourly_sums, *get_kpi_inputs(name), names=[name])


def kpi_received(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the number of calls offered (answered plus abandoned)."""
    return trace_kpi("received", Dataset(spark, data_dir), settings)


def kpi_answered(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the number of calls answered."""
    return trace_kpi("answered", Dataset(spark, data_dir), settings)


def kpi_abandoned(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the number of calls abandoned."""
    return trace_kpi("abandoned", Dataset(spark, data_dir), settings)


def kpi_abandoned_5s(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the number of calls abandoned within five seconds."""
    return trace_kpi("abandoned_5s", Dataset(spark, data_dir), settings)


def kpi_avg_talk_s(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace average talk time per answered call, in whole seconds."""
    return trace_kpi("avg_talk_s", Dataset(spark, data_dir), settings)


def kpi_hold_pct(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hold time as a percentage of talk time."""
    return trace_kpi("hold_pct", Dataset(spark, data_dir), settings)


def kpi_avg_wait_answered_s(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace average wait time per answered call, in whole seconds."""
    return trace_kpi("avg_wait_answered_s", Dataset(spark, data_dir), settings)


def kpi_avg_wait_abandoned_s(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace average wait time per abandoned call, in whole seconds."""
    return trace_kpi("avg_wait_abandoned_s", Dataset(spark, data_dir), settings)


def kpi_available_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent idle and available."""
    return trace_kpi("available_h", Dataset(spark, data_dir), settings)


def kpi_talk_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent on calls from any queue."""
    return trace_kpi("talk_h", Dataset(spark, data_dir), settings)


def kpi_dnd_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent in do-not-disturb."""
    return trace_kpi("dnd_h", Dataset(spark, data_dir), settings)


def kpi_acw_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent on after-call work."""
    return trace_kpi("acw_h", Dataset(spark, data_dir), settings)


def kpi_unavailable_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent unavailable or on non-queue calls."""
    return trace_kpi("unavailable_h", Dataset(spark, data_dir), settings)


def kpi_logged_in_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent logged in."""
    return trace_kpi("logged_in_h", Dataset(spark, data_dir), settings)


def kpi_acd_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace ACD hours (available, talking or do-not-disturb), the denominator of those three percentages."""
    return trace_kpi("acd_h", Dataset(spark, data_dir), settings)


def kpi_available_pct(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the percentage of ACD time spent available."""
    return trace_kpi("available_pct", Dataset(spark, data_dir), settings)


def kpi_talk_pct(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the percentage of ACD time spent talking."""
    return trace_kpi("talk_pct", Dataset(spark, data_dir), settings)


def kpi_dnd_pct(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the percentage of ACD time spent in do-not-disturb."""
    return trace_kpi("dnd_pct", Dataset(spark, data_dir), settings)


def kpi_manual_out_calls(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace the number of manually dialled outbound calls, which can be negative if the counters are inconsistent."""
    return trace_kpi("manual_out_calls", Dataset(spark, data_dir), settings)


def kpi_manual_out_h(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace hours spent on manually dialled outbound calls."""
    return trace_kpi("manual_out_h", Dataset(spark, data_dir), settings)


def kpi_avg_manual_out_s(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Trace average duration per manually dialled outbound call, in whole seconds."""
    return trace_kpi("avg_manual_out_s", Dataset(spark, data_dir), settings)
