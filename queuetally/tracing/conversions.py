"""Trace each conversion applied by a load, showing the raw value alongside the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from queuetally.functions import arithmetic, text, times
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.frames import explode_response_cells
from queuetally.operators.ranges import get_latest_stored_hours
from queuetally.settings import SNAPSHOT_SETTINGS, LoadSettings
from queuetally.sources.dataset import Dataset


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct interval start in the source to its UTC hour bucket."""
    interval_starts = _count_by_value(
        Dataset(spark, data_dir).stats, "interval_start_utc"
    )
    return interval_starts.withColumn(
        "hour_utc", times.floor_to_hour("interval_start_utc")
    )


def utc_to_local(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Convert each distinct interval start in the source to local time."""
    interval_starts = _count_by_value(
        Dataset(spark, data_dir).stats, "interval_start_utc"
    )
    return interval_starts.withColumn(
        "start_local", times.utc_to_local("interval_start_utc", settings.zone)
    )


def local_to_utc(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Convert each distinct stored local hour to the UTC hour used to query the source."""
    stored_hours = _count_by_value(Dataset(spark, data_dir).stored, "hour_local")
    return stored_hours.withColumn(
        "hour_utc", times.local_to_utc("hour_local", settings.zone)
    )


def subtract_lookback(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each stored queue's high-water mark and the start of its next load's lookback window."""
    high_water_marks = get_latest_stored_hours(Dataset(spark, data_dir).stored)
    return high_water_marks.withColumn(
        "resume_local", times.subtract_lookback("hwm_local", settings.lookback_hours)
    )


def format_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each queue's earliest and latest interval start as range bounds."""
    return (
        filter_valid_summary_rows(Dataset(spark, data_dir).stats)
        .groupBy("queue")
        .agg(
            times.format_bound("min(interval_start_utc)").alias("start_utc"),
            times.format_bound("max(interval_start_utc)").alias("end_utc"),
        )
    )


def epoch_ms_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct epoch-millisecond value in the saved responses' time field to a UTC timestamp."""
    cells = explode_response_cells(Dataset(spark, data_dir).frames).filter(
        "pos IS NOT NULL"
    )
    epoch_counts = _count_by_value(
        cells.select(col("values.hour_local").alias("epoch_ms")), "epoch_ms"
    )
    return epoch_counts.withColumn("time_utc", times.epoch_ms_to_utc("epoch_ms"))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source agent value before and after replacing sentinel strings with null."""
    return _count_by_value(Dataset(spark, data_dir).stats, "agent").withColumn(
        "cleaned", text.null_sentinels("agent")
    )


def null_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source agent value before and after replacing sentinel and blank strings with null."""
    return _count_by_value(Dataset(spark, data_dir).stats, "agent").withColumn(
        "cleaned", text.null_blanks("agent")
    )


def strip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw registry line with the agent ID parsed from it."""
    return _count_by_value(Dataset(spark, data_dir).registry_lines, "agent").withColumn(
        "cleaned", text.strip_id("agent")
    )


def idiv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average talk time per answered call for each interval, in whole seconds."""
    avg_talk_s = arithmetic.idiv("t_talk", "n_answered").alias("avg_talk_s")
    return _select_per_interval(spark, data_dir, "t_talk", "n_answered", avg_talk_s)


def pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold time as a percentage of talk time for each interval."""
    return _select_per_interval(
        spark,
        data_dir,
        "t_hold",
        "t_talk",
        arithmetic.pct("t_hold", "t_talk").alias("hold_pct"),
    )


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged-in time to hours for each interval."""
    return _select_per_interval(
        spark,
        data_dir,
        "t_logged_in",
        arithmetic.hours("t_logged_in").alias("logged_in_h"),
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_rows"))


def _select_per_interval(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return filter_valid_summary_rows(Dataset(spark, data_dir).stats).select(
        "interval_start_utc", "agent", "queue", *columns
    )
