"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from queuetally.operators.agents import parse_agent_registry
from queuetally.plans.loading import read_history
from queuetally.quality import rosters, source, stored
from queuetally.settings import SNAPSHOT_SETTINGS, LoadSettings
from queuetally.sources.dataset import Dataset


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each rule the KPIs depend on, per arrival date."""
    return source.source_quality_checks(Dataset(spark, data_dir).stats)


def repeated_interval_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals delivered more than once, which the hourly sums double-count."""
    return source.repeated_interval_keys(Dataset(spark, data_dir).stats)


def summary_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals whose summary rows differ from the sum of their per-channel rows."""
    return source.summary_detail_mismatches(Dataset(spark, data_dir).stats)


def arrival_lateness(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute exact percentiles of source arrival delay per queue, for sizing the lookback window."""
    return source.arrival_lateness(
        Dataset(spark, data_dir).stats, settings.lookback_hours
    )


def lookback_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and calls that hourly loads would miss per queue with lookbacks of 0 to 96 hours."""
    return source.lookback_what_if(Dataset(spark, data_dir).stats)


def queue_load_status(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Report each queue's load status (such as current, behind, never loaded or unconfigured) and pending calls."""
    dataset = Dataset(spark, data_dir)
    return stored.queue_load_status(
        dataset.stats,
        dataset.stored,
        dataset.queues,
        settings.zone,
        settings.lookback_hours,
    )


def reconcile_stored_kpis(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Reconcile the stored table with KPIs recomputed from the source, per day and queue."""
    dataset = Dataset(spark, data_dir)
    return stored.reconcile_stored_kpis(
        read_history(dataset.stats, dataset.queues, settings), dataset.stored
    )


def keys_missed_by_lookback(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find source hours that are not stored and are too old for an incremental load to pick up."""
    dataset = Dataset(spark, data_dir)
    recomputed = read_history(dataset.stats, dataset.queues, settings)
    registry = parse_agent_registry(dataset.registry_lines)
    return stored.keys_missed_by_lookback(
        recomputed, dataset.stored, registry, settings.lookback_hours
    )


def hours_stored_incomplete(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find stored hours that were written before all their source rows had arrived."""
    dataset = Dataset(spark, data_dir)
    return stored.hours_stored_incomplete(dataset.stats, dataset.stored, settings.zone)


def stored_hour_gaps(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find gaps in each queue's stored hourly history and count the source rows in each gap."""
    dataset = Dataset(spark, data_dir)
    return stored.stored_hour_gaps(dataset.stats, dataset.stored, settings.zone)


def load_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure freshness as the delay from the end of each hour to its load time, per day and queue."""
    return stored.load_delay_by_day(Dataset(spark, data_dir).stored)


def agent_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agent IDs that differ only in case or padding, with the most frequent spelling of each."""
    dataset = Dataset(spark, data_dir)
    return rosters.agent_id_variants(
        dataset.stats, parse_agent_registry(dataset.registry_lines)
    )


def allowlist_coverage(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count the agents and calls that an allowlist load excludes, per day and queue."""
    dataset = Dataset(spark, data_dir)
    return rosters.allowlist_coverage(dataset.stats, dataset.allowlist, settings.zone)


def registry_activity(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare the registry with source activity to classify agents as active, dormant, never seen or unregistered."""
    dataset = Dataset(spark, data_dir)
    return rosters.registry_activity(
        dataset.stats, parse_agent_registry(dataset.registry_lines), settings.zone
    )
