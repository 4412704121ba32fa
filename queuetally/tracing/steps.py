"""Trace the output of each load step, in execution order.

The *pending batch* is the rollup of every queue's load range, from its lookback start to the as-of time.
"""

from pyspark.sql import DataFrame, SparkSession

from queuetally.operators import (
    agents,
    batches,
    filters,
    frames,
    ranges,
    report,
    rollup,
)
from queuetally.operators.ranking import with_position
from queuetally.plans import loading
from queuetally.plans.rehearsal import JobSandbox
from queuetally.settings import SNAPSHOT_SETTINGS, LoadSettings
from queuetally.sources.dataset import Dataset
from queuetally.sources.registry import AgentRegistry


def scan_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a date-partitioned copy of the KPI table as a load would, including the partition column."""
    return JobSandbox(spark, data_dir).copy_kpi_table().scan()


def high_water_marks(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each configured queue's latest stored hour, or null if it was never loaded."""
    data = Dataset(spark, data_dir)
    return ranges.high_water_marks(data.stored, data.queues, settings.loaded_at)


def scan_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source with its declared schema, failing if a column is missing or has the wrong type."""
    return Dataset(spark, data_dir).stats


def filter_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's summary rows, excluding detail rows that would double-count calls."""
    return filters.filter_summary_rows(Dataset(spark, data_dir).stats)


def filter_time_range(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return source rows whose interval starts between the start date and the as-of time."""
    return filters.filter_time_range(
        Dataset(spark, data_dir).stats, settings.start_utc, settings.as_of_utc
    )


def filter_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows for the configured queues."""
    data = Dataset(spark, data_dir)
    return filters.filter_queues(data.stats, data.queues)


def filter_agent_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows for agents on the allowlist."""
    data = Dataset(spark, data_dir)
    return filters.filter_agent_allowlist(data.stats, data.allowlist)


def apply_load_ranges(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return source rows within their queue's pending load range."""
    data = Dataset(spark, data_dir)
    return ranges.apply_load_ranges(
        data.stats, ranges.load_ranges(data.stored, data.queues, settings)
    )


def hourly_rollup(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Aggregate all source summary rows by hour, including rows with an incomplete key."""
    return rollup.hourly_rollup(filter_summary_rows(spark, data_dir), settings.zone)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known agents from the registry, falling back to the allowlist if the registry is empty."""
    return JobSandbox(spark, data_dir).copy_registry().read()


def detect_new_agents(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the (queue, agent) pairs in the pending batch whose agent is unknown."""
    data = Dataset(spark, data_dir)
    batch_agents = agents.aggregate_agent_hours(
        _read_pending_batch(data, settings)
    ).select("queue", "agent")
    return agents.detect_new_agents(batch_agents, data.known_agents)


def first_sighting(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each new agent with the single queue for which they trigger a backfill."""
    new_agent_queues = agents.first_sighting(
        detect_new_agents(spark, data_dir, settings), Dataset(spark, data_dir).queues
    )
    return new_agent_queues.filter("triggers_backfill").select("queue", "agent")


def split_rejected_rows(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return rejected rows, with their reject reason, from the full source rollup and all saved responses."""
    rollup_df = batches.with_reject_reason(
        rollup.to_kpis(hourly_rollup(spark, data_dir, settings))
    )
    decoded_df = frames.decode_frames(Dataset(spark, data_dir).frames, settings.zone)
    _, rejected_df = batches.split_rejected_rows(
        decoded_df.unionByName(rollup_df, allowMissingColumns=True)
    )
    return rejected_df


def dedup_batch(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Deduplicate the saved responses, keeping the earliest valid row per key."""
    valid_df, _ = batches.split_rejected_rows(
        frames.decode_frames(Dataset(spark, data_dir).frames, settings.zone)
    )
    return batches.dedup_batch(valid_df, ["response_id", "pos"])


def duplicate_rows(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return pending batch rows that a load skips because their key is already stored."""
    return batches.filter_duplicate_rows(
        *_read_batch_and_stored(Dataset(spark, data_dir), settings)
    )


def new_rows(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return pending batch rows whose key is not stored yet."""
    return batches.filter_new_rows(
        *_read_batch_and_stored(Dataset(spark, data_dir), settings)
    )


def stamp_load_time(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the new rows in the target table's schema, with the load timestamp added."""
    return batches.stamp_load_time(
        new_rows(spark, data_dir, settings), settings.loaded_at
    )


def append_kpis(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return a copy of the KPI table with new rows appended for all agents, without backfilling."""
    table = JobSandbox(spark, data_dir).copy_kpi_table()
    table.append(stamp_load_time(spark, data_dir, settings))
    return table.read()


def load_audit(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Dry-run an allowlist load and count the new, duplicate and rejected rows per queue."""
    data = Dataset(spark, data_dir)
    load_ranges = ranges.load_ranges(data.stored, data.queues, settings)
    batch_df = filters.filter_agent_allowlist(
        loading.read_batch(data.stats, load_ranges, settings.zone), data.allowlist
    )
    return batches.load_audit(
        loading.preview_batch(batch_df, data.stored, load_ranges, settings.zone),
        load_ranges,
    )


def extend_registry(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the union of the registry entries and the new agents."""
    return agents.extend_registry(
        Dataset(spark, data_dir).known_agents,
        detect_new_agents(spark, data_dir, settings),
    )


def sort_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries, numbered in the order they are saved."""
    return with_position(Dataset(spark, data_dir).known_agents, ["agent"])


def write_registry(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Save an extended copy of the registry and return the IDs the next load would read, with padding stripped."""
    registry = JobSandbox(spark, data_dir).copy_registry()
    registry.save(extend_registry(spark, data_dir, settings))
    return AgentRegistry(spark, registry.path, registry.defaults).read()


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with the report's column labels."""
    return report.project_report_columns(Dataset(spark, data_dir).stored)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for the configured queues, numbered in report order."""
    data = Dataset(spark, data_dir)
    return report.number_report(data.stored, data.queues)


def _read_pending_batch(data: Dataset, settings: LoadSettings) -> DataFrame:
    return loading.read_batch(
        data.stats,
        ranges.load_ranges(data.stored, data.queues, settings),
        settings.zone,
    )


def _read_batch_and_stored(
    data: Dataset, settings: LoadSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows of the pending batch and the stored rows they may overlap."""
    load_ranges = ranges.load_ranges(data.stored, data.queues, settings)
    batch_df = batches.with_reject_reason(
        loading.read_batch(data.stats, load_ranges, settings.zone)
    )
    valid_df, _ = batches.split_rejected_rows(batch_df)
    return valid_df, ranges.filter_stored_by_ranges(
        data.stored, load_ranges, settings.zone
    )
