"""Entry points for running load jobs on a data directory. Jobs that write use a sandbox copy and return the result."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from queuetally.functions.times import format_bound, timestamp_ntz_literal
from queuetally.operators import agents, frames, ranges, rollup
from queuetally.operators.batches import load_audit, stamp_load_time
from queuetally.operators.filters import filter_summary_rows
from queuetally.operators.limits import (
    ColumnLimit,
    ColumnLimits,
    decimal_bounds,
    integer_bounds,
)
from queuetally.operators.ranking import with_position
from queuetally.plans import cycles, loading, responses, upkeep
from queuetally.plans.rehearsal import JobSandbox
from queuetally.schemas import KPI_KEY, KPI_NAMES, KPI_ROWS, KPI_TABLE, DECIMAL_18_2
from queuetally.settings import SNAPSHOT_SETTINGS, BackfillScope, LoadSettings
from queuetally.sources.dataset import Dataset
from queuetally.sources.registry import AgentRegistry
from queuetally.sources.report_files import read_report, write_report
from queuetally.workspace import (
    materialize,
    small_scan_partitions,
    small_shuffle_partitions,
)

# Typical limits for narrow column types: short IDs, 32-bit counts, six-digit decimals and a non-null call count.
NARROW_COLUMN_LIMITS = {
    **dict.fromkeys(("agent", "queue"), ColumnLimit(max_length=50)),
    **{
        name: ColumnLimit(
            bounds=(
                decimal_bounds(6, 2)
                if KPI_ROWS[name].dataType == DECIMAL_18_2
                else integer_bounds(32)
            )
        )
        for name in KPI_NAMES
    },
    "received": ColumnLimit(bounds=integer_bounds(32), nullable=False),
}


def hourly_agent_kpis(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the 21 KPIs per local hour, agent and configured queue, from the start date to the as-of time."""
    data = Dataset(spark, data_dir)
    return loading.read_history(data.stats, data.queues, settings)


def hourly_kpis_ignore_case(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the hourly KPIs, merging IDs that differ only in case or trailing spaces."""
    data = Dataset(spark, data_dir)
    stats, queues = map(rollup.ignore_case_and_padding, (data.stats, data.queues))
    return loading.read_history(stats, queues, settings)


def agents_per_queue(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """List the agents in each queue's full history, numbered in order of first appearance."""
    return agents.agents_per_queue(hourly_agent_kpis(spark, data_dir, settings))


def export_labelled_report(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Write the hourly report as sorted, labelled CSV; return its rows with their positions."""
    sandbox = JobSandbox(spark, data_dir)
    kpis = stamp_load_time(
        loading.read_history(sandbox.stats, sandbox.queues, settings),
        settings.loaded_at,
    )
    write_report(kpis, sandbox.queues, sandbox.path("report"))
    return read_report(spark, sandbox.path("report"))


def load_ranges(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Plan the next load: each queue's high-water mark, range, and source row counts for a probe and a backfill."""
    data = Dataset(spark, data_dir)
    planned_ranges = ranges.load_ranges(data.stored, data.queues, settings)
    bounds = planned_ranges.withColumn(
        "history_utc", timestamp_ntz_literal(settings.start_utc)
    )
    scan_ranges = bounds.withColumn("start_utc", least("start_utc", "history_utc"))
    counts = (
        ranges.apply_load_ranges(filter_summary_rows(data.stats), scan_ranges)
        .join(bounds, "queue")
        .groupBy("queue")
        .agg(
            expr("count_if(interval_start_utc >= start_utc) AS n_probe_rows"),
            expr("count_if(interval_start_utc >= history_utc) AS n_backfill_rows"),
        )
    )
    formatted_ranges = planned_ranges.select(
        "queue",
        "hwm_local",
        *(format_bound(bound).alias(bound) for bound in ("start_utc", "end_utc"))
    )
    return formatted_ranges.join(counts, "queue", "left").fillna(0)


def load_allowlist(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run one incremental load of the listed agents; return the full table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    loading.load_allowlist(
        sandbox.stats, target, sandbox.queues, sandbox.allowlist, settings
    ).add_to(sandbox.reports, settings)
    return target.read()


def load_settled_hours(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run an allow-list load with a settle delay for late data (one hour by default); return the appended rows."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    settle_settings = (
        replace(settings, settle_minutes=60)
        if settings.settle_minutes is None
        else settings
    )
    loading.load_allowlist(
        sandbox.stats, target, sandbox.queues, sandbox.allowlist, settle_settings
    ).add_to(sandbox.reports, settle_settings)
    return sandbox.appended_to(target)


def load_discovery(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run one incremental load of all agents, with backfills for unknown ones; return the full table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    quarantine = loading.rejected_kpi_table(spark, sandbox.path("quarantine"))
    report = loading.load_discovery(
        sandbox.stats,
        target,
        sandbox.queues,
        sandbox.copy_registry(),
        settings,
        quarantine,
    )
    report.add_to(sandbox.reports, settings)
    return target.read()


def load_cold_start(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the initial load, with no existing table or registry; summarize the table per day and queue."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.new_kpi_table()
    quarantine = loading.rejected_kpi_table(spark, sandbox.path("quarantine"))
    registry = AgentRegistry(spark, sandbox.path("registry"), sandbox.allowlist)
    loading.load_discovery(
        sandbox.stats, target, sandbox.queues, registry, settings, quarantine
    ).add_to(sandbox.reports, settings)
    return (
        agents.with_registered_flag(target.scan(), sandbox.allowlist)
        .groupBy("date_local", "queue")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT agent) AS n_agents"),
            expr("count(DISTINCT agent) FILTER (WHERE NOT registered) AS n_new_agents"),
            expr("min(hour_local) AS first_hour"),
            expr("max(hour_local) AS last_hour"),
            expr("sum(received) AS received"),
            expr("CAST(sum(logged_in_h) AS DECIMAL(18, 2)) AS logged_in_h"),
        )
    )


def load_with_column_limits(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings = SNAPSHOT_SETTINGS,
    limits: ColumnLimits = NARROW_COLUMN_LIMITS,
) -> DataFrame:
    """Load the full history into a table with column limits; return the appended and rejected rows."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table(limits)
    quarantine = loading.rejected_kpi_table(spark, sandbox.path("quarantine"))
    loading.load_history(
        sandbox.stats, target, sandbox.queues, settings, quarantine
    ).add_to(sandbox.reports, settings)
    appended = sandbox.appended_to(target).selectExpr(
        *KPI_ROWS.names, "'inserted' AS outcome"
    )
    rejection_exprs = ["'rejected' AS outcome", "bad_column", "reject_reason AS reason"]
    return appended.unionByName(
        quarantine.read().selectExpr(*KPI_ROWS.names, *rejection_exprs),
        allowMissingColumns=True,
    )


def load_hourly_cycles(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings = SNAPSHOT_SETTINGS,
    n_cycles: int = 4,
) -> DataFrame:
    """Replay ``n_cycles`` hourly discovery loads ending at the as-of time; return the appended rows."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    registry = sandbox.copy_registry()
    quarantine = loading.rejected_kpi_table(spark, sandbox.path("quarantine"))

    def load_queues(queues: DataFrame, cycle_settings: LoadSettings) -> DataFrame:
        stats = cycles.filter_arrived_by(sandbox.stats, cycle_settings.as_of_utc)
        report = loading.load_discovery(
            stats, target, queues, registry, cycle_settings, quarantine
        )
        sandbox.reports.add("new_agents", report.new_agents, cycle_settings.as_of_utc)
        return report.audit

    cycle_times = [
        settings.as_of_utc - timedelta(hours=hours_ago)
        for hours_ago in reversed(range(n_cycles))
    ]
    audit = cycles.run_cycles(load_queues, sandbox.queues, settings, cycle_times)
    sandbox.reports.add("audit", audit)
    cycles.raise_on_failure(audit)
    return sandbox.appended_to(target)


def backfill_new_agents(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run a discovery load that backfills every queue with a new agent.

    Return the appended rows with ``new_agent`` and ``from_backfill`` flags.
    """
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    registry = sandbox.copy_registry()
    known_before = registry.read()
    backfill_settings = replace(settings, backfill_scope=BackfillScope.ALL_QUEUES)
    report = loading.load_discovery(
        sandbox.stats, target, sandbox.queues, registry, backfill_settings
    )
    report.add_to(sandbox.reports, settings)
    probe_batch = loading.read_batch(
        sandbox.stats, report.plan.probe_ranges, settings.zone
    )
    flagged_rows = (
        agents.with_registered_flag(sandbox.appended_to(target), known_before)
        .join(probe_batch.selectExpr(*KPI_KEY, "true AS in_probe"), KPI_KEY, "left")
        .selectExpr(
            *KPI_TABLE.names,
            "NOT registered AS new_agent",
            "in_probe IS NULL AS from_backfill"
        )
    )
    # Materialize here, or the joins would sort an arbitrarily large backfill in the session's few partitions.
    with small_scan_partitions(spark), small_shuffle_partitions(spark):
        return materialize(flagged_rows)


def discovery_load_audit(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Preview a discovery load: count the rows per queue that it would insert, skip as duplicates, and reject."""
    data = Dataset(spark, data_dir)
    planned_ranges = _build_discovery_plan(data, settings).ranges
    batch = loading.read_batch(data.stats, planned_ranges, settings.zone)
    return load_audit(
        loading.preview_batch(batch, data.stored, planned_ranges, settings.zone),
        planned_ranges,
    )


def first_agent_sightings(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """List the unknown agents in each queue's pending range, flagging the one queue where each triggers a backfill."""
    data = Dataset(spark, data_dir)
    planned_ranges = ranges.load_ranges(data.stored, data.queues, settings)
    agent_hours = agents.aggregate_agent_hours(
        loading.read_batch(data.stats, planned_ranges, settings.zone)
    )
    sightings = agents.first_sighting(
        agents.detect_new_agents(agent_hours, data.known_agents), planned_ranges
    )
    return sightings.select(
        "queue", "agent", "first_hour_local", "n_hours", "triggers_backfill"
    )


def new_agent_alerts(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """List the unknown agents per queue that a discovery load would store, including those in backfilled history."""
    data = Dataset(spark, data_dir)
    plan = _build_discovery_plan(data, settings)
    batch = loading.read_batch(data.stats, plan.ranges, settings.zone)
    return agents.new_agent_alerts(
        agents.flag_new_agent_alerts(
            batch, data.known_agents, plan.sightings, plan.ranges
        )
    )


def watchlist_presence(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Report whether each watchlist agent appears in each queue's discovery load batch."""
    data = Dataset(spark, data_dir)
    batch = loading.read_batch(
        data.stats, _build_discovery_plan(data, settings).ranges, settings.zone
    )
    return agents.watchlist_presence(
        materialize(agents.aggregate_agent_hours(batch)), data.watchlist
    )


def update_agent_registry(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Add newly discovered agents to the registry; return its entries in saved order."""
    sandbox = JobSandbox(spark, data_dir)
    registry = sandbox.copy_registry()
    known = registry.read()
    sightings = loading.plan_discovery(
        sandbox.stats, sandbox.stored, sandbox.queues, known, settings
    ).sightings
    entries = agents.extend_registry(known, sightings)
    if not sightings.isEmpty():
        registry.save(entries)
    return with_position(entries, ["agent"])


def decode_frames(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Decode saved responses into typed KPI rows, with a reject reason on invalid rows."""
    return frames.decode_frames(Dataset(spark, data_dir).frames, settings.zone)


def frame_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved response as ok, empty or failed, and report what decoding drops from it."""
    return frames.frame_status(Dataset(spark, data_dir).frames)


def frame_restatements(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the hours whose values changed between responses."""
    return frames.frame_restatements(decode_frames(spark, data_dir, settings))


def frame_load_audit(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Preview a load of the saved responses: per queue, count responses by status and rows by outcome."""
    data = Dataset(spark, data_dir)
    return responses.plan_response_load(
        data.frames, data.stored, data.queues, settings
    ).audit


def load_frames(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Load the saved responses, quarantining failed responses and rejected rows; return the full table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    quarantine = responses.response_quarantine_table(spark, sandbox.path("quarantine"))
    audit = responses.load_frames(
        sandbox.frames, target, sandbox.queues, settings, quarantine
    )
    sandbox.reports.add("response_audit", audit, settings.as_of_utc)
    return target.read()


def load_frames_by_queue(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Load the saved responses, holding back rows after a gap left by a failed response; return each queue's status."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    quarantine = responses.response_quarantine_table(spark, sandbox.path("quarantine"))
    audit = responses.load_frames(
        sandbox.frames,
        target,
        sandbox.queues,
        settings,
        quarantine,
        responses.GapHoldPolicy(),
    )
    status_expr = "CASE WHEN held_by IS NOT NULL THEN 'error' WHEN total = 0 THEN 'empty' ELSE 'ok' END AS status"
    return audit.selectExpr(
        "queue",
        status_expr,
        "total",
        "inserted",
        "duplicates",
        "rejected",
        "held",
        "held_by",
    )


def upsert_recent_hours(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the lookback window into the table, correcting incomplete hours; return the full table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    sandbox.reports.add(
        "upserts",
        upkeep.upsert_recent_hours(sandbox.stats, target, sandbox.queues, settings),
        settings.as_of_utc,
    )
    return target.read()


def restate_date_range(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings = SNAPSHOT_SETTINGS,
    first_day: date = date(2025, 8, 11),
    last_day: date = date(2025, 8, 17),
) -> DataFrame:
    """Recompute a date range from the source and overwrite it; return the full table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    changes = upkeep.restate_date_range(
        sandbox.stats, target, sandbox.queues, first_day, last_day, settings
    )
    sandbox.reports.add("restatements", changes, settings.as_of_utc)
    return target.read()


def compact_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by key; return the retained rows and each key's original row count."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.new_kpi_table()
    quarantine = upkeep.compaction_quarantine_table(spark, sandbox.path("quarantine"))
    upkeep.compact_kpi_table(sandbox.stored, target, quarantine)
    dropped_counts = (
        quarantine.read().groupBy(*KPI_KEY).agg(F.sum("n_rows").alias("n_dropped"))
    )
    deduplicated = target.read().join(dropped_counts, KPI_KEY, "left")
    return deduplicated.selectExpr(
        *KPI_TABLE.names, "1 + coalesce(n_dropped, 0) AS n_copies"
    )


def _build_discovery_plan(
    data: Dataset, settings: LoadSettings
) -> loading.DiscoveryPlan:
    return loading.plan_discovery(
        data.stats, data.stored, data.queues, data.known_agents, settings
    )
