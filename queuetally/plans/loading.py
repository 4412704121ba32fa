"""Incremental, insert-only loads in allow-list or discovery mode.

An allow-list load stores only the listed agents. A discovery load stores all agents: it probes each
queue's pending range for unknown agents, backfills the full history of the queues they trigger,
and adds them to the registry. All queues are processed in one scan, one rollup and one join.

Planning is separate from writing, so a load can be previewed as a dry run.
"""

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from queuetally import schemas
from queuetally.functions.text import is_present
from queuetally.functions.times import timestamp_ntz_literal
from queuetally.operators.agents import (
    detect_new_agents,
    extend_registry,
    first_sighting,
    flag_new_agent_alerts,
)
from queuetally.operators.batches import (
    DUPLICATE,
    INSERTED,
    REJECTED,
    classify_batch,
    load_audit,
    filter_new_rows_null_safe,
)
from queuetally.operators.filters import (
    ReadableSource,
    RangePrunedSource,
    filter_agent_allowlist,
    filter_summary_rows,
)
from queuetally.operators.limits import NO_LIMITS, ColumnLimits
from queuetally.operators.ranges import (
    apply_load_ranges,
    apply_backfill_ranges,
    build_history_ranges,
    load_ranges,
    filter_stored_by_ranges,
)
from queuetally.operators.rollup import hourly_agent_kpis, hourly_rollup, to_kpis
from queuetally.settings import BackfillScope, LoadSettings
from queuetally.sources.registry import AgentRegistry
from queuetally.sources.run_reports import RunReportStore
from queuetally.sources.tables import ParquetTable
from queuetally.sources.telephony import DatabaseIntervals
from queuetally.workspace import materialize, materialize_in_memory

log = logging.getLogger(__name__)

# The source from which a load reads interval rows.
IntervalSource = ReadableSource | DatabaseIntervals


class KpiTarget(RangePrunedSource, Protocol):
    """The target table of a load: a ``kpi_table`` or a ``DatabaseKpiTable``."""

    limits: ColumnLimits

    def append(self, rows: DataFrame) -> None:
        """Append rows, atomically per queue."""

    def appending(
        self, rows: DataFrame, is_new: Column
    ) -> AbstractContextManager[DataFrame]:
        """Materialize ``rows`` for a ``with`` block and ``append`` the new ones if it exits without an error."""


@dataclass(frozen=True)
class DiscoveryPlan:
    """The probe results and the ranges that a discovery load will read.

    Attributes:
        probe_ranges: Each queue's pending range.
        sightings: The unknown agents in each probe, and whether they trigger a backfill of that queue.
        ranges: The ranges to load: the full history for triggered queues, the probe range for the rest.
    """

    probe_ranges: DataFrame
    sightings: DataFrame
    ranges: DataFrame


@dataclass(frozen=True)
class LoadReport:
    """The result of a load.

    Attributes:
        batch: The rows read, each with its ``outcome``; KPI columns are null for duplicates.
        audit: Per queue, whether it was backfilled and its row counts by outcome.
    """

    batch: DataFrame
    audit: DataFrame

    def add_to(self, reports: RunReportStore, settings: LoadSettings) -> None:
        """Save the audit to the report store."""
        reports.add("audit", self.audit, settings.as_of_utc)


@dataclass(frozen=True)
class DiscoveryReport(LoadReport):
    """The result of a discovery load, including its plan and new-agent alerts.

    Attributes:
        plan: The probe and backfill plan.
        alerts: Per queue and loaded agent, whether the agent is ``alerted`` as new.
    """

    plan: DiscoveryPlan
    alerts: DataFrame

    @property
    def new_agents(self) -> DataFrame:
        """One row per queue and agent with a new-agent alert."""
        return self.alerts.filter("alerted").select("queue", "agent")

    def add_to(self, reports: RunReportStore, settings: LoadSettings) -> None:
        """Save the audit and the new agents to the report store."""
        super().add_to(reports, settings)
        reports.add("new_agents", self.new_agents, settings.as_of_utc)


def rejected_kpi_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for rejected KPI rows, with the reject reason and the offending column."""
    schema = schemas.extend_schema(
        schemas.KPI_TABLE, reject_reason=schemas.TEXT, bad_column=schemas.TEXT
    )
    return ParquetTable(spark, path, schema)


def read_batch(stats: IntervalSource, ranges: DataFrame, zone: str) -> DataFrame:
    """Compute the KPI rows for each queue's range, including rows without an agent."""
    return to_kpis(hourly_rollup(_filter_summary_rows_in_ranges(stats, ranges), zone))


def read_history(
    stats: DataFrame, queues: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Compute the full KPI history, from the start date to the as-of time."""
    return hourly_agent_kpis(
        stats, queues, settings.start_utc, settings.end_utc, settings.zone
    )


def preview_batch(
    batch: DataFrame,
    stored: ReadableSource,
    ranges: DataFrame,
    zone: str,
    limits: ColumnLimits = NO_LIMITS,
) -> DataFrame:
    """Add each row's ``outcome`` to a batch, reading only the part of the table that the batch can overlap."""
    return classify_batch(batch, filter_stored_by_ranges(stored, ranges, zone), limits)


def plan_discovery(
    stats: IntervalSource,
    stored: ReadableSource,
    queues: DataFrame,
    known: DataFrame,
    settings: LoadSettings,
    pending: DataFrame | None = None,
) -> DiscoveryPlan:
    """Probe for unknown agents and decide which queues to backfill.

    The probe reads only key columns. ``pending`` adds the agents detected by a load that did not finish.
    """
    probe_ranges = load_ranges(stored, queues, settings)
    seen_agents = (
        _filter_summary_rows_in_ranges(stats, probe_ranges)
        .filter(is_present("agent"))
        .select("queue", "agent")
    )
    if pending is not None:
        seen_agents = seen_agents.unionByName(pending)
    sightings = materialize(
        first_sighting(detect_new_agents(seen_agents.distinct(), known), probe_ranges)
    )
    backfill_all_queues = settings.backfill_scope == BackfillScope.ALL_QUEUES
    backfill_triggers = (
        sightings if backfill_all_queues else sightings.filter("triggers_backfill")
    )
    return DiscoveryPlan(
        probe_ranges,
        sightings,
        apply_backfill_ranges(probe_ranges, backfill_triggers, settings),
    )


def load_allowlist(
    stats: IntervalSource,
    target: KpiTarget,
    queues: DataFrame,
    agents: DataFrame,
    settings: LoadSettings,
    quarantine: ParquetTable | None = None,
) -> LoadReport:
    """Append new hours for the listed agents. Idempotent: a rerun inserts no duplicate keys."""
    ranges = load_ranges(target, queues, settings)
    batch = filter_agent_allowlist(read_batch(stats, ranges, settings.zone), agents)
    return _store(batch, ranges, target, quarantine, settings)


def load_history(
    stats: IntervalSource,
    target: KpiTarget,
    queues: DataFrame,
    settings: LoadSettings,
    quarantine: ParquetTable,
) -> LoadReport:
    """Backfill every agent's missing hours since the start date, including those before the lookback window."""
    ranges = build_history_ranges(queues, settings)
    batch = read_batch(stats, ranges, settings.zone).filter(is_present("agent"))
    return _store(batch, ranges, target, quarantine, settings)


def load_discovery(
    stats: IntervalSource,
    target: KpiTarget,
    queues: DataFrame,
    registry: AgentRegistry,
    settings: LoadSettings,
    quarantine: ParquetTable | None = None,
) -> DiscoveryReport:
    """Append every agent's new hours, backfill for unknown agents, then register them.

    New agents are recorded as pending before the data is written and registered only afterwards. If a
    run crashes at any point, the next one plans the same backfills and produces the same registry.
    """
    known = registry.read()
    pending = registry.pending()
    plan = plan_discovery(stats, target, queues, known, settings, pending.read())
    found_new_agents = not plan.sightings.isEmpty()
    if found_new_agents:
        pending.append(plan.sightings)
    report = _store(
        read_batch(stats, plan.ranges, settings.zone),
        plan.ranges,
        target,
        quarantine,
        settings,
    )
    if found_new_agents:
        registry.save(extend_registry(known, plan.sightings))
    alerts = flag_new_agent_alerts(report.batch, known, plan.sightings, plan.ranges)
    return DiscoveryReport(report.batch, report.audit, plan, alerts)


def _filter_summary_rows_in_ranges(
    stats: IntervalSource, ranges: DataFrame
) -> DataFrame:
    if isinstance(stats, DatabaseIntervals):
        return stats.summary_rows(ranges)
    return filter_summary_rows(apply_load_ranges(stats, ranges))


def _store(
    batch: DataFrame,
    ranges: DataFrame,
    target: KpiTarget,
    quarantine: ParquetTable | None,
    settings: LoadSettings,
) -> LoadReport:
    """Stage the batch once, audit it and quarantine its rejected rows, then commit the new rows."""
    classified = preview_batch(batch, target, ranges, settings.zone, target.limits)
    # A backfill is mostly duplicates, so null out their KPIs instead of writing them.
    kpis_expr = f"if(outcome = '{DUPLICATE}', NULL, struct({', '.join(schemas.KPI_NAMES)})) AS kpis"
    outcome_cols = ["outcome", "reject_reason", "bad_column"]
    loaded_at_col = timestamp_ntz_literal(settings.loaded_at).alias("loaded_at")
    rows = classified.selectExpr(*schemas.KPI_KEY, *outcome_cols, kpis_expr).select(
        *schemas.KPI_KEY, "kpis.*", loaded_at_col, *outcome_cols
    )
    with target.appending(rows, col("outcome") == INSERTED) as staged:
        audit = materialize_in_memory(load_audit(staged, ranges))
        if quarantine is not None and not audit.filter("rejected > 0").isEmpty():
            rejected = staged.filter(col("outcome") == REJECTED)
            quarantine.append(
                filter_new_rows_null_safe(rejected, quarantine.read(), schemas.KPI_KEY)
            )
    if audit.filter("inserted > 0").isEmpty():
        log.info("Nothing new to store as of %s UTC", settings.as_of_utc)
    return LoadReport(staged, audit)
