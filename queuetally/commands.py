"""CLI subcommand handlers. Each handler takes the parsed arguments, and its docstring is used as the help text."""

import inspect
import os
from argparse import Namespace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from queuetally import schemas, settings
from queuetally.catalog import discover_queries
from queuetally.operators.agents import aggregate_agent_hours, watchlist_presence
from queuetally.plans import cycles, ingest, loading, responses, upkeep
from queuetally.session import build_session
from queuetally.settings import BackfillScope, LoadSettings
from queuetally.sources.database import Database, DatabaseKpiTable
from queuetally.sources.dataset import create_queues_df, read_validated_parquet
from queuetally.sources.registry import AgentRegistry, read_agent_list
from queuetally.sources.report_files import write_report
from queuetally.sources.run_reports import RunReportStore
from queuetally.sources.tables import (
    interval_table,
    kpi_table,
    open_interval_stats,
    scan_interval_stats,
)
from queuetally.sources.telephony import TELEPHONY_COLUMNS, DatabaseIntervals
from queuetally.streaming import cycle_load, loads, monitors, windows
from queuetally.streaming.runs import StreamRun, read_parquet_stream
from queuetally.workspace import materialize, new_run_path

# Passwords are read from the environment, which keeps them out of process lists and shell history.
SOURCE_PASSWORD_ENV_VAR = "QUEUETALLY_SOURCE_PASSWORD"
TARGET_PASSWORD_ENV_VAR = "QUEUETALLY_TARGET_PASSWORD"

# Maps each streaming job to the options it requires in addition to the common ones.
STREAM_JOBS = {
    "load": ["queues", "agents"],
    "load-frames": ["queues", "quarantine"],
    "upsert": ["queues"],
    "closed-hours": ["queues"],
    "wallboard": [],
    "new-agents": ["queues", "agents"],
    "late-rows": [],
    "dedup": [],
}


def list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query_fn)}")


def query(args: Namespace) -> None:
    """Run a built-in query on a data directory and preview the result, or write it in full to --out."""
    query_fn = discover_queries()[args.name]
    candidate_kwargs = {
        "settings": _build_load_settings(args, settings.SNAPSHOT_SETTINGS.as_of_utc),
        "zone": args.zone,
    }
    query_kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if name in inspect.signature(query_fn).parameters
    }
    result_df = query_fn(build_session(), args.data, **query_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def load(args: Namespace) -> None:
    """Incrementally load new hours for all agents (with --registry) or only for those listed in --agents."""
    if not (args.registry or args.agents):
        raise SystemExit("load needs --registry, --agents or both")
    if args.cycles and (args.hourly or args.source_url):
        raise SystemExit(
            "--cycles replays files; it cannot be combined with --hourly or --source-url"
        )
    spark = build_session()
    queues = create_queues_df(spark, args.queues)
    initial_settings = _build_load_settings(args)
    emit_report = partial(_write_and_show_report, _build_run_reports(spark, args))
    quarantine = (
        loading.rejected_kpi_table(spark, args.quarantine) if args.quarantine else None
    )
    default_agents_df = (
        materialize(read_agent_list(spark, args.agents))
        if args.registry and args.agents
        else None
    )
    registry = (
        AgentRegistry(spark, args.registry, default_agents_df, args.keep_padded_ids)
        if args.registry
        else None
    )

    def run_load_cycle(queues: DataFrame, cycle_settings: LoadSettings) -> DataFrame:
        source = _build_source(spark, args)
        target = _build_target(spark, args)
        if args.cycles:
            source = cycles.filter_arrived_by(
                scan_interval_stats(spark, args.source), cycle_settings.as_of_utc
            )
        if registry:
            result = loading.load_discovery(
                source, target, queues, registry, cycle_settings, quarantine
            )
            emit_report("new_agents", result.new_agents, cycle_settings.as_of_utc)
        else:
            result = loading.load_allowlist(
                source,
                target,
                queues,
                read_agent_list(spark, args.agents),
                cycle_settings,
                quarantine,
            )
        if args.watchlist:
            watchlist_df = read_agent_list(spark, args.watchlist)
            emit_report(
                "watchlist",
                watchlist_presence(aggregate_agent_hours(result.batch), watchlist_df),
                cycle_settings.as_of_utc,
            )
        return result.audit

    if args.hourly:
        cycles.run_hourly(
            run_load_cycle, queues, initial_settings, partial(emit_report, "audit")
        ).awaitTermination()
    else:
        audit_df = cycles.run_cycles(
            run_load_cycle,
            queues,
            initial_settings,
            args.cycles or [initial_settings.as_of_utc],
        )
        emit_report("audit", audit_df)
        cycles.raise_on_failure(audit_df)


def load_frames(args: Namespace) -> None:
    """Load saved query responses."""
    spark = build_session()
    load_settings = _build_load_settings(args)
    frames_df = read_validated_parquet(spark, args.source, schemas.FRAMES)
    queues = create_queues_df(spark, args.queues)
    quarantine = responses.response_quarantine_table(spark, args.quarantine)
    hold_policy = (
        responses.GapHoldPolicy(args.acknowledge or ()) if args.hold_gaps else None
    )
    audit_df = responses.load_frames(
        frames_df,
        _build_target(spark, args),
        queues,
        load_settings,
        quarantine,
        hold_policy,
    )
    _write_and_show_report(
        _build_run_reports(spark, args),
        "response_audit",
        audit_df,
        load_settings.as_of_utc,
    )


def stream(args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in --source."""
    spark = build_session()
    stream_run = StreamRun(f"{args.state}/progress", args.every)
    schema = schemas.FRAMES if args.job == "load-frames" else schemas.INTERVAL_STATS
    stream_df = read_parquet_stream(spark, args.source, schema, args.max_files)
    if missing_options := [
        f"--{option}" for option in STREAM_JOBS[args.job] if not getattr(args, option)
    ]:
        raise SystemExit(f"{args.job} needs {' and '.join(missing_options)}")
    if args.target_url and not args.job.startswith("load"):
        raise SystemExit(f"{args.job} writes Parquet only")
    queues = create_queues_df(spark, args.queues or [])
    agents = read_agent_list(spark, args.agents) if args.agents else None
    match args.job:
        case "load":
            job = _build_stream_load(spark, args, queues, agents)
            streaming_query = job.start(stream_df, stream_run)
            if args.finish:
                streaming_query.awaitTermination()
                job.finish()
        case "load-frames":
            quarantine = responses.response_quarantine_table(spark, args.quarantine)
            target = _build_target(spark, args)
            reports = _build_run_reports(spark, args)
            streaming_query = loads.stream_load_frames(
                stream_df, stream_run, target, quarantine, reports, queues, args.zone
            )
        case "upsert":
            table = loads.RunningKpiTable(spark, args.target)
            streaming_query = loads.stream_upsert_kpis(
                stream_df, stream_run, table, queues, args.zone
            )
            if args.finish:
                streaming_query.awaitTermination()
                table.compact()
        case "closed-hours":
            streaming_query = windows.stream_hourly_kpis(
                stream_df,
                stream_run,
                args.target,
                queues,
                args.zone,
                args.lookback_hours,
            )
        case "wallboard":
            streaming_query = windows.stream_queue_wallboard(
                stream_df,
                stream_run,
                windows.wallboard_table(spark, args.target),
                args.zone,
            )
        case "new-agents":
            alert_table = monitors.agent_alert_table(spark, args.target)
            streaming_query = monitors.stream_new_agents(
                stream_df, stream_run, alert_table, queues, agents
            )
        case "late-rows":
            late_row_table = monitors.late_row_table(spark, args.target)
            high_water_mark_table = monitors.high_water_mark_history_table(
                spark, f"{args.state}/advances"
            )
            streaming_query = monitors.stream_late_rows(
                stream_df,
                stream_run,
                late_row_table,
                high_water_mark_table,
                args.zone,
                args.lookback_hours,
            )
        case "dedup":
            streaming_query = monitors.stream_dedup_intervals(
                stream_df, stream_run, interval_table(spark, args.target)
            )
    streaming_query.awaitTermination()


def land(args: Namespace) -> None:
    """Validate new raw source files and store them by date and queue."""
    spark = build_session()
    ingest.land_files(
        args.source,
        interval_table(spark, args.out),
        ingest.interval_quarantine(spark, args.quarantine),
    )


def extract(args: Namespace) -> None:
    """Extract each queue's pending rows from the telephony database to files."""
    spark = build_session()
    target = _build_target(spark, args)
    queues = create_queues_df(spark, args.queues)
    ingest.extract_intervals(
        _build_source(spark, args),
        target,
        queues,
        interval_table(spark, args.out),
        _build_load_settings(args),
    )


def import_table(args: Namespace) -> None:
    """Initialize a KPI table from existing Parquet files; reruns import only new files."""
    ingest.import_files(args.source, kpi_table(build_session(), args.target))


def upsert(args: Namespace) -> None:
    """Upsert the lookback window into the KPI table, correcting incomplete hours."""
    spark = build_session()
    load_settings = _build_load_settings(args)
    source = open_interval_stats(spark, args.source)
    queues = create_queues_df(spark, args.queues)
    changes_df = upkeep.upsert_recent_hours(
        source, kpi_table(spark, args.target), queues, load_settings
    )
    _write_and_show_report(
        _build_run_reports(spark, args), "upserts", changes_df, load_settings.as_of_utc
    )


def restate(args: Namespace) -> None:
    """Recompute a date range and overwrite it in the KPI table."""
    spark = build_session()
    load_settings = _build_load_settings(args)
    source = open_interval_stats(spark, args.source)
    queues = create_queues_df(spark, args.queues)
    changes_df = upkeep.restate_date_range(
        source, kpi_table(spark, args.target), queues, *args.days, load_settings
    )
    _write_and_show_report(
        _build_run_reports(spark, args),
        "restatements",
        changes_df,
        load_settings.as_of_utc,
    )


def compact(args: Namespace) -> None:
    """Deduplicate the KPI table by key and compact its files."""
    spark = build_session()
    table = kpi_table(spark, args.target)
    upkeep.compact_kpi_table(
        table.read(), table, upkeep.compaction_quarantine_table(spark, args.quarantine)
    )


def export(args: Namespace) -> None:
    """Export the KPI table as a sorted, labelled CSV report."""
    spark = build_session()
    write_report(
        _build_target(spark, args).scan(),
        create_queues_df(spark, args.queues),
        args.out,
    )


def _build_load_settings(
    args: Namespace, default_as_of_utc: datetime | None = None
) -> LoadSettings:
    scope = (
        BackfillScope.ALL_QUEUES
        if args.backfill_all_queues
        else BackfillScope.FIRST_QUEUE
    )
    as_of_utc = args.as_of or default_as_of_utc or settings.utc_now()
    return LoadSettings(
        as_of_utc,
        args.start,
        args.lookback_hours,
        args.zone,
        scope,
        args.settle_minutes,
    )


def _build_source(spark: SparkSession, args: Namespace) -> loading.IntervalSource:
    if not args.source_url:
        return open_interval_stats(spark, args.source)
    database = Database(
        args.source_url, args.source_user, os.environ.get(SOURCE_PASSWORD_ENV_VAR)
    )
    return DatabaseIntervals(
        database, args.source, TELEPHONY_COLUMNS if args.telephony_names else {}
    )


def _build_target(spark: SparkSession, args: Namespace) -> loading.KpiTarget:
    if not args.target_url:
        return kpi_table(spark, args.target)
    password = os.environ.get(TARGET_PASSWORD_ENV_VAR)
    database = Database(
        args.target_url, args.target_user, password, text_type=args.target_text_type
    )
    return DatabaseKpiTable(spark, database, args.target)


def _build_stream_load(
    spark: SparkSession, args: Namespace, queues: DataFrame, agents: DataFrame
) -> cycle_load.StreamLoad:
    return cycle_load.StreamLoad(
        _build_target(spark, args),
        cycle_load.pending_cycle_table(spark, f"{args.state}/open_cycle"),
        queues,
        agents,
        args.zone,
        args.lookback_hours,
        cycle_load.CycleClock(grace=timedelta(minutes=args.grace_minutes)),
        cycle_load.cycle_log_table(spark, f"{args.state}/cycle_log"),
        loading.rejected_kpi_table(spark, args.quarantine) if args.quarantine else None,
    )


def _build_run_reports(spark: SparkSession, args: Namespace) -> RunReportStore:
    if args.reports:
        return RunReportStore(spark, args.reports)
    return RunReportStore(
        spark,
        (
            new_run_path(spark, "reports")
            if args.target_url
            else f"{args.target}/_reports"
        ),
    )


def _write_and_show_report(
    reports: RunReportStore,
    name: str,
    rows: DataFrame,
    cycle_utc: datetime | None = None,
) -> None:
    """Write the full report and print a preview of its first rows."""
    reports.add(name, rows, cycle_utc)
    print(f"{name} (all rows are in {reports.folder}/{name}):")
    rows.show(truncate=False)
