"""Entry points that replay a dataset through each streaming job and return the final table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from queuetally.operators.agents import parse_agent_registry
from queuetally.plans.rehearsal import JobSandbox
from queuetally.plans.responses import response_quarantine_table
from queuetally.schemas import KPI_ROWS
from queuetally.settings import DEFAULT_ZONE
from queuetally.streaming import loads, monitors, windows
from queuetally.streaming.cycle_load import (
    CycleClock,
    StreamLoad,
    cycle_log_table,
    pending_cycle_table,
)
from queuetally.streaming.runs import StreamRun, replay

# Default clock for replaying a dataset.
REPLAY_CLOCK = CycleClock(
    lambda: datetime(2025, 9, 2, 8, 5), first_cycle_utc=datetime(2025, 7, 28, 5)
)


def stream_load(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build the insert-only KPI table from a stream, using the same rules as the hourly load."""
    sandbox = JobSandbox(spark, data_dir)
    load = StreamLoad(
        sandbox.new_kpi_table(),
        pending_cycle_table(spark, sandbox.path("open")),
        sandbox.queues,
        sandbox.allowlist,
        zone,
    )
    _replay_source(sandbox, load.start)
    load.finish()
    return load.target.read()


def stream_clocked_cycles(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    clock: CycleClock = REPLAY_CLOCK,
) -> DataFrame:
    """Run a streaming load with clock-driven hourly cycles and return the logged outcome per cycle and queue."""
    sandbox = JobSandbox(spark, data_dir)
    pending_table = pending_cycle_table(spark, sandbox.path("open"))
    log_table = cycle_log_table(spark, sandbox.path("log"))
    load = StreamLoad(
        sandbox.new_kpi_table(),
        pending_table,
        sandbox.queues,
        sandbox.allowlist,
        zone,
        clock=clock,
        log=log_table,
    )
    replay(
        sandbox.stats,
        "arrived_at_utc",
        sandbox.path("stream"),
        load.start,
        then_idle=True,
    )
    return log_table.read().drop("rejected")


def stream_hourly_kpis(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the KPIs of each closed hourly window, emitted once after a two-hour wait for late rows."""
    sandbox = JobSandbox(spark, data_dir)
    _replay_source(
        sandbox,
        partial(
            windows.stream_hourly_kpis,
            path=sandbox.path("kpis"),
            queues=sandbox.queues,
            zone=zone,
        ),
    )
    return spark.read.schema(KPI_ROWS).parquet(sandbox.path("kpis"))


def stream_upsert_kpis(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return hourly KPIs that are upserted as new rows arrive for each hour."""
    sandbox = JobSandbox(spark, data_dir)
    table = loads.RunningKpiTable(spark, sandbox.path("kpis"))
    _replay_source(
        sandbox,
        partial(
            loads.stream_upsert_kpis, table=table, queues=sandbox.queues, zone=zone
        ),
    )
    return table.read().select(*KPI_ROWS.names, "n_rows")


def stream_load_frames(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Stream the saved responses and return the rows appended to the KPI table."""
    sandbox = JobSandbox(spark, data_dir)
    target = sandbox.copy_kpi_table()
    quarantine = response_quarantine_table(spark, sandbox.path("quarantine"))
    sinks = {"target": target, "quarantine": quarantine, "reports": sandbox.reports}
    job = partial(loads.stream_load_frames, queues=sandbox.queues, zone=zone, **sinks)
    replay(sandbox.frames, "response_id", sandbox.path("stream"), job)
    return sandbox.appended_to(target)


def stream_new_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per unknown agent, raised when their first row arrives."""
    sandbox = JobSandbox(spark, data_dir)
    alerts = monitors.agent_alert_table(spark, sandbox.path("alerts"))
    known_agents = parse_agent_registry(sandbox.registry_lines)
    _replay_source(
        sandbox,
        partial(
            monitors.stream_new_agents,
            alerts=alerts,
            queues=sandbox.queues,
            known=known_agents,
        ),
    )
    return alerts.read()


def stream_late_rows(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the hours that need reloading because late rows fell outside their queue's lookback window."""
    sandbox = JobSandbox(spark, data_dir)
    late_rows = monitors.late_row_table(spark, sandbox.path("late_rows"))
    hwm_history = monitors.high_water_mark_history_table(
        spark, sandbox.path("advances")
    )
    _replay_source(
        sandbox,
        partial(
            monitors.stream_late_rows,
            late_rows=late_rows,
            advances=hwm_history,
            zone=zone,
        ),
    )
    return monitors.hours_to_reload(late_rows.read())


def stream_queue_wallboard(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return call counts, abandon rate and wait times per queue over two-hour windows sliding every 30 minutes."""
    sandbox = JobSandbox(spark, data_dir)
    table = windows.wallboard_table(spark, sandbox.path("wallboard"))
    _replay_source(
        sandbox, partial(windows.stream_queue_wallboard, table=table, zone=zone)
    )
    return table.read()


def stream_dedup_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent source rows. Corrections are not duplicates and are kept."""
    sandbox = JobSandbox(spark, data_dir)
    table = sandbox.new_interval_table()
    _replay_source(sandbox, partial(monitors.stream_dedup_intervals, table=table))
    return table.read()


def _replay_source(
    sandbox: JobSandbox, job: Callable[[DataFrame, StreamRun], StreamingQuery]
) -> None:
    replay(sandbox.stats, "arrived_at_utc", sandbox.path("stream"), job)
