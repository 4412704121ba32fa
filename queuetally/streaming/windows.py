"""Event-time window aggregations backed by Spark's state store."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from queuetally.functions.arithmetic import pct
from queuetally.functions.kpis import (
    build_counter_aggregates,
    build_kpi_columns,
    build_sum_aggregates,
)
from queuetally.functions.times import (
    HOUR_S,
    interval_literal,
    floor_to_hour,
    instant_to_local,
    utc_to_instant,
)
from queuetally.operators.batches import filter_new_rows
from queuetally.operators.filters import filter_queues, filter_valid_summary_rows
from queuetally.operators.rollup import prepare_activity, to_kpis, with_local_hour
from queuetally.schemas import (
    COUNT,
    TEXT,
    TIME,
    DECIMAL_18_2,
    TimePartitioning,
    build_schema,
)
from queuetally.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ZONE, utc_now
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.streaming.runs import StreamRun
from queuetally.workspace import materialize

_WALLBOARD_SCHEMA = build_schema(
    queue=TEXT,
    period_start_local=TIME,
    received=COUNT,
    abandoned=COUNT,
    abandon_pct=DECIMAL_18_2,
    avg_talk_s=COUNT,
    avg_wait_answered_s=COUNT,
)


def wallboard_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table that stores the latest metrics per queue and two-hour window."""
    return ParquetTable(
        spark,
        path,
        _WALLBOARD_SCHEMA,
        TimePartitioning("period_start_local", "date_local"),
    )


def stream_hourly_kpis(
    stream: DataFrame,
    run: StreamRun,
    path: str,
    queues: DataFrame,
    zone: str = DEFAULT_ZONE,
    wait_hours: int = DEFAULT_LOOKBACK_HOURS,
) -> StreamingQuery:
    """Append each hour's KPIs to Parquet at ``path`` once, after waiting ``wait_hours`` for late rows.

    Lateness is determined by each row's arrival time, because relying on the watermark would make it
    depend on micro-batch boundaries. Rows that arrive at or before their interval start are also
    dropped, since they could advance the watermark and close windows early.

    Windows use local time, so the repeated hour at the end of DST is merged into one row. In zones with
    offset transitions, output is delayed an extra hour all year so a forward shift closes no window early.
    """
    deadline = floor_to_hour("interval_start_utc") + interval_literal(
        (1 + wait_hours) * HOUR_S
    )
    is_on_time = expr("arrived_at_utc > interval_start_utc") & (
        col("arrived_at_utc") <= deadline
    )
    hourly_sums = (
        with_local_hour(
            filter_queues(filter_valid_summary_rows(stream), queues).filter(is_on_time),
            zone,
        )
        .withColumn("wall_clock", utc_to_instant("hour_local"))
        .withWatermark(
            "wall_clock", f"{wait_hours + _has_offset_transitions(zone)} hours"
        )
        .groupBy(window("wall_clock", "1 hour"), "agent", "queue")
        .agg(F.min("hour_local").alias("hour_local"), *build_counter_aggregates())
    )
    return run.start(
        stream.sparkSession,
        to_kpis(hourly_sums).writeStream.format("parquet").option("path", path),
    )


def stream_queue_wallboard(
    stream: DataFrame, run: StreamRun, table: ParquetTable, zone: str = DEFAULT_ZONE
) -> StreamingQuery:
    """Upsert metrics for two-hour windows sliding every 30 minutes into a ``wallboard_table``.

    Late rows are always accepted, so there is no watermark. State grows by 48 small rows per queue
    per day, regardless of traffic.
    """
    metrics_df = (
        prepare_activity(stream, zone)
        .withColumn("event_time", utc_to_instant("interval_start_utc"))
        .groupBy("queue", window("event_time", "2 hours", "30 minutes"))
        .agg(
            *build_sum_aggregates(
                "n_answered", "n_abandoned", "t_talk", "t_answered_wait"
            )
        )
        .select(
            "queue",
            instant_to_local("window.start", zone).alias("period_start_local"),
            pct("n_abandoned", "n_answered + n_abandoned").alias("abandon_pct"),
            *build_kpi_columns(
                ["received", "abandoned", "avg_talk_s", "avg_wait_answered_s"]
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = materialize(batch_df)
        affected_days = table.days_of(updates_df)
        unchanged_df = filter_new_rows(
            table.read(affected_days), updates_df, ["queue", "period_start_local"]
        )
        table.replace_days(
            affected_days, unchanged_df.unionByName(updates_df), batch_id
        )

    return run.for_each_batch(metrics_df, upsert_batch, output_mode="update")


def _has_offset_transitions(zone: str) -> bool:
    """Return whether ``zone`` has had more than one UTC offset since 2001, sampling each January and July."""
    sample_dates = (
        datetime(year, month, 1)
        for year in range(2001, utc_now().year + 2)
        for month in (1, 7)
    )
    return len(set(map(ZoneInfo(zone).utcoffset, sample_dates))) > 1
