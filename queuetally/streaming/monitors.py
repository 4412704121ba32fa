"""Streaming jobs that monitor the source for unknown agents, late rows and duplicates.

Their state never expires, so each job looks up its own output table instead of using an unbounded state store.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, bool_or, col, collect_list, desc, expr
from pyspark.sql.streaming import StreamingQuery

from queuetally.functions.times import epoch_hours, hours_between
from queuetally.operators.agents import detect_new_agents
from queuetally.operators.batches import dedup_batch
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.key_filter import prefilter_by_key
from queuetally.operators.rollup import with_local_hour
from queuetally.schemas import (
    BY_LOCAL_HOUR,
    COUNT,
    INTERVAL_STATS,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from queuetally.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ZONE
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.streaming.runs import StreamRun
from queuetally.workspace import materialize

_ALERT_SCHEMA = build_schema(
    agent=TEXT, queue=TEXT, interval_start_utc=TIME, arrived_at_utc=TIME
)
_CONTENT_COLUMNS = [name for name in INTERVAL_STATS.names if name != "arrived_at_utc"]


def agent_alert_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the alert table, which holds the first row seen for each unknown agent."""
    return ParquetTable(spark, path, _ALERT_SCHEMA)


def late_row_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of late source rows, with their local hour and lag behind the queue's high-water mark."""
    return ParquetTable(
        spark,
        path,
        extend_schema(INTERVAL_STATS, hour_local=TIME, lag_hours=COUNT),
        BY_LOCAL_HOUR,
    )


def high_water_mark_history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table recording when each queue's high-water mark advanced, at most one row per queue and hour."""
    return ParquetTable(
        spark, path, build_schema(queue=TEXT, hour_local=TIME, arrived_at_utc=TIME)
    )


def stream_new_agents(
    stream: DataFrame,
    run: StreamRun,
    alerts: ParquetTable,
    queues: DataFrame,
    known: DataFrame,
) -> StreamingQuery:
    """Append one alert per unknown agent, based on the agent's first row in any of ``queues``."""

    def append_alerts(batch_df: DataFrame, batch_id: BatchId) -> None:
        matched_df = batch_df.join(queues, "queue")
        first_seen_df = dedup_batch(
            matched_df,
            ["arrived_at_utc", "queue_ord", "interval_start_utc"],
            key=["agent"],
        )
        alerts.append(
            detect_new_agents(
                first_seen_df,
                known.select("agent").union(alerts.read().select("agent")),
            ),
            batch_id,
        )

    return run.for_each_batch(
        filter_valid_summary_rows(stream).select(*_ALERT_SCHEMA.names), append_alerts
    )


def stream_dedup_intervals(
    stream: DataFrame, run: StreamRun, table: ParquetTable
) -> StreamingQuery:
    """Deduplicate on all columns except ``arrived_at_utc`` and append the earliest arrival to an ``interval_table``.

    Duplicates share a start time, so each batch is compared only with the day partitions it touches.
    Existing rows are prefiltered so that only possible matches are shuffled.
    """

    def append_new_rows(batch_df: DataFrame, batch_id: BatchId) -> None:
        existing_df = prefilter_by_key(
            table.read(table.days_of(batch_df)), batch_df, _CONTENT_COLUMNS
        ).selectExpr("*", "true AS passed")
        grouped = existing_df.unionByName(
            batch_df.selectExpr("*", "false AS passed")
        ).groupBy(*_CONTENT_COLUMNS)
        deduped_df = grouped.agg(
            F.min("arrived_at_utc").alias("arrived_at_utc"),
            bool_or("passed").alias("passed"),
        )
        table.append(deduped_df.filter("NOT passed"), batch_id)

    return run.for_each_batch(stream, append_new_rows)


def stream_late_rows(
    stream: DataFrame,
    run: StreamRun,
    late_rows: ParquetTable,
    advances: ParquetTable,
    zone: str = DEFAULT_ZONE,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
) -> StreamingQuery:
    """Append to ``late_rows`` the rows that lag their queue's high-water mark by more than ``lookback_hours``.

    Spark's watermark is global and advances only between micro-batches, whereas this high-water mark
    is tracked per queue and updated on every arrival.
    """

    def record_late_rows(batch_df: DataFrame, batch_id: BatchId) -> None:
        advances_df = materialize(
            _find_high_water_mark_advances(
                advances.read().unionByName(batch_df.select(*advances.schema.names))
            )
        )
        late_rows.append(
            _with_lag_hours(batch_df, advances_df).filter(
                col("lag_hours") > lookback_hours
            ),
            batch_id,
        )
        advances.replace(advances_df, batch_id)

    return run.for_each_batch(
        with_local_hour(filter_valid_summary_rows(stream), zone), record_late_rows
    )


def hours_to_reload(late_rows: DataFrame) -> DataFrame:
    """Aggregate late rows by queue and hour into a row count, calls received and maximum lag."""
    return late_rows.groupBy("queue", "hour_local").agg(
        expr("count(*) AS n_late_rows"),
        expr(
            "sum(coalesce(n_answered, 0) + coalesce(n_abandoned, 0)) AS late_received"
        ),
        expr("max(lag_hours) AS max_lag_hours"),
    )


def _find_high_water_mark_advances(arrivals_df: DataFrame) -> DataFrame:
    """Return the first arrival per queue and hour, unless a later hour for that queue had arrived by then."""
    later_hours = (
        Window.partitionBy("queue")
        .orderBy(desc("hour_local"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals_df.groupBy("queue", "hour_local")
        .agg(F.min("arrived_at_utc").alias("arrived_at_utc"))
        .withColumn("overtaken_at", F.min("arrived_at_utc").over(later_hours))
        .filter("overtaken_at IS NULL OR arrived_at_utc < overtaken_at")
        .drop("overtaken_at")
    )


def _with_lag_hours(df: DataFrame, advances: DataFrame) -> DataFrame:
    """Add ``lag_hours``, the lag behind the queue's high-water mark over strictly earlier arrivals.

    This is an as-of join rewritten as an equi-join. For each queue and arrival hour, a lookup table holds the
    high-water mark at the start of that hour and the advances within it, which avoids sorting all of a
    queue's rows in one partition.
    """
    join_keys = ["queue", "arrival_hour"]
    df, advances = (
        input_df.withColumn("arrival_hour", epoch_hours("arrived_at_utc"))
        for input_df in (df, advances)
    )
    earlier_hours = (
        Window.partitionBy("queue")
        .orderBy("arrival_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookup_df = materialize(
        advances.selectExpr(*join_keys, "struct(hour_local, arrived_at_utc) AS step")
        .unionByName(df.select(*join_keys).distinct(), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(collect_list("step").alias("steps"))
        .withColumn(
            "opening_mark", F.max(array_max("steps.hour_local")).over(earlier_hours)
        )
    )
    hwm_sql = "greatest(opening_mark, array_max(filter(steps, step -> step.arrived_at_utc < arrived_at_utc).hour_local))"
    return df.join(lookup_df, join_keys).withColumn(
        "lag_hours", hours_between("hour_local", hwm_sql)
    )
