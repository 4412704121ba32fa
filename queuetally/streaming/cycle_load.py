"""Streaming version of the insert-only allowlist load. State is stored in tables, so it is not limited by memory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, sequence
from pyspark.sql.streaming import StreamingQuery

from queuetally.functions.kpis import SUM_NAMES
from queuetally.functions.times import (
    HOUR_S,
    interval_literal,
    ceil_to_hour,
    subtract_lookback,
    timestamp_ntz_literal,
    utc_to_local,
)
from queuetally.operators.batches import filter_new_rows_null_safe, with_stored_flag
from queuetally.operators.filters import (
    filter_agent_allowlist,
    filter_matching_days,
    filter_queues,
    filter_valid_summary_rows,
)
from queuetally.operators.key_filter import prefilter_by_key
from queuetally.operators.limits import first_limit_violation
from queuetally.operators.ranges import high_water_marks
from queuetally.operators.rollup import merge_into_rollup, to_kpis
from queuetally.plans.loading import KpiTarget
from queuetally.schemas import BY_LOCAL_HOUR, COUNT, KPI_KEY, TEXT, TIME, build_schema
from queuetally.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ZONE, utc_now
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.streaming.runs import StreamRun, create_heartbeat_stream
from queuetally.workspace import materialize, small_shuffle_partitions

_HOUR = timedelta(hours=1)
# Tables record the last closed cycle as this writer's batch number, in hours since datetime.min.
_CLOSED_CYCLES_WRITER = "closed cycles"
_OUTCOMES = ("inserted", "duplicates", "too_late", "rejected")


def pending_cycle_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the state table that holds a ``StreamLoad``'s partial aggregates for open cycles."""
    sum_fields = dict.fromkeys(("n_rows", *SUM_NAMES), COUNT)
    return ParquetTable(
        spark,
        path,
        build_schema(
            hour_local=TIME, agent=TEXT, queue=TEXT, cycle_utc=TIME, **sum_fields
        ),
    )


def cycle_log_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the log of key counts by outcome, calls inserted and high-water mark per closed cycle and queue."""
    count_fields = dict.fromkeys(("total", *_OUTCOMES, "received"), COUNT)
    return ParquetTable(
        spark,
        path,
        build_schema(
            cycle_local=TIME, queue=TEXT, status=TEXT, **count_fields, latest_hour=TIME
        ),
    )


@dataclass(frozen=True)
class CycleClock:
    """Schedule that determines when hourly cycles are due.

    Attributes:
        now_utc: Returns the current UTC time.
        grace: Maximum delay between a row's arrival timestamp and its delivery to the stream.
        first_cycle_utc: The first cycle, on an hour boundary. Rows that arrived earlier are assigned to it.
    """

    now_utc: Callable[[], datetime] = utc_now
    grace: timedelta = timedelta(minutes=5)
    first_cycle_utc: datetime | None = None

    def last_due(self) -> datetime:
        """Return the latest hour boundary whose grace period has elapsed."""
        return (self.now_utc() - self.grace).replace(minute=0, second=0, microsecond=0)


@dataclass(frozen=True)
class StreamLoad:
    """Streaming load that writes the same rows as running the allowlist load every hour on the hour.

    Each row is assigned to the cycle at the first hour boundary at or after its arrival, or to the next open
    cycle if that one is closed. A key is inserted from the rows of its first cycle, unless its hour is by then
    outside the queue's lookback window or it violates the target's column limits. Cycles that close together
    are processed in a single pass.

    Without a ``clock``, a cycle closes when a row for a later cycle arrives. With a ``clock``, it closes once it
    is due and the stream has caught up: either a later row has arrived or a trigger has found no input.
    """

    target: KpiTarget
    open_cycle: ParquetTable
    queues: DataFrame
    agents: DataFrame
    zone: str = DEFAULT_ZONE
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS
    clock: CycleClock | None = None
    log: ParquetTable | None = None
    quarantine: ParquetTable | None = None

    def start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start loading from a stream of source rows."""
        if self.clock:
            heartbeat_df = (
                create_heartbeat_stream(stream.sparkSession)
                .filter("value < 0")
                .select()
            )
            stream = stream.unionByName(heartbeat_df, allowMissingColumns=True)
        return run.for_each_batch(stream, self.take_batch)

    def take_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Merge a micro-batch into the open cycles and write any cycles that are ready to close."""
        if self.open_cycle.has_batch(batch_id):
            return
        first_open = self._first_open()
        last_due = self.clock and self.clock.last_due()
        is_idle = batch_df.isEmpty()
        if is_idle and (not last_due or (first_open and last_due < first_open)):
            return
        cycle_col = greatest(
            ceil_to_hour("arrived_at_utc"),
            timestamp_ntz_literal(first_open or datetime.min),
        )
        incoming_df = filter_queues(
            filter_valid_summary_rows(batch_df), self.queues
        ).withColumn("cycle_utc", cycle_col)
        merged_df = merge_into_rollup(
            self.open_cycle.read(), incoming_df, self.zone, "cycle_utc"
        )
        rollup_df = _materialize_with_small_partitions(
            filter_agent_allowlist(merged_df, self.agents)
        )
        min_cycle, max_cycle = rollup_df.agg(
            F.min("cycle_utc"), F.max("cycle_utc")
        ).first()
        last_complete = max_cycle and min(max_cycle - _HOUR, last_due or max_cycle)
        self._close(
            rollup_df,
            first_open or min_cycle or last_due,
            last_due if is_idle else last_complete,
            batch_id,
        )

    def finish(self) -> None:
        """Close all open cycles. Call only after all their rows have been processed and the stream has stopped."""
        while True:
            pending_df = self.open_cycle.read()
            min_cycle, max_cycle = pending_df.agg(
                F.min("cycle_utc"), F.max("cycle_utc")
            ).first()
            if max_cycle is None:
                return
            self._close(pending_df, self._first_open() or min_cycle, max_cycle)

    def _first_open(self) -> datetime | None:
        last_closed = _get_last_closed_cycle(self.open_cycle)
        return (
            last_closed + _HOUR
            if last_closed
            else self.clock and self.clock.first_cycle_utc
        )

    def _close(
        self,
        rollup_df: DataFrame,
        first_cycle: datetime | None,
        last_cycle: datetime | None,
        *batch_ids: BatchId,
    ) -> None:
        """Log and write any cycles from ``first_cycle`` to ``last_cycle``, leaving later cycles open.

        The log is written first because its counts depend on the target's state before the insert. If a run
        fails after that, the next run closes exactly the logged cycles and inserts any rows still missing.
        """
        last_logged = self.log and _get_last_closed_cycle(self.log)
        is_resumed = bool(last_logged and first_cycle and last_logged >= first_cycle)
        last_cycle = last_logged if is_resumed else last_cycle
        if first_cycle and last_cycle and first_cycle <= last_cycle:
            is_closing = col("cycle_utc") <= timestamp_ntz_literal(last_cycle)
            cycle_batch_id = BatchId(
                _CLOSED_CYCLES_WRITER, (last_cycle - datetime.min) // _HOUR
            )
            hwm_df = high_water_marks(self.target, self.queues, first_cycle)
            classified_df = _materialize_with_small_partitions(
                self._classify(rollup_df.filter(is_closing), hwm_df)
            )
            if self.log and not is_resumed:
                self.log.append(
                    self._summarize(classified_df, hwm_df, first_cycle, last_cycle),
                    cycle_batch_id,
                )
            if self.quarantine:
                self.quarantine.append(
                    filter_new_rows_null_safe(
                        classified_df.filter("outcome = 'rejected'"),
                        self.quarantine.read(),
                        KPI_KEY,
                    )
                )
            self.target.append(classified_df.filter("outcome = 'inserted'"))
            rollup_df = rollup_df.filter(~is_closing)
            batch_ids = (*batch_ids, cycle_batch_id)
        self.open_cycle.replace(rollup_df, *batch_ids)

    def _classify(self, rollup_df: DataFrame, hwm_df: DataFrame) -> DataFrame:
        """Return KPIs per key and cycle in the storage schema, each labelled with its load ``outcome``."""
        kpis_df = to_kpis(rollup_df, "cycle_utc").withColumn(
            "broken", first_limit_violation(self.target.limits)
        )
        # Late and duplicate keys never exceed the high-water mark, so it is the latest hour with no limit violation.
        earlier_cycles = (
            Window.partitionBy("queue")
            .orderBy("cycle_utc")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cutoffs_df = materialize(
            kpis_df.groupBy("queue", "cycle_utc")
            .agg(expr("max(hour_local) FILTER (WHERE broken IS NULL) AS latest"))
            .join(hwm_df, "queue")
            .withColumn(
                "mark", greatest("hwm_local", F.max("latest").over(earlier_cycles))
            )
            .select(
                "queue",
                "cycle_utc",
                subtract_lookback("mark", self.lookback_hours).alias("oldest_hour"),
            )
        )
        existing_df = prefilter_by_key(
            filter_matching_days(self.target, rollup_df, BY_LOCAL_HOUR),
            rollup_df,
            KPI_KEY,
        )
        eligible_cycle = expr(
            "if(broken IS NOT NULL OR hour_local < oldest_hour, NULL, cycle_utc)"
        )
        outcome_sql = """CASE WHEN is_stored OR cycle_utc > first_chance THEN 'duplicates'
            WHEN cycle_utc = first_chance THEN 'inserted' WHEN broken IS NULL THEN 'too_late' ELSE 'rejected' END"""
        return (
            with_stored_flag(
                kpis_df.join(cutoffs_df, ["queue", "cycle_utc"]), existing_df
            )
            .withColumn(
                "first_chance", F.min(eligible_cycle).over(Window.partitionBy(*KPI_KEY))
            )
            .withColumn("loaded_at", utc_to_local("cycle_utc", self.zone))
            .selectExpr(
                "*",
                f"{outcome_sql} AS outcome",
                "broken.bad_column",
                "broken.reason AS reject_reason",
            )
            .drop("broken", "is_stored", "first_chance", "oldest_hour")
        )

    def _summarize(
        self,
        classified_df: DataFrame,
        hwm_df: DataFrame,
        first_cycle: datetime,
        last_cycle: datetime,
    ) -> DataFrame:
        counts_df = classified_df.groupBy("queue", "cycle_utc").agg(
            expr("count(*) AS total"),
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in _OUTCOMES
            ),
            expr("sum(received) FILTER (WHERE outcome = 'inserted') AS received"),
            expr("max(hour_local) FILTER (WHERE outcome = 'inserted') AS latest"),
        )
        cycle_col = explode(
            sequence(
                timestamp_ntz_literal(first_cycle),
                timestamp_ntz_literal(last_cycle),
                interval_literal(HOUR_S),
            )
        )
        running_max_hour = F.max("latest").over(
            Window.partitionBy("queue").orderBy("cycle_utc")
        )
        return (
            hwm_df.withColumn("cycle_utc", cycle_col)
            .join(counts_df, ["queue", "cycle_utc"], "left")
            .fillna(0)
            .withColumn("cycle_local", utc_to_local("cycle_utc", self.zone))
            .withColumn("status", expr("if(total = 0, 'empty', 'ok')"))
            .withColumn("latest_hour", greatest("hwm_local", running_max_hour))
        )


def _materialize_with_small_partitions(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with small shuffle partitions, for stages that aggregate or sort every key in a batch."""
    with small_shuffle_partitions(df.sparkSession):
        return materialize(df)


def _get_last_closed_cycle(table: ParquetTable) -> datetime | None:
    hours = table.last_batch(_CLOSED_CYCLES_WRITER)
    return None if hours is None else datetime.min + hours * _HOUR
