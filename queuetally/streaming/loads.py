"""Streaming jobs that update a KPI table by upserting or by loading saved responses. The table holds their state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from queuetally.functions.kpis import SUM_NAMES
from queuetally.operators.batches import dedup_batch, filter_duplicate_rows
from queuetally.operators.filters import filter_queues, filter_valid_summary_rows
from queuetally.operators.key_filter import prefilter_by_key
from queuetally.operators.rollup import merge_into_rollup, to_kpis, with_local_hour
from queuetally.plans.loading import KpiTarget
from queuetally.plans.responses import load_frames
from queuetally.schemas import BY_LOCAL_HOUR, COUNT, KPI_KEY, KPI_ROWS, extend_schema
from queuetally.settings import DEFAULT_ZONE, LoadSettings, utc_now
from queuetally.sources.run_reports import RunReportStore
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.streaming.runs import StreamRun

_ADDITIVE_COLUMNS = ("n_rows", *SUM_NAMES)
# Each task sorts the row versions it deduplicates; sorting this many takes about 130 MB.
_VERSIONS_PER_TASK = 250_000


class RunningKpiTable(ParquetTable):
    """Merge-on-read table for ``stream_upsert_kpis``, holding each key's KPIs and running totals.

    An upsert appends a new version of the key. The version with the highest ``n_rows`` is the current one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            extend_schema(KPI_ROWS, **dict.fromkeys(_ADDITIVE_COLUMNS, COUNT)),
            BY_LOCAL_HOUR,
        )

    def read(self, days: list[date | None] | None = None) -> DataFrame:
        """Return the latest version of each key. Runs a count first to choose the number of shuffle partitions."""
        versions_df = super().read(days)
        n_partitions = max(
            -(-versions_df.count() // _VERSIONS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        # Each batch adds at most one version per key, so sorting before the shuffle would save little.
        return _get_latest_versions(versions_df.repartition(n_partitions, *KPI_KEY))

    def add(self, stats_df: DataFrame, zone: str, batch_id: BatchId) -> None:
        """Upsert source rows into the running totals. Only the affected keys are shuffled and written."""
        keyed_df = with_local_hour(stats_df, zone)
        versions_df = prefilter_by_key(
            super().read(self.days_of(keyed_df)), keyed_df, KPI_KEY
        )
        rollup_df = merge_into_rollup(
            filter_duplicate_rows(_get_latest_versions(versions_df), keyed_df),
            stats_df,
            zone,
        )
        self.append(to_kpis(rollup_df, *_ADDITIVE_COLUMNS), batch_id)

    def compact(self) -> None:
        """Rewrite the table without superseded versions. Call only while the stream is stopped."""
        self.replace(self.read())


def stream_upsert_kpis(
    stream: DataFrame,
    run: StreamRun,
    table: RunningKpiTable,
    queues: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Upsert KPIs into ``table`` so that it reflects all rows received, no matter how late they arrive.

    The batch ID is committed atomically with its rows, so a replayed batch is not counted twice.
    """
    filtered_df = filter_queues(filter_valid_summary_rows(stream), queues)
    return run.for_each_batch(
        filtered_df, lambda batch_df, batch_id: table.add(batch_df, zone, batch_id)
    )


def stream_load_frames(
    stream: DataFrame,
    run: StreamRun,
    target: KpiTarget,
    quarantine: ParquetTable,
    reports: RunReportStore,
    queues: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Load responses as they arrive, timestamped with the load time. A replayed batch inserts no duplicates."""

    def load_batch(frames_df: DataFrame, batch_id: BatchId) -> None:
        settings = LoadSettings(utc_now(), zone=zone)
        reports.add(
            "response_audit",
            load_frames(frames_df, target, queues, settings, quarantine),
            settings.as_of_utc,
        )

    return run.for_each_batch(stream, load_batch)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return dedup_batch(
        versions_df.withColumn("age", -versions_df["n_rows"]), ["age"]
    ).drop("age")
