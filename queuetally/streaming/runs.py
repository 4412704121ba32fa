"""Helpers for starting streaming queries and replaying historical data through them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from queuetally.sources.dataset import read_validated_parquet
from queuetally.sources.folder import Folder
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.workspace import small_scan_partitions

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# By default, the file source ignores files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"
# Adaptive query execution cannot split state store partitions, so a replay must allocate enough up front.
_ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and partition settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, unique to this query.
        every: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query stops
            after processing all available input.
        partitions: Number of shuffle partitions, defaulting to the session's. In a stateful query,
            each partition writes files in every batch, and the count is fixed at the first start.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # The query copies the session config at startup, so the override can be reverted right away.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions)
        try:
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, BatchId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, with a batch ID that lets tables detect replayed batches."""
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, BatchId(self.checkpoint, batch_id)
            )
        )
        return self.start(stream.sparkSession, writer.outputMode(output_mode))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, oldest first, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def process_new_files(
    source: str,
    table: ParquetTable,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> None:
    """Call ``process_batch`` on rows from the Parquet files at ``source`` not yet processed for ``table``.

    Files are tracked by path, so they must be immutable. The checkpoint is stored in the table's directory.
    """
    read_validated_parquet(table.spark, source, table.schema)
    if Folder(table.spark, source).is_file():
        # The file source only accepts directories and globs, so wrap a single file in a glob that matches only it.
        parent_dir, separator, filename = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{filename}}}"
    stream = (
        table.spark.readStream.schema(table.schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(source)
    )
    StreamRun(f"{table.path}/_taken").for_each_batch(
        stream, process_batch
    ).awaitTermination()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that must run even without new data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def replay(
    history: DataFrame,
    order_column: str,
    folder: str,
    job: Callable[[DataFrame, StreamRun], StreamingQuery],
    n_deliveries: int = 2,
    partitions: int | None = None,
    then_idle: bool = False,
) -> None:
    """Replay all of ``history`` through a streaming job, in deliveries ordered by ``order_column``.

    Rows are split at quantiles of that column, so deliveries are similar in size and rows with equal values
    share a delivery. The job restarts from its checkpoint for each delivery, as it would under a scheduler.
    With ``then_idle``, it runs once more without new input. ``partitions`` sets the number of state partitions,
    defaulting to one per 500,000 rows of the largest delivery and at least one per core.
    ``history`` is re-read for each delivery, so it must not change during the replay.
    """
    spark = history.sparkSession
    order_type = history.schema[order_column].dataType
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    boundaries = (
        history.agg(
            percentile_approx(order_column, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    exceeds_boundary = (
        when(col(order_column) > lit(boundary).cast(order_type), 1).otherwise(0)
        for boundary in boundaries[:-1]
    )
    delivery_col = sum(exceeds_boundary, lit(0))
    row_counts = dict(history.groupBy(delivery_col.alias("delivery")).count().collect())
    delivery_ids = sorted(row_counts)
    min_partitions = -(-max(row_counts.values(), default=0) // _ROWS_PER_PARTITION)
    run = StreamRun(
        f"{folder}/progress",
        partitions=partitions
        or max(min_partitions, spark.sparkContext.defaultParallelism),
    )
    input_dir = f"{folder}/inbox"
    for delivery_id in delivery_ids:
        # Filter and write each delivery separately. A single partitioned write would make each task sort its input.
        writer = history.filter(delivery_col == delivery_id).write.option(
            "maxRecordsPerFile", _ROWS_PER_PARTITION
        )
        writer.parquet(f"{input_dir}/{delivery_id}")
        # An aggregating task holds all its groups in memory, so limit each task to a few small files.
        with small_scan_partitions(spark):
            job(
                read_parquet_stream(spark, input_dir, history.schema), run
            ).awaitTermination()
    if not delivery_ids:
        # The input directory must exist, and the file source ignores names that start with an underscore.
        history.write.parquet(f"{input_dir}/_empty")
    if then_idle or not delivery_ids:
        job(
            read_parquet_stream(spark, input_dir, history.schema), run
        ).awaitTermination()
