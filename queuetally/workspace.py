"""Helpers for materializing intermediate results so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SMALL_PARTITION_BYTES = 16 << 20
_INITIAL_PARTITIONS_PER_CORE = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="queuetally-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, to avoid recomputing a reused result.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics and supports column pruning.
    """
    path = new_run_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_memory(per_queue_df: DataFrame) -> DataFrame:
    """Collect a result with one row per queue to the driver and return it as an in-memory DataFrame.

    Queues come from configuration and do not scale with the data. Use ``materialize`` for results that do.
    """
    return per_queue_df.sparkSession.createDataFrame(
        per_queue_df.toArrow().combine_chunks(), per_queue_df.schema
    )


@contextmanager
def small_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the advisory shuffle partition size for adaptive query execution at 16 MB.

    Spark sizes tasks by compressed bytes. Rows of small counts and nulls can expand up to 20x during a sort.
    """
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    initial_partitions = max(
        configured_partitions,
        _INITIAL_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    with _override_conf(
        spark,
        {
            _ADVISORY_PARTITION_SIZE_KEY: _get_capped_partition_bytes(
                spark, _ADVISORY_PARTITION_SIZE_KEY
            ),
            _INITIAL_PARTITIONS_KEY: initial_partitions,
        },
    ):
        yield


@contextmanager
def small_scan_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file scan partition size at about 16 MB."""
    with _override_conf(
        spark,
        {
            _MAX_PARTITION_BYTES_KEY: _get_capped_partition_bytes(
                spark, _MAX_PARTITION_BYTES_KEY
            )
        },
    ):
        yield


def _get_capped_partition_bytes(spark: SparkSession, setting: str) -> int:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return min(int(size) << 10 * " kmgtp".index(unit), _SMALL_PARTITION_BYTES)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    current_values = {key: spark.conf.get(key, None) for key in settings}
    # Overrides from concurrent streams may overlap, so each restores only the keys it changed.
    values_to_restore = {
        key: value
        for key, value in current_values.items()
        if value != str(settings[key])
    }
    try:
        for key in values_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
