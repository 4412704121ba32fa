"""Test that load batches are split across tasks regardless of compression, and that session config is restored."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from queuetally import schemas, workspace
from queuetally.plans.queries import backfill_new_agents
from queuetally.sources.tables import kpi_table
from tests.rows import interval, make_df, make_kpi_row, values, write_dataset

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_backfill_splits_sort_of_existing_keys_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_SMALL_PARTITION_BYTES", 1 << 10, raising=False)
    kpi_rows = [make_kpi_row("08-01 10:00", f"agent{i}") for i in range(4000)]
    table = kpi_table(spark, str(tmp_path))
    df = make_df(spark, kpi_rows, schemas.KPI_TABLE)
    df = workspace.materialize(df.repartition(8))
    with table.appending(df, col("agent") == "agent7") as staged_df:
        rows_per_file = [
            pq.read_metadata(file).num_rows for file in staged_df.inputFiles()
        ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 2000
    assert values(table.read(), "agent") == [("agent7",)]


@pytest.mark.parametrize(
    "own, expected",
    [("1g", 16 << 20), ("64MB", 16 << 20), ("8m", 8 << 20), ("512", 512)],
)
def test_partition_size_is_capped_and_config_is_restored_on_error(spark, own, expected):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, own)
    original_conf = session.conf.getAll
    with pytest.raises(OSError, match="made-up"), workspace.small_shuffle_partitions(
        session
    ):
        assert int(session.conf.get(ADVISORY_PARTITION_SIZE_KEY)) == expected
        raise OSError("made-up failure")
    assert session.conf.getAll == original_conf


def test_stage_splits_sort_of_single_day_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_SMALL_PARTITION_BYTES", 1 << 10)
    kpi_rows = [make_kpi_row("08-01 10:00", f"agent{i}") for i in range(4000)]
    df = workspace.materialize(
        make_df(spark, kpi_rows, schemas.KPI_TABLE).repartition(8)
    )
    (partition_dir,) = kpi_table(spark, str(tmp_path)).stage(df)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / partition_dir).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 2000


def test_config_is_restored_when_overlapping_writes_exit_in_fifo_order(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(workspace.small_shuffle_partitions(session))
        second_stack.enter_context(workspace.small_shuffle_partitions(session))
        first_stack.close()
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("as_batch", [True, False])
def test_write_scans_source_files_in_small_partitions(spark, tmp_path, as_batch):
    kpi_rows = [make_kpi_row("08-01 10:00", f"agent{i}") for i in range(1000)]
    path = str(tmp_path / "files")
    table = kpi_table(spark, str(tmp_path / "kpis"))
    original_conf = spark.conf.getAll
    make_df(spark, kpi_rows, schemas.KPI_TABLE).coalesce(1).write.option(
        "maxRecordsPerFile", 10
    ).parquet(path)
    # Tag each row with its input partition ID to identify the task that read it.
    df = spark.read.parquet(path).withColumn(
        "received", spark_partition_id().cast("long")
    )
    if as_batch:
        with table.appending(df, isnotnull("agent")):
            pass
    else:
        table.append(df, regroup=False)
    rows_per_task = [
        count for (count,) in values(table.read().groupBy("received").count(), "count")
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) <= 40
    assert spark.conf.getAll == original_conf


def test_backfill_probe_join_uses_small_partitions(spark, tmp_path, monkeypatch):
    # Simulate a large backfill: neither join side is broadcast and there are too few shuffle partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(workspace, "_SMALL_PARTITION_BYTES", 16 << 10)
    dataset_dir = write_dataset(
        tmp_path,
        interval_stats=[
            interval(start, f"agent{i}")
            for i in range(2000)
            for start in ("08-02 15:00", "09-01 15:00")
        ],
        agent_hourly_kpi=[make_kpi_row("09-01 10:00")],
        queues=[{"queue": "sales", "queue_ord": 1}],
        agent_registry=[{"agent": "agent0"}],
    )
    appended_df = backfill_new_agents(session, dataset_dir)
    counts = values(appended_df.groupBy("new_agent", "from_backfill").count())
    assert counts == [
        (False, False, 1),
        (False, True, 1),
        (True, False, 1999),
        (True, True, 1999),
    ]
    partition_counts_df = appended_df.groupBy(
        spark_partition_id(), "from_backfill"
    ).count()
    assert max(values(partition_counts_df, "count")) <= (1000,)
