import json
from datetime import date
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from queuetally import schemas
from queuetally.operators.filters import TimeRange, filter_by_time_ranges
from queuetally.sources import tables
from queuetally.sources.dataset import SchemaMismatchError, read_validated_parquet
from queuetally.sources.folder import Folder
from queuetally.sources.published import ConcurrentWriteError, VersionedFolder
from queuetally.sources.tables import BatchId, interval_table, kpi_table
from queuetally.workspace import new_run_path, materialize_in_memory
from tests.compare import assert_same_rows, count_shuffled_rows
from tests.rows import at, interval, make_df, make_kpi_row, values


@pytest.fixture
def table(spark, tmp_path):
    return kpi_table(spark, str(tmp_path / "kpis"))


def make_daily_kpi_df(spark, agent, *days):
    return make_df(
        spark,
        [make_kpi_row(f"08-{day:02} 10:00", agent) for day in days],
        schemas.KPI_TABLE,
    )


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.KPI_TABLE
    ]
    assert table.read().isEmpty()


def test_empty_append_does_not_create_version(spark, table):
    table.append(make_daily_kpi_df(spark, "ana"))
    assert table.version().number == 0


def test_staged_and_failed_writes_are_not_visible(spark, table):
    table.append(make_daily_kpi_df(spark, "ana", 1))
    table.stage(make_daily_kpi_df(spark, "bo", 1))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("received", expr("div(1, length(agent) - 3)"))
        )
    assert values(table.read(), "agent") == [("ana",)]


def test_replace_days_overwrites_only_given_partitions(spark, table):
    table.append(make_daily_kpi_df(spark, "old", 1, 2, 3))
    snapshot_df = table.read()
    first_version = table.version()
    table.replace_days(
        [date(2025, 8, 2), date(2025, 8, 3)], make_daily_kpi_df(spark, "new", 3)
    )
    assert values(table.read(), F.day("hour_local"), "agent") == [
        (1, "old"),
        (3, "new"),
    ]
    assert first_version.folders[0] in table.version().folders
    assert values(table.written_since(first_version), "agent") == [("new",)]
    assert snapshot_df.count() == 3


def test_append_skips_replayed_batch_and_rejects_older_batch(spark, table):
    for agent, writer, batch_number in [
        ("a", "x", 0),
        ("b", "x", 1),
        ("c", "x", 1),
        ("d", "y", 0),
    ]:
        table.append(make_daily_kpi_df(spark, agent, 1), BatchId(writer, batch_number))
    assert values(table.read(), "agent") == [("a",), ("b",), ("d",)]
    with pytest.raises(ValueError, match="offered batch 0"):
        table.append(make_daily_kpi_df(spark, "e", 1), BatchId("x", 0))


def test_append_after_stale_read_raises_concurrent_write_error(spark, table):
    table.read()
    kpi_table(spark, table.path).append(make_daily_kpi_df(spark, "quick", 1))
    with pytest.raises(ConcurrentWriteError):
        table.append(make_daily_kpi_df(spark, "slow", 1))
    assert values(table.read(), "agent") == [("quick",)]


def test_read_rejects_unversioned_parquet_files(spark, table):
    make_daily_kpi_df(spark, "ana", 1).write.parquet(table.path)
    with pytest.raises(ValueError, match="import"):
        table.read()


def test_null_timestamps_are_stored_in_separate_partition(spark, tmp_path):
    intervals = interval_table(spark, str(tmp_path))
    intervals.append(
        make_df(
            spark,
            [
                interval(None, "timeless", arrived="08-01 10:00"),
                interval("08-01 10:00"),
            ],
        )
    )
    assert values(intervals.read([None]), "agent") == [("timeless",)]


@pytest.mark.parametrize("n_days", [1, 3])
def test_large_append_splits_sort_across_tasks(spark, tmp_path, monkeypatch, n_days):
    monkeypatch.setattr(tables, "_ROWS_PER_SORT", 100, raising=False)
    rows = [interval(f"08-0{1 + i % n_days} 10:00", f"agent{i}") for i in range(600)]
    rows = make_df(
        spark, [*rows, *rows, interval(None, queue=None, arrived="08-01 10:00")]
    ).coalesce(1)
    intervals = interval_table(spark, str(tmp_path))
    intervals.append(rows, regroup=False)
    assert_same_rows(intervals.read(), rows)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 200
    )


def test_small_append_does_not_shuffle_rows(spark, tmp_path):
    df = make_df(spark, [interval("08-01 10:00")] * 500).coalesce(2)
    intervals = interval_table(spark, str(tmp_path))
    assert count_shuffled_rows(spark, lambda: intervals.append(df, regroup=False)) < 10
    assert intervals.read().count() == 500


def test_schema_error_lists_all_mismatched_columns(spark, tmp_path):
    invalid_df = (
        make_df(spark, [interval("08-01 10:00")])
        .drop("t_hold")
        .withColumn("n_out", lit("3"))
    )
    invalid_df.write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(
        SchemaMismatchError, match="t_hold is missing; n_out is string, not bigint"
    ):
        read_validated_parquet(spark, str(tmp_path / "wrong"), schemas.INTERVAL_STATS)


def test_narrower_integers_and_extra_columns_are_accepted(spark, tmp_path):
    compatible_df = make_df(spark, [interval("08-01 10:00")]).withColumns(
        {"n_out": lit(3), "remark": lit("x")}
    )
    compatible_df.write.parquet(str(tmp_path / "narrow"))
    result_df = read_validated_parquet(
        spark, str(tmp_path / "narrow"), schemas.INTERVAL_STATS
    )
    assert result_df.schema == schemas.INTERVAL_STATS and result_df.first().n_out == 3


@pytest.mark.parametrize("size", [0, 5])
def test_materialize_in_memory_returns_local_df_with_all_rows(spark, size):
    materialized_df = materialize_in_memory(spark.range(size))
    assert (materialized_df.count(), materialized_df.isLocal()) == (size, True)


def test_latest_version_lookup_cost_is_independent_of_version_count(spark, tmp_path):
    call_counts = []
    for n_versions in (10, 10_000):
        (versions_dir := tmp_path / str(n_versions) / "_versions").mkdir(parents=True)
        for number in range(1, n_versions + 1):
            (versions_dir / f"{number:012d}.json").write_text(
                json.dumps({"number": number})
            )
        store = VersionedFolder(spark, str(versions_dir.parent))
        with patch.object(store, "children", None), patch.object(
            store, "exists", wraps=store.exists
        ) as exists_spy:
            assert store.latest().number == store.latest().number == n_versions
        call_counts.append(exists_spy.call_count)
    assert call_counts[0] == call_counts[1] < 40


def test_reads_mixed_partition_layouts(spark, table):
    kpi_table(spark, table.path, by_queue=False).append(
        make_daily_kpi_df(spark, "by day", 1, 5)
    )
    table.append(make_daily_kpi_df(spark, "by queue", 2, 3))
    filtered_df = filter_by_time_ranges(
        table, [TimeRange(at("08-03 00:00"), None, ["sales"])], table.axis
    )
    assert values(filtered_df, F.day("hour_local"), "agent") == [
        (3, "by queue"),
        (5, "by day"),
    ]


@pytest.mark.parametrize("can_move", [True, False])
def test_appending_writes_batch_once_and_commits_on_exit(
    spark, table, monkeypatch, can_move
):
    monkeypatch.setattr(
        *(
            (table, "stage", None)
            if can_move
            else (Folder, "move_to", lambda *args: False)
        )
    )
    with table.appending(
        make_daily_kpi_df(spark, "ana", 1, 2, 3), F.day("hour_local") > 1
    ) as staged_df:
        assert (staged_df.count(), table.version().number) == (3, 0)
    assert values(table.read(), F.day("hour_local")) == [(2,), (3,)]


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_run_path(spark, "job")
    second_path = new_run_path(spark, "job")
    assert first_path != second_path
    assert second_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_new_run_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_path(session, "job")
