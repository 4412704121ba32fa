"""Test that streaming results are unaffected by micro-batch boundaries and batch redelivery."""

import time
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import pairwise
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from queuetally import schemas
from queuetally.crosscheck import render_crosscheck_sql, expand_sql_fragments
from queuetally.operators.agents import parse_agent_registry
from queuetally.settings import LoadSettings, utc_now
from queuetally.sources.dataset import Dataset, create_queues_df
from queuetally.sources.tables import BatchId, interval_table, kpi_table
from queuetally.streaming import loads, monitors, queries, windows
from queuetally.streaming.cycle_load import (
    CycleClock,
    StreamLoad,
    cycle_log_table,
    pending_cycle_table,
)
from queuetally.streaming.runs import StreamRun, read_parquet_stream, replay
from tests.compare import (
    assert_matches_sql,
    count_shuffled_rows,
    run_sql,
    collect_stage_metrics,
)
from tests.rows import make_agents_df, make_arrow_table, at, interval, make_df, values


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """Fail after writing a batch but before committing its checkpoint, so a restart replays the batch."""

    def for_each_batch(self, stream_df, process_batch, output_mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return super().for_each_batch(stream_df, process_then_fail, output_mode)


class StreamHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.progress = str(base_dir / "progress")
        self.folder.mkdir()

    def deliver(self, arrow_table):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table, self.folder / f"_{filename}")
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), schemas.INTERVAL_STATS)

    def drain(self, job, crash_first=False):
        if crash_first:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(self.stream(), CrashingRun(self.progress)).awaitTermination()
        query = job(self.stream(), StreamRun(self.progress))
        query.awaitTermination()
        return query


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Return a function that streams the edge-case dataset through a job in three batches.

    By default, batch boundaries split rows with the same arrival time, and a crash replays the second batch.
    """

    def run_in_batches(job, split_ties=True, crash=True):
        source = pq.read_table(f"{odd_dir}/interval_stats.parquet").sort_by(
            "arrived_at_utc"
        )
        arrivals = source["arrived_at_utc"].to_pylist()
        margin = 3 if split_ties else 0
        candidates = [
            i
            for i in range(4, len(arrivals) - 4)
            if (arrivals[i - 1 - margin] == arrivals[i + margin]) == split_ties
        ]
        boundaries = [
            0,
            candidates[len(candidates) // 4],
            candidates[len(candidates) * 3 // 4],
            len(arrivals),
        ]
        harness = StreamHarness(spark, tmp_path)
        for batch_index, (start, end) in enumerate(pairwise(boundaries)):
            harness.deliver(source[start:end])
            harness.drain(job, crash_first=crash and batch_index == 1)

    return run_in_batches


def test_stream_load(spark, data, feed, tmp_path):
    target = kpi_table(spark, str(tmp_path / "kpis"))
    pending = pending_cycle_table(spark, str(tmp_path / "open"))
    load = StreamLoad(target, pending, data.queues, data.allowlist)
    feed(load.start)
    load.finish()
    assert_matches_sql(
        target.read(), render_crosscheck_sql(queries.stream_load), data.data_dir
    )


def test_stream_load_matches_hourly_incremental_loads(spark, odd_dir):
    allowlisted_sql = """
        SELECT hour_local, agent, queue, arrived_at_utc - INTERVAL 5 HOUR AS arrived_at
        FROM ($usable_rows) SEMI JOIN queues USING (queue) SEMI JOIN agent_allowlist USING (agent)
    """
    rows = [
        tuple(row.values())
        for row in run_sql(expand_sql_fragments(allowlisted_sql), odd_dir).to_pylist()
    ]
    loaded_at_by_key = {}
    for load_time in (
        at("07-30 00:00") + timedelta(hours=hours) for hours in range(60 * 24)
    ):
        resume_from = {
            queue: hour - timedelta(hours=2)
            for hour, _, queue in sorted(loaded_at_by_key)
        }
        for hour, agent, queue, arrived_at in rows:
            if arrived_at <= load_time and hour >= resume_from.get(queue, hour):
                loaded_at_by_key.setdefault((hour, agent, queue), load_time)
    result = values(queries.stream_load(spark, odd_dir), *schemas.KPI_KEY, "loaded_at")
    assert result == sorted(
        (*key, load_time) for key, load_time in loaded_at_by_key.items()
    )


def test_stream_load_recovers_from_crash_between_table_writes(spark, data, tmp_path):
    target = kpi_table(spark, str(tmp_path / "kpis"))
    pending = pending_cycle_table(spark, str(tmp_path / "open"))
    load = StreamLoad(target, pending, data.queues, data.allowlist)
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(pq.read_table(f"{data.data_dir}/interval_stats.parquet"))
    with patch.object(pending, "replace", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        harness.drain(load.start)
    harness.drain(load.start)
    load.finish()
    assert_matches_sql(
        target.read(), render_crosscheck_sql(queries.stream_load), data.data_dir
    )


def test_cycle_log_recovers_from_crash_after_target_write(spark, data, tmp_path):
    target = kpi_table(spark, str(tmp_path / "kpis"), by_queue=False)
    pending = pending_cycle_table(spark, str(tmp_path / "open"))
    log = cycle_log_table(spark, str(tmp_path / "log"))
    clock = Mock(return_value=at("08-15 12:00"))
    load = StreamLoad(
        target,
        pending,
        data.queues,
        data.allowlist,
        clock=replace(queries.REPLAY_CLOCK, now_utc=clock),
        log=log,
    )
    with patch.object(pending, "replace", side_effect=OSError), pytest.raises(OSError):
        load.take_batch(data.stats, BatchId("stream", 0))
    clock.return_value = queries.REPLAY_CLOCK.now_utc()
    load.take_batch(data.stats, BatchId("stream", 0))
    load.take_batch(data.stats.limit(0), BatchId("stream", 1))
    assert_matches_sql(
        log.read().drop("rejected"),
        render_crosscheck_sql(queries.stream_clocked_cycles),
        data.data_dir,
    )


def test_running_stream_closes_cycle_on_wall_clock_without_new_data(spark, tmp_path):
    target = kpi_table(spark, str(tmp_path / "kpis"))
    pending = pending_cycle_table(spark, str(tmp_path / "open"))
    clock = Mock(return_value=at("08-01 16:04:59"))
    harness = StreamHarness(spark, tmp_path)
    load = StreamLoad(
        target,
        pending,
        create_queues_df(spark, ["sales"]),
        make_agents_df(spark, "ana"),
        clock=CycleClock(clock),
    )
    harness.deliver(
        make_arrow_table(
            [interval("08-01 15:00", arrived="08-01 15:30", n_answered=1)],
            schemas.INTERVAL_STATS,
        )
    )
    query = load.start(
        harness.stream(), StreamRun(harness.progress, every="200 milliseconds")
    )

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)

    try:
        wait_until(lambda: clock.call_count >= 4)
        assert target.version().number == 0
        clock.return_value = at("08-01 16:05")
        wait_until(lambda: target.version().number)
    finally:
        query.stop()
    assert values(target.read(), "answered", "loaded_at") == [(1, at("08-01 11:00"))]


@pytest.mark.parametrize("job", ["upsert", "dedup"])
def test_shuffle_volume_scales_with_batch_size(spark, tmp_path, job):
    """Each of the twelve hourly batches has 200 new rows, plus one late row for every earlier hour."""
    run = Mock(for_each_batch=lambda stream_df, batch_fn: batch_fn)
    if job == "upsert":
        table = loads.RunningKpiTable(spark, str(tmp_path))
        process_batch = loads.stream_upsert_kpis(
            make_df(spark, []), run, table, create_queues_df(spark, ["sales"])
        )
    else:
        table = interval_table(spark, str(tmp_path))
        process_batch = monitors.stream_dedup_intervals(make_df(spark, []), run, table)
    n_received = 0
    for hour in range(6, 18):
        rows = [interval(f"08-01 {hour:02}:00", f"agent{i}") for i in range(200)]
        rows += [
            interval(f"08-01 {late_hour:02}:30", "agent0", n_answered=hour)
            for late_hour in range(6, hour)
        ]
        n_received += len(rows)
        assert count_shuffled_rows(
            spark, partial(process_batch, make_df(spark, rows), BatchId("stream", hour))
        ) < 6 * len(rows)
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(table.path).count()
        == n_received
    )


def test_upsert_table_compaction_keeps_only_latest_versions(spark, tmp_path):
    table = loads.RunningKpiTable(spark, str(tmp_path))
    for batch_index in range(2):
        table.add(
            make_df(spark, [interval("08-01 15:00", n_answered=2)]),
            "UTC",
            BatchId("stream", batch_index),
        )
    table.compact()
    assert values(table.scan(), "answered", "n_rows") == [(4, 2)]


def test_dst_transition_does_not_duplicate_keys_or_close_windows_early(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    path = str(tmp_path / "kpis")
    job = partial(
        windows.stream_hourly_kpis,
        path=path,
        queues=create_queues_df(spark, ["sales"]),
        zone="Europe/Madrid",
    )
    batches = [
        {"03-30 01:00": "03-30 01:30"},
        {
            "03-29 23:00": "03-30 02:00",
            "10-26 00:30": "10-26 01:00",
            "10-26 01:30": "10-26 02:00",
        },
        {"10-27 12:00": "10-27 12:30"},
    ]
    for arrivals in batches:
        rows = [
            interval(start, arrived=arrived_at, n_answered=1)
            for start, arrived_at in arrivals.items()
        ]
        harness.deliver(make_arrow_table(rows, schemas.INTERVAL_STATS))
        harness.drain(job)
    assert values(spark.read.parquet(path), "hour_local", "answered") == [
        (at("03-30 00:00"), 1),
        (at("03-30 03:00"), 1),
        (at("10-26 02:00"), 2),
    ]


def test_replay_delivers_every_row_once_and_in_order(spark, tmp_path):
    batches = []

    def collect_batches(stream_df, run):
        return run.for_each_batch(
            stream_df, lambda df, batch_id: batches.append(values(df))
        )

    history_df = (
        spark.range(-30, 30).selectExpr("if(id = 29, 1000000, id) AS id").repartition(3)
    )
    replay(history_df, "id", str(tmp_path), collect_batches, n_deliveries=12)
    assert len(batches) == 12 and max(map(len, batches)) <= 6
    assert [row_id for batch in batches for (row_id,) in batch] == [
        *range(-30, 29),
        1000000,
    ]


def test_replay_writes_batches_without_buffering_rows_in_memory(spark, tmp_path):
    stages = collect_stage_metrics(
        spark, partial(replay, spark.range(1000), "id", str(tmp_path), Mock())
    )
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert sum(stage.outputRecords() for stage in write_stages) == 1000
    assert {stage.peakExecutionMemory() for stage in write_stages} == {0}


@pytest.mark.parametrize(
    "numbers, expected",
    [
        ([], []),
        ([7, 7, 7], [[7, 7, 7]]),
        ([None], [[None]]),
        ([2, None, 1], [[None, 1], [2]]),
    ],
)
def test_replay_preserves_nulls_and_duplicates_and_skips_empty_batches(
    spark, tmp_path, numbers, expected
):
    batches = []
    job = Mock(
        wraps=lambda stream_df, run: run.for_each_batch(
            stream_df, lambda df, batch_id: batches.append(values(df))
        )
    )
    replay(
        spark.createDataFrame([(number,) for number in numbers], "id long"),
        "id",
        str(tmp_path),
        job,
    )
    assert [[number for (number,) in batch] for batch in batches] == expected
    assert job.call_count == max(len(expected), 1)


def test_stream_upsert(spark, data, feed, tmp_path):
    table = loads.RunningKpiTable(spark, str(tmp_path / "kpis"))
    feed(partial(loads.stream_upsert_kpis, table=table, queues=data.queues))
    kpis_df = table.read().select(*schemas.KPI_ROWS.names, "n_rows")
    assert_matches_sql(
        kpis_df, render_crosscheck_sql(queries.stream_upsert_kpis), data.data_dir
    )


def test_stream_hourly_kpis(spark, data, feed, tmp_path):
    feed(
        partial(
            windows.stream_hourly_kpis, path=str(tmp_path / "kpis"), queues=data.queues
        ),
        crash=False,
    )
    kpis_df = spark.read.parquet(str(tmp_path / "kpis"))
    assert_matches_sql(
        kpis_df, render_crosscheck_sql(queries.stream_hourly_kpis), data.data_dir
    )


def test_stream_wallboard(spark, data, feed, tmp_path):
    table = windows.wallboard_table(spark, str(tmp_path / "wallboard"))
    feed(partial(windows.stream_queue_wallboard, table=table))
    assert_matches_sql(
        table.read(),
        render_crosscheck_sql(queries.stream_queue_wallboard),
        data.data_dir,
    )


def test_stream_new_agents(spark, data, feed, tmp_path):
    alerts = monitors.agent_alert_table(spark, str(tmp_path / "alerts"))
    known_df = parse_agent_registry(data.registry_lines)
    feed(
        partial(
            monitors.stream_new_agents,
            alerts=alerts,
            queues=data.queues,
            known=known_df,
        ),
        split_ties=False,
    )
    assert_matches_sql(
        alerts.read(), render_crosscheck_sql(queries.stream_new_agents), data.data_dir
    )


def test_stream_late_rows(spark, data, feed, tmp_path):
    late_rows = monitors.late_row_table(spark, str(tmp_path / "late"))
    high_water_marks = monitors.high_water_mark_history_table(
        spark, str(tmp_path / "advances")
    )
    feed(
        partial(
            monitors.stream_late_rows, late_rows=late_rows, advances=high_water_marks
        )
    )
    assert_matches_sql(
        monitors.hours_to_reload(late_rows.read()),
        render_crosscheck_sql(queries.stream_late_rows),
        data.data_dir,
    )


def test_stream_dedup(spark, data, feed, tmp_path):
    table = interval_table(spark, str(tmp_path / "intervals"))
    feed(partial(monitors.stream_dedup_intervals, table=table))
    assert_matches_sql(
        table.read(),
        render_crosscheck_sql(queries.stream_dedup_intervals),
        data.data_dir,
    )


def test_streamed_responses_match_batch_load_except_for_loaded_at(spark, odd_dir):
    started_at = LoadSettings(utc_now()).loaded_at
    appended_df = queries.stream_load_frames(spark, odd_dir)
    expected_sql = expand_sql_fragments(
        "SELECT * EXCLUDE (response_id, pos, reject_reason) FROM ($response_inserts)"
    )
    assert assert_matches_sql(appended_df.drop("loaded_at"), expected_sql, odd_dir) > 0
    assert all(
        started_at <= ts <= LoadSettings(utc_now()).loaded_at
        for (ts,) in values(appended_df, "loaded_at")
    )


def test_closed_hourly_window_is_emitted_and_evicted_from_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    path = str(tmp_path / "kpis")
    run = StreamRun(harness.progress, every="200 milliseconds", partitions=2)
    query = windows.stream_hourly_kpis(
        harness.stream(), run, path, create_queues_df(spark, ["sales"])
    )

    def process_and_read_output(*rows):
        harness.deliver(make_arrow_table(rows, schemas.INTERVAL_STATS))
        query.processAllAvailable()
        return values(
            spark.read.schema(schemas.KPI_ROWS).parquet(path), "hour_local", "answered"
        )

    try:
        assert not process_and_read_output(
            interval("08-01 15:00", arrived="08-01 15:30", n_answered=1),
            interval("08-01 17:59:59", arrived="08-01 18:00"),
            interval("08-09 00:00", arrived="08-01 18:00"),
        )
        assert process_and_read_output(
            interval("08-01 15:30", arrived="08-01 18:00", n_answered=2),
            interval("08-01 15:30", arrived="08-01 18:00:01", n_answered=4),
            interval("08-01 18:00", arrived="08-01 18:30"),
        ) == [(at("08-01 10:00"), 3)]
        state = query.lastProgress.stateOperators[0]
        assert state.numRowsTotal == 2
        assert (
            state.numShufflePartitions,
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == (2, "8")
    finally:
        query.stop()


@pytest.mark.parametrize("chosen", [None, 3])
def test_replay_scales_state_partitions_with_batch_size(
    spark, tmp_path, monkeypatch, chosen
):
    monkeypatch.setattr(
        "queuetally.streaming.runs._ROWS_PER_PARTITION", 100, raising=False
    )
    job = Mock()
    required_partitions = spark.sparkContext.defaultParallelism + 2
    replay(
        spark.range(100 * required_partitions),
        "id",
        str(tmp_path),
        job,
        n_deliveries=1,
        partitions=chosen,
    )
    assert job.call_args.args[1].partitions == (chosen or required_partitions)


def test_large_batch_is_read_in_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "queuetally.streaming.runs._ROWS_PER_PARTITION", 10, raising=False
    )
    sizes, original_conf = [], spark.conf.getAll

    def record_sizes(batch_df, batch_id):
        sizes.extend(
            values(
                batch_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )

    history_df = spark.range(1000, numPartitions=1)
    replay(
        history_df,
        "id",
        str(tmp_path),
        lambda df, run: run.for_each_batch(df, record_sizes),
        n_deliveries=1,
    )
    assert sum(size for (size,) in sizes) == 1000 and max(sizes) <= (40,)
    assert spark.conf.getAll == original_conf


def test_cycle_aggregation_and_sort_span_multiple_partitions(
    spark, tmp_path, monkeypatch, conf
):
    # Make AQE coalesce by target partition size alone, as it does for a large batch.
    conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    monkeypatch.setattr("queuetally.workspace._SMALL_PARTITION_BYTES", 1 << 10)
    monkeypatch.setattr(
        "queuetally.workspace.shared_folder", lambda session: str(tmp_path / "steps")
    )
    agents = [f"agent{i}" for i in range(2000)]
    target = kpi_table(spark, str(tmp_path / "kpis"))
    pending = pending_cycle_table(spark, str(tmp_path / "open"))
    queues_df = make_df(spark, [{"queue": "sales", "queue_ord": 1}], schemas.QUEUES)
    load = StreamLoad(target, pending, queues_df, make_agents_df(spark, *agents))
    load.take_batch(
        make_df(spark, [interval("08-01 10:00", agent) for agent in agents]),
        BatchId("stream"),
    )
    load.finish()
    assert target.read().count() == 2000
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "steps").rglob("*.parquet")
        )
        <= 1000
    )


def test_running_total_versions_are_deduplicated_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "_VERSIONS_PER_TASK", 100, raising=False)
    table = loads.RunningKpiTable(spark, str(tmp_path))
    batch_df = make_df(
        spark, [interval("08-01 10:00", f"agent{i}") for i in range(1000)]
    )
    for batch_index in range(2):
        table.add(batch_df, "UTC", BatchId("stream", batch_index))
    latest_df = table.read().selectExpr("n_rows", "spark_partition_id() AS task")
    totals, sizes = zip(
        *values(latest_df.groupBy("n_rows", "task").count(), "n_rows", "count")
    )
    assert set(totals) == {2} and sum(sizes) == 1000 and max(sizes) <= 100
