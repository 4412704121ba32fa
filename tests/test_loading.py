import queue
from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock, patch

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from queuetally.crosscheck import expand_sql_fragments
from queuetally.operators.agents import new_agent_alerts
from queuetally.operators.ranges import apply_load_ranges, load_ranges
from queuetally.plans import cycles, loading, queries
from queuetally.quality.queries import reconcile_stored_kpis
from queuetally.schemas import KPI_TABLE
from queuetally.settings import SNAPSHOT_SETTINGS, BackfillScope, LoadSettings, utc_now
from queuetally.sources.dataset import Dataset, create_queues_df
from queuetally.sources.registry import AgentRegistry
from queuetally.sources.tables import interval_table, kpi_table
from queuetally.tracing import steps
from tests.compare import assert_same_table, get_physical_plan
from tests.rows import (
    TABLE_SCHEMAS,
    make_agents_df,
    at,
    interval,
    make_df,
    make_kpi_row,
    values,
    write_dataset,
)

NOON_SETTINGS = LoadSettings(at("08-10 17:00"))

# Both queues are loaded through 10:00 local time on August 10.
# Agent "new" appears in both queues' discovery probes; agent "past" appears in neither.
STORED_ROWS = [
    make_kpi_row("08-10 10:00", "ana", queue_name) for queue_name in ("sales", "care")
]
SOURCE_ROWS = [
    interval(start, agent, queue_name, n_answered=1)
    for queue_name in ("sales", "care")
    for start, agent in [
        ("08-02 15:00", "new"),
        ("08-03 15:00", "past"),
        ("08-10 13:00", "new"),
        ("08-10 15:00", "ana"),
        ("08-10 17:00", "ana"),
        ("08-10 17:00", None),
    ]
]


class LoadHarness:
    """Run loads against a KPI table, agent registry and quarantine table. ``reopen`` simulates a job restart."""

    def __init__(self, spark, base_dir, stored_rows=()):
        self.spark, self.folder = spark, base_dir
        self.queues = create_queues_df(spark, ["sales", "care", "quiet"])
        self.reopen()
        if stored_rows:
            self.table.append(make_df(spark, stored_rows, KPI_TABLE))

    def reopen(self):
        self.table = kpi_table(self.spark, str(self.folder / "kpis"))
        self.registry = AgentRegistry(
            self.spark, str(self.folder / "registry"), make_agents_df(self.spark, "ana")
        )
        self.quarantine = loading.rejected_kpi_table(
            self.spark, str(self.folder / "quarantine")
        )

    def load_listed(self, rows, settings=NOON_SETTINGS, queues=None):
        stats_df = make_df(self.spark, rows)
        agents_df = make_agents_df(self.spark, "ana")
        return loading.load_allowlist(
            stats_df, self.table, queues or self.queues, agents_df, settings
        )

    def discover(self, rows, settings=NOON_SETTINGS):
        stats_df = make_df(self.spark, rows)
        return loading.load_discovery(
            stats_df, self.table, self.queues, self.registry, settings, self.quarantine
        )


def test_reload_does_not_overwrite_stored_hour(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path)
    rows = [
        interval("08-01 04:30"),
        interval("08-01 15:00", n_answered=3),
        interval("08-01 15:30", n_answered=4),
    ]
    harness.load_listed(rows, NOON_SETTINGS.at(at("08-01 15:10")))
    files_before = sorted(tmp_path.rglob("*"))
    audit_df = harness.load_listed(rows, NOON_SETTINGS.at(at("08-01 16:00"))).audit
    assert values(harness.table.read(), "answered", "loaded_at") == [
        (3, at("08-01 10:10"))
    ]
    assert values(
        audit_df.filter("status = 'ok'"), "queue", "inserted", "duplicates"
    ) == [("sales", 0, 1)]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_settle_delay_defers_load_until_hour_is_complete(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path)
    delayed_settings = replace(NOON_SETTINGS, settle_minutes=10)
    rows = [
        interval("08-01 15:00", n_answered=3),
        interval("08-01 15:59:59.5", n_answered=4),
        interval("08-01 16:00"),
    ]
    for as_of in ("08-01 16:09", "08-01 16:10"):
        harness.load_listed(rows, delayed_settings.at(at(as_of)))
    assert values(harness.table.read(), "answered", "loaded_at") == [
        (7, at("08-01 11:10"))
    ]


def test_two_hour_lookback_can_extend_before_start_date(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, [make_kpi_row("08-01 01:00")])
    version_before = harness.table.version()
    harness.load_listed([interval("08-01 03:59:59"), interval("08-01 04:00")])
    assert values(harness.table.written_since(version_before), "hour_local") == [
        (at("07-31 23:00"),)
    ]


def test_new_agent_triggers_backfill_of_first_queue(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, STORED_ROWS)
    report = harness.discover(SOURCE_ROWS)
    assert values(report.audit) == [
        ("care", "ok", False, 4, 2, 1, 1),
        ("quiet", "empty", False, 0, 0, 0, 0),
        ("sales", "ok", True, 6, 4, 1, 1),
    ]
    assert values(new_agent_alerts(report.alerts), "queue", "agents") == [
        ("care", ""),
        ("sales", "new,past"),
    ]
    assert values(harness.registry.read()) == [("ana",), ("new",)]

    harness.reopen()
    registry_mtime = (tmp_path / "registry").stat().st_mtime_ns
    assert (
        harness.discover(SOURCE_ROWS)
        .audit.filter("inserted > 0 OR backfilled")
        .isEmpty()
    )
    assert (tmp_path / "registry").stat().st_mtime_ns == registry_mtime
    assert values(harness.quarantine.read(), "queue", "reject_reason") == [
        ("care", "null_key"),
        ("sales", "null_key"),
    ]


def test_every_queue_can_be_backfilled(spark, tmp_path):
    audit_df = (
        LoadHarness(spark, tmp_path, STORED_ROWS)
        .discover(
            SOURCE_ROWS, replace(NOON_SETTINGS, backfill_scope=BackfillScope.ALL_QUEUES)
        )
        .audit
    )
    assert values(audit_df.filter("backfilled"), "queue", "inserted") == [
        ("care", 4),
        ("sales", 4),
    ]


def test_empty_source_writes_no_files(spark, tmp_path):
    assert (
        values(LoadHarness(spark, tmp_path).discover([]).audit, "status")
        == [("empty",)] * 3
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("part", "step"), [("table", "appending"), ("registry", "save")]
)
def test_restart_after_failure_matches_uninterrupted_load(spark, tmp_path, part, step):
    """Once the rows are stored, the new agent's last hour precedes the lookback window, so probes miss the agent."""
    harness = LoadHarness(spark, tmp_path, STORED_ROWS)
    with patch.object(getattr(harness, part), step, side_effect=OSError), pytest.raises(
        OSError
    ):
        harness.discover(SOURCE_ROWS)
    harness.reopen()
    assert values(harness.registry.read()) == [("ana",)]
    harness.discover(SOURCE_ROWS)
    assert values(harness.table.read().groupBy("queue").count()) == [
        ("care", 3),
        ("sales", 5),
    ]
    assert values(harness.registry.read()) == [("ana",), ("new",)]
    assert harness.registry.pending().read().isEmpty()


INTERVALS = st.builds(
    interval,
    start=st.sampled_from(
        ["08-02 15:00", "08-10 12:30", "08-10 13:00", "08-10 15:30", "08-10 17:00"]
    ),
    agent=st.sampled_from(["ana", "Ana", "ana ", "bo", "cy", " ", None]),
    queue=st.sampled_from(["sales", "care", "quiet", "unlisted"]),
    n_answered=st.none() | st.integers(-2, 9),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    early=st.lists(INTERVALS, min_size=8, max_size=20),
    late=st.lists(INTERVALS, min_size=8, max_size=20),
)
def test_loads_only_append_new_keys_and_agents(spark, tmp_path_factory, early, late):
    harness = LoadHarness(spark, tmp_path_factory.mktemp("site"), STORED_ROWS)
    for source_rows in (early, early + late):
        rows_before = values(harness.table.read())
        agents_before = values(harness.registry.read())
        audit_rows = harness.discover(source_rows).audit.collect()
        rows_after = values(harness.table.read())
        assert set(rows_before) <= set(rows_after) and set(agents_before) <= set(
            values(harness.registry.read())
        )
        assert (
            len({row[:3] for row in rows_after})
            == len(rows_after)
            == len(rows_before) + sum(entry.inserted for entry in audit_rows)
        )
        assert all(
            entry.total == entry.inserted + entry.duplicates + entry.rejected
            for entry in audit_rows
        )


def test_queue_failure_is_reported_without_blocking_other_queues(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path)
    overflow_rows = [interval("08-10 15:00", queue="sales", t_talk=2**62)] * 2
    rows = [*overflow_rows, interval("08-10 15:00", queue="care")]
    audit_df = cycles.run_cycle(
        lambda queues, cycle_settings: harness.load_listed(
            rows, cycle_settings, queues
        ).audit,
        harness.queues,
        NOON_SETTINGS,
    )
    assert values(audit_df, "queue", "status", "inserted") == [
        ("care", "ok", 1),
        ("quiet", "empty", 0),
        ("sales", "error", 0),
    ]
    assert values(harness.table.read(), "queue") == [("care",)]
    with pytest.raises(cycles.QueueLoadError, match="sales.*OVERFLOW"):
        cycles.raise_on_failure(audit_df)


def test_source_outage_is_not_retried_per_queue(spark, tmp_path):
    mock_load = Mock(
        side_effect=lambda queues, cycle_settings: spark.read.parquet(
            str(tmp_path / "unreachable")
        )
    )
    audit_df = cycles.run_cycle(
        mock_load, LoadHarness(spark, tmp_path).queues, NOON_SETTINGS
    )
    assert (values(audit_df, "status"), mock_load.call_count) == ([("error",)] * 3, 1)


def test_empty_and_stale_queues_do_not_prevent_file_pruning(spark, tmp_path):
    """The "care" queue is stale (no rows after August 3) and the "quiet" queue is empty."""
    days_by_queue = {"sales": range(1, 11), "care": range(1, 4)}
    harness = LoadHarness(
        spark,
        tmp_path,
        [
            make_kpi_row(f"08-{day:02} 10:00", queue=name)
            for name in days_by_queue
            for day in days_by_queue[name]
        ],
    )
    source_table = interval_table(spark, str(tmp_path / "source"))
    source_table.append(
        make_df(
            spark,
            [
                interval(f"08-{day:02} 16:00", queue=name)
                for name in days_by_queue
                for day in days_by_queue[name]
            ],
        )
    )
    for file in tmp_path.rglob("*.parquet"):
        [name] = set(pq.ParquetFile(file).read()["queue"].to_pylist())
        if f"=2025-08-{days_by_queue[name][-1]:02}/" not in str(file):
            # Corrupt all but each queue's latest files so that reading an older one fails.
            file.write_bytes(b"not parquet")
    audit_df = loading.load_discovery(
        source_table, harness.table, harness.queues, harness.registry, NOON_SETTINGS
    ).audit
    assert values(audit_df, "queue", "inserted") == [
        ("care", 1),
        ("quiet", 0),
        ("sales", 1),
    ]
    input_files = apply_load_ranges(
        source_table, load_ranges(harness.table, harness.queues, NOON_SETTINGS)
    ).inputFiles()
    assert len(input_files) == 3


def test_hourly_service_runs_first_cycle_immediately(spark):
    reports, started_at = queue.Queue(), utc_now()
    service = cycles.run_hourly(
        lambda queues, cycle_settings: queues,
        create_queues_df(spark, ["sales"]),
        NOON_SETTINGS,
        reports.put,
    )
    try:
        assert reports.get(timeout=60).first().cycle_utc >= started_at
    finally:
        service.stop()


def test_hourly_service_continues_after_failed_cycle(spark, caplog):
    service = cycles.run_hourly(
        Mock(side_effect=OSError),
        create_queues_df(spark, ["sales"]),
        NOON_SETTINGS,
        print,
    )
    try:
        while service.lastProgress is None:
            assert not service.awaitTermination(1)
        assert "Cycle 0 failed" in caplog.text
    finally:
        service.stop()


def test_dry_run_supports_empty_table(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        interval_stats=SOURCE_ROWS[:1],
        queues=[{"queue": "sales", "queue_ord": 1}],
    )
    appended_df = queries.backfill_new_agents(spark, data_dir)
    assert values(appended_df, "agent", "new_agent", "from_backfill") == [
        ("new", True, False)
    ]


def test_key_lookup_reuses_rollup_shuffle(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    ranges = load_ranges(dataset.stored, dataset.queues, SNAPSHOT_SETTINGS)
    batch = loading.read_batch(dataset.stats, ranges, SNAPSHOT_SETTINGS.zone)
    plan = get_physical_plan(
        loading.preview_batch(batch, dataset.stored, ranges, SNAPSHOT_SETTINGS.zone)
    )
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize("query", [steps.new_rows, steps.duplicate_rows])
def test_stored_keys_are_pruned_and_never_broadcast(spark, sample_dir, conf, query):
    conf("spark.sql.maxMetadataStringLength", "5000")
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Broadcast" not in plan and "GreaterThanOrEqual(hour_local" in plan


def test_reconciliation_shuffles_each_side_once(spark, sample_dir, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_physical_plan(reconcile_stored_kpis(spark, sample_dir)).count(
            "Exchange hashpartitioning(hour_local"
        )
        == 2
    )


def simulate_sequential_loads(data_dir, as_of_times):
    """Run the reference load SQL in DuckDB once per cycle and return the appended rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        connection.sql(
            "CREATE TABLE all_stats AS FROM interval_stats; CREATE TABLE original AS FROM agent_hourly_kpi"
        )
        load_sql = expand_sql_fragments("""
            CREATE OR REPLACE TABLE interval_stats AS FROM all_stats WHERE arrived_at_utc <= '2025-09-01 20:00:00';
            CREATE OR REPLACE TABLE next_registry AS SELECT agent FROM ($update_agent_registry);
            CREATE OR REPLACE TABLE agent_hourly_kpi AS ($load_discovery);
            CREATE OR REPLACE TABLE agent_registry AS FROM next_registry;
            """)
        for as_of in as_of_times:
            # Only the first cycle strips whitespace from registry entries.
            cycle_sql = (
                load_sql
                if as_of == as_of_times[0]
                else load_sql.replace(expand_sql_fragments("$stripped_agent"), "agent")
            )
            timestamped_sql = cycle_sql.replace(
                str(SNAPSHOT_SETTINGS.loaded_at),
                str(SNAPSHOT_SETTINGS.at(as_of).loaded_at),
            )
            connection.execute(
                timestamped_sql.replace(str(SNAPSHOT_SETTINGS.as_of_utc), str(as_of))
            )
        return connection.sql(
            "FROM agent_hourly_kpi EXCEPT ALL FROM original"
        ).to_arrow_table()


def test_table_and_registry_state_persists_across_cycles(spark, odd_dir):
    expected = simulate_sequential_loads(
        odd_dir,
        [
            SNAPSHOT_SETTINGS.as_of_utc - timedelta(hours=hours_ago)
            for hours_ago in (3, 2, 1, 0)
        ],
    )
    assert len(set(expected["loaded_at"].to_pylist())) == 4
    assert_same_table(queries.load_hourly_cycles(spark, odd_dir).toArrow(), expected)
