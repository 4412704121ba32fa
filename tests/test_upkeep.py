import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from queuetally.operators.key_filter import prefilter_by_key
from queuetally.plans import upkeep
from queuetally.schemas import INTERVAL_STATS, KPI_TABLE
from queuetally.settings import LoadSettings
from queuetally.sources.dataset import create_queues_df
from queuetally.sources.tables import kpi_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import at, interval, make_df, make_kpi_row, values

NOON_SETTINGS = LoadSettings(at("08-10 17:00"))


@pytest.fixture
def table(spark, tmp_path):
    return kpi_table(spark, str(tmp_path / "kpis"))


def test_upsert_updates_all_duplicates_and_is_idempotent(spark, table):
    table.append(
        make_df(
            spark,
            [
                make_kpi_row("08-02 10:00"),
                *[make_kpi_row("08-10 10:00", answered=1)] * 2,
            ],
            KPI_TABLE,
        )
    )
    stats_df = make_df(
        spark,
        [interval("08-10 15:00", n_answered=5), interval("08-10 16:00", n_answered=6)],
    )
    queues_df = create_queues_df(spark, ["sales", "quiet"])
    initial_version = table.version()
    assert values(
        upkeep.upsert_recent_hours(stats_df, table, queues_df, NOON_SETTINGS)
    ) == [("quiet", 0, 0, 0), ("sales", 1, 2, 0)]
    assert values(table.written_since(initial_version), "answered", "loaded_at") == [
        (calls, NOON_SETTINGS.loaded_at) for calls in (5, 5, 6)
    ]
    assert values(
        upkeep.upsert_recent_hours(stats_df, table, queues_df, NOON_SETTINGS)
    ) == [("quiet", 0, 0, 0), ("sales", 0, 0, 3)]
    assert (table.version().number, table.read().count()) == (2, 4)


def test_restate_replaces_only_given_queues_and_dates(spark, table):
    stored_rows = [make_kpi_row(f"08-0{day} 10:00", "old") for day in (1, 2, 3, 4)]
    table.append(
        make_df(
            spark,
            [*stored_rows, make_kpi_row("08-02 10:00", "old", "other")],
            KPI_TABLE,
        )
    )
    initial_version = table.version()
    start_times = ["08-02 04:59", "08-02 05:00", "08-03 04:59", "08-04 05:00"]
    stats_df = make_df(spark, [interval(start, "new") for start in start_times])
    args = (
        stats_df,
        table,
        create_queues_df(spark, ["sales"]),
        date(2025, 8, 2),
        date(2025, 8, 3),
        NOON_SETTINGS,
    )
    assert values(upkeep.restate_date_range(*args)) == [
        (date(2025, 8, 2), 1, 2),
        (date(2025, 8, 3), 1, 0),
    ]
    first_run_df = table.read()
    assert values(first_run_df, "hour_local", "agent") == [
        (at("08-01 10:00"), "old"),
        (at("08-02 00:00"), "new"),
        (at("08-02 10:00"), "old"),
        (at("08-02 23:00"), "new"),
        (at("08-04 10:00"), "old"),
    ]
    assert table.days_of(table.written_since(initial_version)) == [date(2025, 8, 2)]
    upkeep.restate_date_range(*args)
    assert_same_rows(table.read(), first_run_df)


def test_restate_rejects_dates_before_load_start_date(spark, table):
    stats_df = make_df(spark, [])
    queues_df = create_queues_df(spark, ["sales"])
    with pytest.raises(ValueError, match="start date"):
        upkeep.restate_date_range(
            stats_df,
            table,
            queues_df,
            date(2025, 7, 31),
            date(2025, 8, 2),
            NOON_SETTINGS,
        )


def test_in_place_compaction_keeps_or_quarantines_every_row(spark, table, tmp_path):
    first_row = make_kpi_row("08-01 10:00", loaded="08-01 11:00", received=9)
    later_row = make_kpi_row("08-01 10:00", loaded="08-01 12:00")
    null_agent_row = make_kpi_row("08-01 10:00", None)
    for rows in ([first_row, first_row], [later_row], [null_agent_row] * 3):
        table.append(make_df(spark, rows, KPI_TABLE))
    quarantine = upkeep.compaction_quarantine_table(spark, str(tmp_path / "aside"))
    snapshot_df = table.read()
    upkeep.compact_kpi_table(snapshot_df, table, quarantine)
    assert_same_rows(table.read(), make_df(spark, [first_row], KPI_TABLE))
    assert len(table.read().inputFiles()) == 1
    assert values(quarantine.read(), "reason", "n_rows") == [
        ("extra_copy", 1),
        ("extra_copy", 1),
        ("no_agent", 3),
    ]
    assert snapshot_df.count() == 6


def test_prefilter_by_key_keeps_all_matches_and_shuffles_only_bitmap(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df, keys_df = (
        spark.range(0, 100_000, step).selectExpr("nullif(id, 0) AS key")
        for step in (1, 100)
    )
    filtered_df = prefilter_by_key(df, keys_df, ["key"])
    assert get_physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
    actual = values(filtered_df)
    assert set(values(keys_df)) <= set(actual) and len(actual) < 1050
