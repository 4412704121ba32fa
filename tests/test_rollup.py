from datetime import timedelta

import pytest

from queuetally.operators import filters
from queuetally.operators.rollup import hourly_agent_kpis
from queuetally.plans import queries
from queuetally.reports.queries import agent_leaderboard
from queuetally.schemas import BY_UTC_START, KPI_NAMES
from queuetally.sources.dataset import create_queues_df
from queuetally.sources.tables import interval_table
from queuetally.tracing.measures import kpi_hold_pct
from tests.compare import get_physical_plan
from tests.rows import make_agents_df, at, interval, make_df, values

FIRST_HALF_HOUR_COUNTERS = (
    "n_answered=3 n_abandoned=1 n_abandoned_sl1=1 t_talk=700 t_hold=50 t_answered_wait=31 t_abandoned_wait=4 "
    "t_available=600 t_on_acd=700 t_on_other_acd=100 t_dnd=180 t_acw=90 t_on_non_acd=60 t_not_available=70 "
    "t_logged_in=1800 n_out=3 n_out_acd=1 t_out=200 t_out_acd=50"
)
SECOND_HALF_HOUR_COUNTERS = (
    "n_answered=4 n_abandoned=1 t_talk=900 t_hold=40 t_answered_wait=30 t_abandoned_wait=21 t_available=500 "
    "t_on_acd=900 t_acw=108 t_on_non_acd=100 t_not_available=192 t_logged_in=1800 n_out=1 t_out=101"
)


def parse_counters(text):
    return {
        name: int(value) for name, value in (pair.split("=") for pair in text.split())
    }


def compute_kpis(spark, rows, start="01-01 00:00", end="12-31 00:00", **options):
    return hourly_agent_kpis(
        make_df(spark, rows),
        create_queues_df(spark, ["sales"]),
        at(start),
        at(end),
        **options,
    )


def test_kpis_match_worked_examples(spark):
    rows = [
        interval("08-01 15:00", "typical", **parse_counters(FIRST_HALF_HOUR_COUNTERS)),
        interval("08-01 15:30", "typical", **parse_counters(SECOND_HALF_HOUR_COUNTERS)),
        interval("08-01 15:00", "zeros"),
        interval(
            "08-01 15:00",
            "one-sided",
            t_available=900,
            t_on_acd=1800,
            t_on_other_acd=None,
        ),
        interval("08-01 15:30", "one-sided", t_on_acd=450, t_on_other_acd=450),
        interval("08-01 15:00", "negative divisor", n_out=1, n_out_acd=3, t_out=25),
        interval("08-01 15:00", "ties", t_talk=160, t_hold=23, n_out=4, t_out_acd=18),
        interval(
            "08-01 15:00",
            "unreported",
            n_answered=None,
            n_abandoned=2,
            t_dnd=None,
            n_out=None,
        ),
    ]
    formatted_kpis = {
        row.agent: " ".join(
            "-" if row[name] is None else str(row[name]) for name in KPI_NAMES
        )
        for row in compute_kpis(spark, rows).collect()
    }
    assert formatted_kpis == {
        "typical": "9 7 2 1 228 5.63 8 12 0.31 0.47 0.05 0.06 0.12 1.00 0.83 36.91 57.05 6.04 3 0.07 83",
        "zeros": "0 0 0 0 - - - - 0.00 0.00 0.00 0.00 0.00 0.00 0.00 - - - 0 0.00 -",
        "one-sided": "0 0 0 0 - - - - 0.25 0.75 0.00 0.00 0.00 0.00 0.50 50.00 150.00 0.00 0 0.00 -",
        "negative divisor": "0 0 0 0 - - - - 0.00 0.00 0.00 0.00 0.00 0.00 0.00 - - - -2 0.01 -12",
        "ties": "0 0 0 0 - 14.38 - - 0.00 0.00 0.00 0.00 0.00 0.00 0.00 - - - 4 -0.01 -4",
        "unreported": "- - 2 0 - - - 0 0.00 0.00 - 0.00 0.00 0.00 - - - - - 0.00 -",
    }


def test_time_range_is_inclusive_and_hours_are_local(spark):
    starts = ["08-02 03:29:59", "08-02 03:30", "08-02 05:00", "08-02 05:00:01"]
    kpis_df = compute_kpis(
        spark,
        [interval(start, n_answered=1) for start in starts],
        "08-02 03:30",
        "08-02 05:00",
    )
    assert values(kpis_df, "hour_local", "answered") == [
        (at("08-01 22:00"), 1),
        (at("08-02 00:00"), 1),
    ]


def test_aggregates_only_summary_rows_for_allowlisted_agents(spark):
    overrides = [
        {},
        {"hkey3": "voice"},
        {"hkey4": None},
        {"queue": "Sales"},
        {"agent": "ANA"},
        {"agent": "NULL"},
    ]
    rows = [interval("08-01 15:00", n_answered=1, **override) for override in overrides]
    kpis_df = compute_kpis(
        spark, rows, agents=make_agents_df(spark, "ana", "ana", "NULL")
    )
    assert values(kpis_df, "agent", "answered") == [("ana", 1)]


def test_repeated_dst_hour_aggregates_all_calls_under_one_key(spark):
    rows = [
        interval("10-26 00:30", n_answered=1),
        interval("10-26 01:30", n_answered=2),
    ]
    assert values(
        compute_kpis(spark, rows, zone="Europe/Madrid"), "hour_local", "answered"
    ) == [(at("10-26 02:00"), 3)]


def test_filters_many_queue_ranges_without_join(spark):
    bound_expr = "TIMESTAMP_NTZ '2025-08-01' + INTERVAL 1 MINUTE * (id % 100)"
    bounds_df = spark.range(1100).selectExpr(
        "string(id)", f"{bound_expr} AS first", f"{bound_expr} AS last"
    )
    stats_df = make_df(
        spark,
        [interval("08-01 00:07", queue=name) for name in ("7", "8", "1007", "1107")],
    )
    filtered_df = filters.filter_queue_ranges(stats_df, bounds_df, BY_UTC_START)
    assert values(filtered_df, "queue") == [("1007",), ("7",)]
    assert "Join" not in get_physical_plan(filtered_df)


def test_rollup_pushes_filters_down_and_shuffles_once(spark, sample_dir, conf):
    conf("spark.sql.maxMetadataStringLength", "5000")
    plan = get_physical_plan(queries.hourly_agent_kpis(spark, sample_dir))
    assert plan.count("Exchange") == 1
    for pushed_filter in (
        "EqualTo(hkey3,*)",
        "GreaterThanOrEqual(interval_start_utc",
        "In(queue",
    ):
        assert pushed_filter in plan


def test_single_kpi_query_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(kpi_hold_pct(spark, sample_dir))
    assert "t_hold" in plan and "n_answered" not in plan


@pytest.mark.parametrize("query", [queries.hourly_agent_kpis, queries.decode_frames])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, conf, capsys, query
):
    conf("spark.sql.adaptive.enabled", "false")
    query(spark, sample_dir).explain("codegen")
    method_sizes = [
        int(part.split(";")[0])
        for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]
    ]
    assert max(method_sizes) < 8000


def test_range_filters_prune_date_partitions(spark, tmp_path):
    table = interval_table(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            [interval(at("08-01 12:00") + timedelta(days=day)) for day in range(3)],
        )
    )
    [file] = tmp_path.glob("*/date_utc=2025-08-01/*/*.parquet")
    # Corrupt this partition so the scan fails unless it is pruned.
    file.write_bytes(b"not parquet")
    assert (
        filters.filter_time_range(
            table.scan(), at("08-02 00:00"), at("08-04 00:00")
        ).count()
        == 2
    )
    bounds_df = spark.sql(
        """VALUES ('sales', TIMESTAMP_NTZ '2025-08-02', TIMESTAMP_NTZ '2025-08-04'),
        ('care', TIMESTAMP_NTZ '2025-08-03', TIMESTAMP_NTZ '2025-08-05')"""
    )
    assert filters.filter_queue_ranges(table.scan(), bounds_df, table.axis).count() == 2


def test_leaderboard_applies_partial_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(agent_leaderboard(spark, odd_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
