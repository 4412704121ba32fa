"""One hand-calculated boundary case for each report and quality check. Local time is UTC-5."""

from datetime import date, datetime

import pytest

from queuetally.quality import queries as quality
from queuetally.reports import queries as reports
from tests.rows import interval, make_kpi_row, values, write_dataset

MONDAY, TUESDAY = "08-04 15:00", "08-05 15:00"
SALES_QUEUE_ROWS = [{"queue": "sales", "queue_ord": 1}]


def shown(value):
    if isinstance(value, date):
        return value.strftime("%m-%d %H:%M" if isinstance(value, datetime) else "%m-%d")
    return (
        "-"
        if value is None
        else f"{value:.4g}" if isinstance(value, float) else str(value)
    )


def make_agent_rows(*agents):
    return [{"agent": agent} for agent in agents]


def make_logged_in_interval(start, agent="ana", queue="sales"):
    return interval(start, agent, queue, t_logged_in=1800)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given rows and formats each result row's selected columns as a string."""

    def run_query(query, columns, source=(), **tables):
        result_df = query(
            spark, write_dataset(tmp_path, interval_stats=source, **tables)
        )
        return [
            " ".join(map(shown, row)) for row in values(result_df, *columns.split())
        ]

    return run_query


def test_daily_kpis_split_at_local_midnight_and_weight_averages_by_calls(run):
    source = [
        interval(MONDAY, n_answered=1, t_talk=100),
        interval("08-05 04:59", n_answered=3, t_talk=11),
        interval("08-05 05:00"),
    ]
    assert run(reports.daily_agent_kpis, "date_local n_hours avg_talk_s", source) == [
        "08-04 2 27",
        "08-05 1 -",
    ]


def test_hourly_queue_kpis_round_after_aggregation(run):
    source = [interval(MONDAY, agent, t_available=10) for agent in ("ana", "ana", "bo")]
    assert run(reports.hourly_queue_kpis, "n_agents available_h", source) == ["2 0.01"]


def test_subtotals_split_queue_at_first_underscore_and_count_distinct_agents(run):
    source = [
        interval("09-01 04:30", queue=name, n_answered=2) for name in ("A_x_y", "A")
    ]
    assert run(
        reports.monthly_kpi_subtotals,
        "month_start level provider line n_agents answered",
        source,
    ) == [
        "08-01 line *  1 2",
        "08-01 line * x_y 1 2",
        "08-01 provider A * 1 4",
        "08-01 queue A  1 2",
        "08-01 queue A x_y 1 2",
        "08-01 total * * 1 4",
    ]


def test_trend_uses_seven_day_window_and_reports_change_from_day_fourteen(run):
    source = [
        interval(f"08-{day:02} 15:00", n_answered=calls)
        for day, calls in ((1, 8), (14, 10))
    ]
    trend = run(
        reports.rolling_queue_trend, "date_local received_7d change_pct", source
    )
    assert (trend[6:8], trend[12:]) == (
        ["08-07 8 -", "08-08 0 -"],
        ["08-13 0 -", "08-14 10 25.00"],
    )


def test_intraday_profile_averages_over_calendar_occurrences_of_weekday(run):
    source = [interval(MONDAY, n_answered=3), interval("08-12 15:00", n_answered=1)]
    profile = run(
        reports.intraday_profile,
        "weekday hour_of_day n_days mean_received week_share",
        source,
    )
    assert (len(profile), profile[10], profile[58]) == (
        168,
        "1 10 2 1.5 0.75",
        "3 10 1 0 0",
    )


def test_busy_hour_allows_half_hour_start_and_breaks_ties_by_earliest_start(run):
    calls_by_start = {
        "08-04 15:00": 1,
        "08-04 15:30": 4,
        "08-04 16:00": 4,
        "08-04 20:00": 8,
    }
    source = [
        interval(start, n_answered=calls) for start, calls in calls_by_start.items()
    ]
    assert run(reports.busy_hour, "busy_start received day_received", source) == [
        "08-04 10:30 8 17"
    ]


def test_talk_time_percentiles_use_inclusive_cumulative_call_share(run):
    source = [
        interval(MONDAY, n_answered=calls, t_talk=talk)
        for calls, talk in ((1, 5), (8, 87), (1, 99), (0, 500))
    ]
    assert run(
        reports.talk_time_percentiles, "n_calls p10_s p50_s p90_s p99_s", source
    ) == ["10 5 10 10 99"]


def test_abandon_spike_requires_at_least_twice_baseline_rate_and_ten_calls(run):
    calls_by_hour = {"10": (45, 5), "11": (8, 2), "12": (5, 5), "13": (0, 9)}
    source = [
        interval(f"08-04 {hour}:00", n_answered=answered, n_abandoned=abandoned)
        for hour, (answered, abandoned) in calls_by_hour.items()
    ]
    assert run(
        reports.abandon_spikes, "first_hour n_hours received abandoned", source
    ) == ["08-04 06:00 2 20 7"]


def test_talk_time_board_weights_weekly_average_by_calls(run):
    source = [
        interval(MONDAY, n_answered=1, t_talk=100),
        interval("08-11 04:59", n_answered=3, t_talk=31),
    ]
    assert run(
        reports.talk_time_board, "week_start mon_s tue_s sun_s week_s", source
    ) == ["08-04 100 - 10 32"]


def test_leaderboard_breaks_ties_by_talk_time_then_agent_id(run):
    source = [
        interval(MONDAY, agent, n_answered=1, t_talk=9 if agent == "a" else 5)
        for agent in "abcdeF"
    ]
    assert run(reports.agent_leaderboard, "place agent share_pct", source) == [
        f"{rank} {agent} 16.67" for rank, agent in enumerate("Fbcde", 1)
    ]


def test_benchmark_excludes_agent_from_peers_and_ranks_ties_equally(run):
    source = [
        interval(MONDAY, agent, n_answered=1, t_talk=talk)
        for agent, talk in (("a", 10), ("b", 10), ("c", 31))
    ]
    source.append(interval(MONDAY, "d", "solo", n_answered=1))
    actual = run(
        reports.agent_queue_benchmark, "agent peer_avg_talk_s faster_share", source
    )
    assert actual == ["a 20 0", "b 20 0", "c 10 1", "d - -"]


def test_heavy_dialer_percentile_threshold_is_inclusive(run):
    source = [
        interval(MONDAY, f"a{calls}", n_out=calls + 1, n_out_acd=1)
        for calls in range(1, 21)
    ]
    assert run(reports.heavy_manual_dialers, "agent week_p50 week_p95", source) == [
        "a19 10 19",
        "a20 10 19",
    ]


def test_agent_is_new_if_first_seen_at_least_seven_days_after_data_start(run):
    activity = [
        ("01", "old", 10),
        ("07", "sixth", 20),
        ("08", "new", 50),
        ("14", "new", 30),
        ("15", "new", 7),
    ]
    source = [
        interval(f"08-{day} 15:00", agent, n_answered=1, t_talk=talk)
        for day, agent, talk in activity
    ]
    actual = run(
        reports.new_agent_ramp_up,
        "tenure_week n_agents avg_talk_s established_avg_talk_s",
        source,
    )
    assert actual == ["0 1 40 15", "1 1 7 15"]


def test_time_use_is_not_double_counted_across_queues(run):
    source = [
        interval(MONDAY, queue=name, t_available=600, t_on_acd=talk)
        for name, talk in (("a", 200), ("b", 150))
    ]
    assert run(
        reports.agent_daily_time_use,
        "n_queues available_s talk_s occupancy_pct",
        source,
    ) == ["2 600 200 25.00"]


def test_gap_of_exactly_two_hours_does_not_split_shift(run):
    source = [
        make_logged_in_interval(f"08-04 {start}")
        for start in ("15:00", "17:00", "19:30")
    ]
    assert run(
        reports.agent_shifts, "shift_start shift_end n_slots rest_minutes", source
    ) == [
        "08-04 10:00 08-04 12:30 2 -",
        "08-04 14:30 08-04 15:00 1 120",
    ]


def test_effective_agent_count_is_split_evenly_across_queues(run):
    source = [
        make_logged_in_interval("08-04 14:30"),
        make_logged_in_interval(MONDAY),
        make_logged_in_interval(MONDAY, "bo"),
        make_logged_in_interval(MONDAY, "bo", "care"),
    ]
    assert run(
        reports.agents_on_duty,
        "queue slot_local n_dedicated n_joined effective_agents",
        source,
    ) == [
        "care 08-04 10:00 0 1 0.5",
        "sales 08-04 09:30 1 1 1",
        "sales 08-04 10:00 1 1 1.5",
    ]


def test_cohort_retention_counts_agents_returning_after_inactive_week(run):
    source = [
        make_logged_in_interval(MONDAY),
        make_logged_in_interval("08-11 04:59", "bo"),
        make_logged_in_interval("08-18 15:00"),
    ]
    assert run(reports.agent_retention_cohorts, "weeks_since retained_pct", source) == [
        "0 100.00",
        "1 0.00",
        "2 50.00",
    ]


def test_queue_overlap_counts_shared_agents_without_shared_slots(run):
    source = [
        make_logged_in_interval(MONDAY),
        make_logged_in_interval(TUESDAY, queue="care"),
        make_logged_in_interval(MONDAY, "bo", "care"),
    ]
    actual = run(
        reports.queue_agent_overlap,
        "queue_a queue_b n_shared jaccard n_shared_slots",
        source,
    )
    assert actual == ["care sales 1 0.5 0"]


def test_staffing_pools_are_transitive_and_distinguish_agent_and_queue_with_same_name(
    run,
):
    source = [
        interval(MONDAY, agent, queue, n_answered=1)
        for agent, queue in ("xa", "xb", "yb", "yc", "ad")
    ]
    assert set(run(reports.staffing_pools, "pool n_queues n_agents", source)) == {
        "a 3 2",
        "d 1 1",
    }


def test_offered_load_of_one_erlang_requires_three_agents(run):
    """The service level is 1 - exp(-0.2) / 3 = 0.727 with two agents and 1 - exp(-0.4) / 11 with three."""
    source = [interval(MONDAY, n_answered=36, t_talk=3600)]
    assert run(
        reports.required_staffing, "offered_load required_agents service_level", source
    ) == ["1 3 0.9391"]


def test_nulls_do_not_violate_comparison_checks(run):
    source = [
        interval(MONDAY, t_logged_in=1800, t_dnd=1800),
        interval("08-04 15:00:01", t_logged_in=1801),
        interval(MONDAY, "NULL", t_logged_in=5, t_on_acd=None),
    ]
    columns = "n_rows missing_key off_grid null_counter one_sided_talk overlong_login states_mismatch"
    assert run(quality.source_quality_checks, columns, source) == ["3 1 1 1 1 1 1"]


def test_duplicate_key_excess_is_measured_against_latest_arrival(run):
    source = [interval(MONDAY, n_answered=5)] * 2 + [
        interval(MONDAY, arrived=TUESDAY, n_answered=3),
        interval(TUESDAY),
    ]
    assert run(
        quality.repeated_interval_keys, "n_rows n_versions excess_received", source
    ) == ["3 2 10"]


def test_mismatch_check_skips_summaries_without_channel_rows(run):
    source = [
        interval(MONDAY, agent, n_answered=3) for agent in ("adds up", "short", "alone")
    ]
    source += [
        interval(MONDAY, agent, hkey3="voice", n_answered=2)
        for agent in ("adds up", "short")
    ]
    source.append(interval(MONDAY, "adds up", hkey3="chat", n_answered=1))
    assert run(
        quality.summary_detail_mismatches,
        "agent summary_answered channel_answered",
        source,
    ) == ["short 3 2"]


def test_arrival_delay_equal_to_lookback_is_within_window(run):
    source = [interval(MONDAY)] * 8 + [
        interval(MONDAY, arrived=f"08-04 17:30:0{second}") for second in (0, 1)
    ]
    assert run(quality.arrival_lateness, "n_beyond_lookback p90_s p99_s", source) == [
        "1 7200 7201"
    ]


def test_key_is_missed_only_when_lag_exceeds_lookback(run):
    source = [
        interval("08-04 17:00", arrived="08-04 17:30"),
        interval(MONDAY, arrived="08-04 18:30", n_answered=4),
    ]
    actual = run(
        quality.lookback_what_if, "lookback_hours n_missed missed_received", source
    )
    assert actual[:3] == ["0 1 4", "1 1 4", "2 0 0"]


def test_queue_status_is_behind_when_lag_reaches_three_hours(run):
    latest_hour_by_queue = {
        "on time": "17",
        "late": "18",
        "unloaded": "15",
        "unlisted": "15",
    }
    source = [
        interval(f"08-04 {hour}:00", queue=name)
        for name, hour in latest_hour_by_queue.items()
    ]
    queues = [
        {"queue": name, "queue_ord": i}
        for i, name in enumerate(["on time", "late", "unloaded", "silent"], 1)
    ]
    stored_rows = [
        make_kpi_row("08-04 10:00", queue=name) for name in ("on time", "late")
    ]
    assert run(
        quality.queue_load_status,
        "queue status",
        source,
        queues=queues,
        agent_hourly_kpi=stored_rows,
    ) == [
        "late behind",
        "on time current",
        "silent no_data",
        "unlisted unconfigured",
        "unloaded never_loaded",
    ]


def test_key_reconciles_only_if_all_stored_duplicates_match(run):
    counters = {
        name: None for name in interval(MONDAY) if name.startswith(("n_", "t_"))
    } | {"n_answered": 1}
    source = [
        interval(MONDAY, agent, **counters) for agent in ("same", "changed", "missing")
    ]
    stored_calls = [
        ("same", 1),
        ("same", 1),
        ("changed", 1),
        ("changed", None),
        ("orphan", 1),
    ]
    stored_rows = [
        make_kpi_row("08-04 10:00", agent, answered=calls)
        for agent, calls in stored_calls
    ]
    columns = "n_same n_changed n_missing n_orphan"
    assert run(
        quality.reconcile_stored_kpis,
        columns,
        source,
        queues=SALES_QUEUE_ROWS,
        agent_hourly_kpi=stored_rows,
    ) == ["1 1 1 1"]


def test_key_two_hours_behind_watermark_is_not_missed(run):
    source = [interval("08-04 12:00"), interval("08-04 13:00")]
    tables = {
        "queues": SALES_QUEUE_ROWS,
        "agent_hourly_kpi": [make_kpi_row("08-04 10:00")],
        "agent_registry": make_agent_rows(" ana "),
    }
    assert run(
        quality.keys_missed_by_lookback, "hours_behind registered", source, **tables
    ) == ["3 True"]


def test_row_arriving_at_first_load_time_is_not_late(run):
    source = [
        interval(MONDAY, arrived=f"08-04 16:0{minute}", n_answered=2)
        for minute in (0, 1)
    ]
    stored_rows = [
        make_kpi_row("08-04 10:00", loaded=loaded_at)
        for loaded_at in ("08-04 11:00", "08-04 12:00")
    ]
    columns = "n_rows n_late_rows late_received complete_at"
    assert run(
        quality.hours_stored_incomplete, columns, source, agent_hourly_kpi=stored_rows
    ) == ["2 1 2 08-04 11:01"]


def test_gap_includes_start_and_excludes_end(run):
    source = [interval(f"08-04 {hour}:00", n_answered=hour) for hour in (16, 18)]
    stored_rows = [make_kpi_row(f"08-04 {hour}:00") for hour in (10, 13, 15)]
    assert run(
        quality.stored_hour_gaps,
        "gap_start n_hours received",
        source,
        agent_hourly_kpi=stored_rows,
    ) == [
        "08-04 11:00 2 16",
        "08-04 14:00 1 0",
    ]


def test_load_delay_is_measured_from_end_of_hour(run):
    stored_rows = [
        make_kpi_row("08-04 10:00", loaded=f"08-04 {time}")
        for time in ("10:59:59", "11:00", "13:00", "13:00:01")
    ]
    columns = "n_early n_overdue median_delay_s max_delay_s"
    assert run(quality.load_delay_by_day, columns, agent_hourly_kpi=stored_rows) == [
        "1 1 0 7201"
    ]


def test_agent_id_variants_normalize_case_and_padding_but_not_accents(run):
    source = [interval(MONDAY, agent) for agent in ("ana", "Ana ", "aná")]
    registry = make_agent_rows("ana", "Ana ")
    actual = run(
        quality.agent_id_variants,
        "registered agent main_spelling",
        source,
        agent_registry=registry,
    )
    assert actual == ["False Ana  Ana ", "True ana Ana "]


def test_duplicate_allowlist_entries_do_not_double_count_calls(run):
    source = [
        interval(MONDAY, "ana", n_answered=7),
        interval(MONDAY, "Ana", n_answered=1),
    ]
    columns = "n_agents n_unlisted received unlisted_pct"
    assert run(
        quality.allowlist_coverage,
        columns,
        source,
        agent_allowlist=make_agent_rows("ana", "ana"),
    ) == ["2 1 8 12.50"]


def test_agent_is_dormant_after_fifteen_inactive_days(run):
    source = [
        interval(f"08-{day} 15:00", agent)
        for day, agent in (("05", "a"), ("06", "b"), ("20", "c"))
    ]
    actual = run(
        quality.registry_activity,
        "agent status",
        source,
        agent_registry=make_agent_rows("a", "b", "d"),
    )
    assert actual == ["a dormant", "b active", "c unregistered", "d never_seen"]
