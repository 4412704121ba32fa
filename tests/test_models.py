import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit

from queuetally.crosscheck import expand_sql_fragments
from queuetally.models import abandon_risk, forecast, queries, sketches, time_mix
from queuetally.models.kmeans import fit_centroids
from queuetally.reports.demand import aggregate_queue_hours
from queuetally.sources.dataset import Dataset
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import at, interval, make_df, values, write_dataset

SHARES_SQL = """
    sum(t_available) / sum(t_logged_in) AS available_share,
    sum(t_on_acd + t_on_other_acd) / sum(t_logged_in) AS talk_share,
    sum(t_dnd) / sum(t_logged_in) AS dnd_share,
    sum(t_acw) / sum(t_logged_in) AS acw_share,
    sum(t_on_non_acd) / sum(t_logged_in) AS non_queue_share
    FROM ($activity) WHERE t_logged_in > 0 GROUP BY ALL
"""
EXAMPLES_SQL = """
    SELECT queue, hour_local, sum(calls)::BIGINT AS received, 10 * sum(n_abandoned) > received AS breached
    FROM ($activity) GROUP BY queue, hour_local HAVING received > 0
"""


def fetch_sql_rows(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(expand_sql_fragments(sql), data_dir).to_pylist()
    ]


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_agent_counts_are_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        """SELECT queue, grain, date_trunc(grain, date_local)::DATE, count(*), count(DISTINCT agent)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ($usable_rows)) GROUP BY ALL""",
        data_dir,
    )
    for estimated, exact in zip(
        values(queries.approx_active_agents(spark, data_dir)),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:4] == exact[:4]
        assert estimated[4] == pytest.approx(exact[4], rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    agents_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS agent",
        "TIMESTAMP_NTZ '2025-08-04 12:00' + INTERVAL 1 DAY * (id % 3) AS interval_start_utc",
    )
    defaults = {
        name: lit(value)
        for name, value in interval("08-04 12:00").items()
        if name not in agents_df.columns
    }
    daily_df = sketches.build_daily_agent_sketches(agents_df.withColumns(defaults))
    assert daily_df.agg(F.max(length("agents"))).first()[0] < 17_000
    assert sketches.approx_active_agents(daily_df).filter(
        "grain = 'week'"
    ).first().n_agents == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    observed = defaultdict(list)
    for kpi in sketches.TARGET_KPIS:
        for queue, value in fetch_sql_rows(
            f"SELECT queue, {kpi}::DOUBLE FROM agent_hourly_kpi WHERE {kpi} NOT NULL",
            data_dir,
        ):
            observed[queue, kpi].append(value)
    result = values(queries.approx_kpi_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(samples)) for key, samples in observed.items()
    )
    for queue, kpi, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(sorted(observed[queue, kpi]), 1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_talk_factors_match_least_squares_solution(spark, data_dir):
    """Compare against a dense least-squares fit of all queue and agent effects at once."""
    pairs = fetch_sql_rows(
        """SELECT agent, queue, sum(n_answered)::BIGINT AS n, sum(t_talk)::BIGINT AS talk
        FROM ($activity) GROUP BY ALL HAVING n > 0 AND talk > 0""",
        data_dir,
    )
    agents = sorted({pair[0] for pair in pairs})
    queues = sorted({pair[1] for pair in pairs})
    design_matrix = np.zeros((len(pairs) + len(agents), len(agents) + len(queues)))
    observed = np.zeros(len(design_matrix))
    for i, (agent, queue, calls, talk_time) in enumerate(pairs):
        design_matrix[i, [agents.index(agent), len(agents) + queues.index(queue)]] = (
            math.sqrt(calls)
        )
        observed[i] = math.sqrt(calls) * math.log(talk_time / calls)
    design_matrix[len(pairs) :, : len(agents)] = math.sqrt(20) * np.eye(len(agents))
    effects = np.linalg.lstsq(design_matrix, observed)[0]
    calls = {agent: [pair[2] for pair in pairs if pair[0] == agent] for agent in agents}
    assert values(queries.adjusted_agent_talk_time(spark, data_dir)) == [
        (
            agent,
            len(calls[agent]),
            sum(calls[agent]),
            pytest.approx(math.exp(effects[i]), rel=1e-9),
        )
        for i, agent in enumerate(agents)
    ]


def test_forecast_beats_seasonal_naive_baseline_on_holdout_week(spark, sample_dir):
    result_df = queries.forecast_queue_calls(spark, sample_dir)
    expected_sql = """
        WITH hours AS (SELECT queue, hour_local, sum(calls)::BIGINT AS calls FROM ($usable_rows) GROUP BY ALL),
        week AS (
            SELECT queue, TIMESTAMP '2025-08-25' + INTERVAL 1 HOUR * unnest(range(168)) AS hour_local
            FROM (SELECT DISTINCT queue FROM hours WHERE hour_local < '2025-08-25')
        ),
        earlier AS (SELECT queue, hour_local + INTERVAL 7 DAY AS hour_local, calls AS before FROM hours)
        SELECT queue, hour_local, coalesce(calls, 0) AS actual, coalesce(before, 0) AS last_week
        FROM week LEFT JOIN hours USING (queue, hour_local) LEFT JOIN earlier USING (queue, hour_local)
    """
    assert_matches_sql(
        result_df.drop("forecast"), expand_sql_fragments(expected_sql), sample_dir
    )
    actual, last_week, predicted = np.array(
        values(result_df, "actual", "last_week", "forecast")
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert abs(predicted - actual).sum() < 0.9 * abs(last_week - actual).sum()


def test_forecast_repeats_steady_pattern_and_ignores_rows_after_cutoff(spark):
    mondays = [
        interval(at("08-04 15:00") + timedelta(weeks=week), n_answered=10)
        for week in range(3)
    ]
    edge_cases = [
        interval("08-05 15:00", queue="negative", n_answered=-5),
        interval("08-26 15:00", queue="later", n_answered=9),
    ]
    hourly_df = aggregate_queue_hours(
        make_df(spark, [*mondays, *edge_cases, interval("08-25 05:00", n_answered=999)])
    )
    week_df = forecast.forecast_week(
        forecast.train_forecast(hourly_df, date(2025, 8, 25)),
        hourly_df,
        date(2025, 8, 25),
    )
    assert values(week_df.groupBy("queue").agg(F.count("forecast"))) == [
        ("negative", 168),
        ("sales", 168),
    ]
    assert values(week_df.filter("forecast != 0"), "hour_local", "forecast") == [
        (at("08-25 10:00"), pytest.approx(10))
    ]


@pytest.mark.parametrize(
    ("weekly_calls", "decay"), [([10, 10, 50, 50], 0.3), ([10, 10, 50, 10], 0.9)]
)
def test_decay_is_tuned_on_last_training_week_only(spark, weekly_calls, decay):
    """A level shift favours fast decay and a spike slow decay; the holdout week would select the opposite."""
    calls = [*weekly_calls, 60 - weekly_calls[-1]]
    mondays = [
        interval(at("07-28 15:00") + timedelta(weeks=week), n_answered=n)
        for week, n in enumerate(calls)
    ]
    assert (
        forecast.train_forecast(
            aggregate_queue_hours(make_df(spark, mondays)), date(2025, 8, 25)
        )
        .first()
        .decay
        == decay
    )


def test_kmeans_centroids_are_independent_of_partition_count(spark):
    def fit_with_partitions(n_partitions):
        df = spark.range(0, 3000, 1, n_partitions).selectExpr(
            "id", "id % 3 + sin(id) / 9 AS x", "cos(id) / 7 AS y"
        )
        return sorted(fit_centroids(df, "id", ["x", "y"], k=3, seed=1))

    centroids = fit_with_partitions(7)
    assert centroids == fit_with_partitions(1)
    np.testing.assert_allclose(centroids, [[0, 0], [1, 0], [2, 0]], atol=0.01)


def test_risk_model_beats_base_rate_on_holdout_hours(spark, sample_dir):
    result_df = queries.predict_abandon_risk(spark, sample_dir)
    holdout_sql = expand_sql_fragments(
        f"FROM ({EXAMPLES_SQL}) WHERE hour_local >= '2025-08-25'"
    )
    assert_matches_sql(result_df.drop("risk"), holdout_sql, sample_dir)
    [(base_rate,)] = fetch_sql_rows(
        f"SELECT avg(breached::INT) FROM ({EXAMPLES_SQL}) WHERE hour_local < '2025-08-25'",
        sample_dir,
    )
    breached, risk = np.array(values(result_df, "breached", "risk")).T
    assert 0 <= risk.min() and risk.max() <= 1
    assert ((risk - breached) ** 2).mean() < 0.9 * ((base_rate - breached) ** 2).mean()


def test_risk_defaults_to_one_half_without_history(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, interval_stats=[interval("08-26 15:00", n_answered=1)]
    )
    assert values(queries.predict_abandon_risk(spark, dataset_dir), "risk") == [(0.5,)]


def test_risk_features_do_not_leak_current_or_future_hours(spark, odd_dir):
    hourly_df = aggregate_queue_hours(Dataset(spark, odd_dir).stats)
    cutoff = "TIMESTAMP_NTZ '2025-08-12 12:00'"
    scaled_df = hourly_df.withColumns(
        {
            name: expr(f"if(hour_local >= {cutoff}, 7, 1) * {name}")
            for name in ("received", "abandoned")
        }
    )
    before_df, after_df = (
        abandon_risk.build_risk_examples(df).filter(f"hour_local <= {cutoff}")
        for df in (hourly_df, scaled_df)
    )
    assert_same_rows(after_df.drop("received"), before_df.drop("received"))


def test_profile_clusters_are_compact_and_deterministic(spark, sample_dir, conf):
    result_df = queries.agent_work_profiles(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("profile"),
        expand_sql_fragments(f"SELECT agent, {SHARES_SQL}"),
        sample_dir,
    )
    matrix = np.array(values(result_df.drop("agent")))
    shares = matrix[:, :5]
    profiles = matrix[:, 5].astype(int)
    assert set(profiles) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[profiles == profile].mean(axis=0) for profile in range(4)]
    )
    assert (
        ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == profiles
    ).mean() >= 0.95
    assert ((shares - centroids[profiles]) ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(queries.agent_work_profiles(spark, sample_dir), result_df)


@pytest.mark.parametrize("agents", [[], ["ana"], ["ana", "twin"]])
def test_time_mix_models_handle_too_few_agents(spark, agents):
    df = time_mix.compute_time_shares(
        make_df(
            spark, [interval("08-01 15:00", agent, t_logged_in=60) for agent in agents]
        ),
        "agent",
    )
    assert values(
        time_mix.assign_profiles(df, time_mix.train_profiles(df)), "profile"
    ) == [(0,)] * len(agents)
    assert values(time_mix.score_days(df, time_mix.fit_baseline_mix(df)), "score") == [
        (0,)
    ] * len(agents)


def test_day_scores_are_squared_mahalanobis_distances(spark, data_dir):
    result_df = queries.unusual_agent_days(spark, data_dir)
    expected_sql = expand_sql_fragments(f"SELECT agent, date_local, {SHARES_SQL}")
    assert_matches_sql(result_df.drop("score", "unusual"), expected_sql, data_dir)
    matrix = np.array(values(result_df.drop("agent", "date_local")))
    deviations = matrix[:, :5] - matrix[:, :5].mean(axis=0)
    precision = np.linalg.inv(np.cov(deviations.T, bias=True) + 1e-6 * np.eye(5))
    scores = np.einsum("ij,jk,ik->i", deviations, precision, deviations)
    np.testing.assert_allclose(matrix[:, 5], scores, rtol=1e-8)
    assert (matrix[:, 6] == (scores > 20.5)).all()
