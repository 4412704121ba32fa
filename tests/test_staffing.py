import math
import random
from itertools import pairwise

import pytest
from pyspark.sql.types import DoubleType

from queuetally.crosscheck import expand_sql_fragments
from queuetally.functions.erlang import erlang_c_staffing
from queuetally.operators.components import connected_components
from queuetally.reports import queries
from queuetally.schemas import COUNT, build_schema
from tests.compare import run_sql
from tests.rows import make_df, values


def brute_force_staffing(load, handle_s):
    """Return the minimum Erlang C agent count and its service level, using a linear search from one."""
    n_agents, blocking_prob = 0, 1.0
    while True:
        n_agents += 1
        blocking_prob = load * blocking_prob / (n_agents + load * blocking_prob)
        if n_agents > load:
            wait_prob = blocking_prob / (1 - load / n_agents * (1 - blocking_prob))
            service_level = 1 - wait_prob * math.exp(-20 * (n_agents - load) / handle_s)
            if service_level >= 0.8:
                return n_agents, pytest.approx(service_level, rel=1e-9)


def test_erlang_c_matches_brute_force_across_load_range(spark):
    cases = [
        {"a": a, "h": h}
        for a in (1e-6, 0.5, 1.0, 10.0, 99.9, 5000.0, 1_000_000.5)
        for h in (0.01, 180.0, 1e9)
    ]
    cases_df = make_df(spark, cases, build_schema(a=DoubleType(), h=DoubleType()))
    for load, handle_s, staffing in cases_df.select(
        "*", erlang_c_staffing("a", "h", 0.8, 20)
    ).collect():
        assert tuple(staffing) == brute_force_staffing(load, handle_s)


def test_required_staffing_matches_brute_force_on_edge_cases(spark, odd_dir):
    totals_sql = """
        SELECT queue, hour_local, sum(calls)::BIGINT AS received, sum(t_talk) / sum(n_answered) AS handle_s,
            sum(t_logged_in) / 3600 AS present
        FROM ($activity) GROUP BY ALL HAVING least(sum(calls), sum(t_talk), sum(n_answered)) > 0
    """
    hourly_totals = run_sql(expand_sql_fragments(totals_sql), odd_dir).to_pylist()
    result = {
        row[:2]: row[2:] for row in queries.required_staffing(spark, odd_dir).collect()
    }
    assert len(result) == len(hourly_totals) > 0
    for totals in hourly_totals:
        load = totals["received"] * totals["handle_s"] / 3600
        staffing = brute_force_staffing(load, totals["handle_s"])
        expected = (
            totals["received"],
            pytest.approx(load),
            *staffing,
            pytest.approx(totals["present"]),
        )
        assert result[totals["queue"], totals["hour_local"]] == expected


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(1).sample(range(1000), 130)
    chain = nodes[:100]
    star = nodes[100:125]
    ring = nodes[125:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        (2000, 2000),
    ]
    edges_df = make_df(
        spark,
        [{"one": src, "other": dst} for src, dst in edges],
        build_schema(one=COUNT, other=COUNT),
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert values(connected_components(edges_df)) == sorted(expected)
