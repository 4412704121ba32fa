import math
import random
from fractions import Fraction

from queuetally.operators.ranking import (
    build_cumulative_distribution,
    exact_percentiles,
    with_position,
)
from queuetally.schemas import COUNT, TEXT, build_schema
from tests.rows import make_df, values

SCHEMA = build_schema(team=TEXT, value=COUNT, calls=COUNT)


def make_skewed_rows():
    rng = random.Random(1)
    return [
        {
            "team": team,
            "value": rng.choice([0, 0, rng.randrange(-20_000, 20_000)]),
            "calls": rng.randrange(1, 5),
        }
        for team in ["large"] * 600 + ["small"] * 10 + ["single"]
    ]


def test_positions_are_consecutive_when_group_spans_partitions(spark, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_skewed_rows()
    ranked_df = with_position(
        make_df(spark, rows, SCHEMA), ["value"], within=["team"], size_column="size"
    )
    expected = []
    for team in ("large", "single", "small"):
        sorted_values = sorted(row["value"] for row in rows if row["team"] == team)
        expected += [
            (team, position, value, len(sorted_values))
            for position, value in enumerate(sorted_values, 1)
        ]
    assert values(ranked_df, "team", "position", "value", "size") == expected


def test_weighted_percentiles_match_percentiles_of_expanded_values(spark):
    rows = make_skewed_rows()
    quantiles = {"low": "0.1", "middle": "0.5", "high": "0.999", "top": "1"}
    distribution_df = build_cumulative_distribution(
        make_df(spark, rows, SCHEMA), ["team"], "value", weight="calls"
    )
    for result in (
        distribution_df.groupBy("team")
        .agg(*exact_percentiles("value", quantiles))
        .collect()
    ):
        expanded = sorted(
            row["value"]
            for row in rows
            if row["team"] == result.team
            for _ in range(row["calls"])
        )
        for name, quantile in quantiles.items():
            assert (
                result[name]
                == expanded[math.ceil(Fraction(quantile) * len(expanded)) - 1]
            )
