from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from queuetally.operators.hot_keys import salted_join


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame and a lookup DataFrame.

    A third of the skewed rows are identical. Some keys are null or unmatched, and the hot key has two matches.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 200 END AS key"
    skewed_df = spark.range(2400, numPartitions=8).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS own"
    )
    return skewed_df, spark.range(151).selectExpr("id % 150 AS key", "id AS other")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_salted_join_matches_unsalted_join(sides, how, hot_rows):
    skewed_df, lookup_df = sides
    actual_df = salted_join(skewed_df, lookup_df, ["key"], how, hot_rows)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salted_join_distributes_identical_rows_without_aqe(sides, conf):
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = salted_join(*sides, ["key"], hot_rows=100).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == 0
    )
    assert rows_per_partition.total() == 1600
    assert max(rows_per_partition.values()) <= 600


def test_salted_join_handles_empty_inputs(sides):
    skewed_df, lookup_df = sides
    assert (
        salted_join(skewed_df.filter("false"), lookup_df, ["key"], "left").count() == 0
    )
    assert (
        salted_join(
            skewed_df, lookup_df.filter("false"), ["key"], "left", hot_rows=100
        ).count()
        == 2400
    )
