"""Approximate distinct counts and quantiles from bounded-size sketches, where exact results would be expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)
from pyspark.sql.types import BinaryType, DateType

from queuetally.operators.rollup import prepare_activity
from queuetally.schemas import COUNT, TEXT, build_schema
from queuetally.settings import DEFAULT_ZONE
from queuetally.sources.tables import ParquetTable

# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000

TARGET_KPIS = ("avg_talk_s", "avg_wait_answered_s", "hold_pct", "talk_pct", "dnd_pct")


def agent_sketch_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the Parquet table that stores the output of ``build_daily_agent_sketches``."""
    return ParquetTable(
        spark,
        path,
        build_schema(
            queue=TEXT, date_local=DateType(), n_rows=COUNT, agents=BinaryType()
        ),
    )


def build_daily_agent_sketches(stats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of agents per queue and day."""
    return (
        prepare_activity(stats, zone)
        .groupBy("queue", "date_local")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("agent", _HLL_LG_CONFIG_K).alias("agents"),
        )
    )


def approx_active_agents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct agents per queue by day, week and month by merging the daily sketches."""
    periods_expr = (
        "stack(3, 'day', date_local, 'week', trunc(date_local, 'week'), 'month', trunc(date_local, 'month'))"
        " AS (grain, period_start)"
    )
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("queue", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("agents")).alias("n_agents"),
        )
    )


def approx_kpi_quantiles(
    stored: DataFrame, kpis: Sequence[str] = TARGET_KPIS
) -> DataFrame:
    """Estimate the p50, p90 and p99 of stored KPIs per queue. Each is an observed value, not an interpolation."""
    summaries = [
        expr(
            f"named_struct('kpi', '{kpi}', 'n_values', count({kpi}), "
            f"'levels', percentile_approx(double({kpi}), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}))"
        )
        for kpi in kpis
    ]
    return (
        stored.groupBy("queue")
        .agg(array(*summaries).alias("summaries"))
        .select("queue", inline("summaries"))
        .filter("n_values > 0")
        .selectExpr(
            "queue",
            "kpi",
            "n_values",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
        )
    )
