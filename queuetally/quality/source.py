"""Data quality checks on the source rows that the KPIs are computed from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit, to_date

from queuetally.functions.arithmetic import pct
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.times import (
    HOUR_S,
    SLOT_S,
    ceil_to_hour,
    epoch_hours,
    hours_between,
    seconds_between,
)
from queuetally.operators.filters import (
    SUMMARY_MARKER,
    has_usable_key,
    filter_valid_summary_rows,
)
from queuetally.operators.ranking import (
    build_cumulative_distribution,
    exact_percentiles,
)
from queuetally.operators.rollup import prepare_activity
from queuetally.schemas import COUNTERS, STATE_COUNTERS
from queuetally.settings import DEFAULT_LOOKBACK_HOURS

_INTERVAL_KEY = ["interval_start_utc", "agent", "queue"]

# SQL predicate matching the rows that violate each rule. A null result does not count as a violation.
_VIOLATION_CONDITIONS = {
    "off_grid": "minute(interval_start_utc) % 30 != 0 OR extract(SECOND FROM interval_start_utc) != 0",
    "null_counter": " OR ".join(f"{name} IS NULL" for name in COUNTERS),
    "negative_counter": f"least({', '.join(COUNTERS)}) < 0",
    "one_sided_talk": "isnull(t_on_acd) != isnull(t_on_other_acd)",
    "short_abandons_exceed": "n_abandoned_sl1 > n_abandoned",
    "outbound_exceeds": "n_out_acd > n_out OR t_out_acd > t_out",
    "overlong_login": f"t_logged_in > {SLOT_S}",
    "states_mismatch": f"t_logged_in != {' + '.join(STATE_COUNTERS)}",
}


def source_quality_checks(stats: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, per arrival date. All rules are evaluated in a single scan."""
    return stats.groupBy(to_date("arrived_at_utc").alias("arrival_date")).agg(
        count("*").alias("n_rows"),
        count_if(~has_usable_key()).alias("missing_key"),
        *(
            expr(f"count_if({condition}) AS {rule}")
            for rule, condition in _VIOLATION_CONDITIONS.items()
        ),
    )


def repeated_interval_keys(stats: DataFrame) -> DataFrame:
    """Find intervals delivered more than once, with the calls overcounted relative to the latest delivery.

    A single version indicates exact duplicates; multiple versions indicate corrections.
    """
    versions = (
        filter_valid_summary_rows(stats)
        .groupBy(*_INTERVAL_KEY, *COUNTERS)
        .agg(
            expr("count(*) AS copies"),
            expr("min(arrived_at_utc) AS first_arrival"),
            expr("max(arrived_at_utc) AS last_arrival"),
        )
        .withColumn("calls", expr("coalesce(n_answered, 0) + coalesce(n_abandoned, 0)"))
    )
    key_counts = versions.groupBy(*_INTERVAL_KEY).agg(
        expr("sum(copies) AS n_rows"),
        expr("count(*) AS n_versions"),
        expr("min(first_arrival) AS first_arrival_utc"),
        expr("max(last_arrival) AS last_arrival_utc"),
        expr(
            "sum(copies * calls) - max(struct(last_arrival, calls)).calls AS excess_received"
        ),
    )
    return key_counts.filter("n_rows > 1")


def summary_detail_mismatches(stats: DataFrame) -> DataFrame:
    """Find intervals whose summary rows differ from the sum of their per-channel rows."""
    measures = {
        "answered": "n_answered",
        "abandoned": "n_abandoned",
        "talk_s": "t_talk",
    }
    level_conditions = {
        "summary": f"hkey3 = '{SUMMARY_MARKER}'",
        "channel": f"hkey3 != '{SUMMARY_MARKER}'",
    }
    sum_exprs = {
        f"{level}_{measure}": f"if({condition}, coalesce({counter}, 0), 0)"
        for measure, counter in measures.items()
        for level, condition in level_conditions.items()
    }
    return (
        stats.filter(
            expr(f"hkey4 = '{SUMMARY_MARKER}' AND hkey3 IS NOT NULL") & has_usable_key()
        )
        .groupBy(*_INTERVAL_KEY)
        .agg(
            *build_sum_aggregates(**sum_exprs),
            expr(f"bool_or({level_conditions['channel']}) AS has_channels"),
        )
        .filter("has_channels")
        .filter(
            " OR ".join(
                f"summary_{measure} != channel_{measure}" for measure in measures
            )
        )
        .drop("has_channels")
    )


def arrival_lateness(
    stats: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Compute percentiles of the delay from interval end to arrival, and count rows beyond the lookback, per queue."""
    delay = seconds_between(
        f"interval_start_utc + INTERVAL {SLOT_S} SECONDS", "arrived_at_utc"
    )
    delay_distribution = build_cumulative_distribution(
        filter_valid_summary_rows(stats).withColumn("delay_s", delay),
        ["queue"],
        "delay_s",
    )
    quantiles = {"p90_s": "0.9", "p99_s": "0.99", "p999_s": "0.999", "max_s": "1"}
    return delay_distribution.groupBy("queue").agg(
        *build_sum_aggregates(
            n_rows="weight",
            n_beyond_lookback=f"if(delay_s > {lookback_hours * HOUR_S}, weight, 0)",
        ),
        *exact_percentiles("delay_s", quantiles),
    )


def lookback_what_if(
    stats: DataFrame, candidate_hours: Sequence[int] = (0, 1, 2, 4, 8, 24, 48, 96)
) -> DataFrame:
    """Count the keys and calls that hourly loads would never store, per queue and candidate lookback.

    A key is first eligible in the load cycle after its first row arrives. It is permanently missed if
    its queue's high-water mark is by then more than the lookback ahead of the key's hour.
    """
    key_arrivals = (
        prepare_activity(stats, "UTC")
        .groupBy("hour_local", "agent", "queue")
        .agg(
            ceil_to_hour("min(arrived_at_utc)").alias("cycle"),
            *build_sum_aggregates("received"),
        )
    )
    cycle_window = Window.partitionBy("queue").orderBy(epoch_hours("cycle"))
    lag_totals = (
        key_arrivals.groupBy("queue", "cycle", "hour_local")
        .agg(*build_sum_aggregates("received", n_keys="1"))
        .withColumn(
            "mark",
            F.max("hour_local").over(
                cycle_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("queue", hours_between("hour_local", "mark").alias("lag"))
        .agg(*build_sum_aggregates("received", "n_keys"))
    )
    return (
        lag_totals.withColumn(
            "lookback_hours", explode(lit(list(candidate_hours)).cast("array<bigint>"))
        )
        .withColumn("missed", expr("lag > lookback_hours"))
        .groupBy("queue", "lookback_hours")
        .agg(
            *build_sum_aggregates(
                "n_keys",
                n_missed="if(missed, n_keys, 0)",
                missed_received="if(missed, received, 0)",
            )
        )
        .withColumn("missed_pct", pct("n_missed", "n_keys"))
    )
