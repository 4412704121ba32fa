"""Checks that compare the registry and the allowlist with the agents found in the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, isnull, lower, when

from queuetally.functions.arithmetic import pct
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.text import strip_id
from queuetally.operators.agents import with_registered_flag
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.rollup import prepare_activity
from queuetally.settings import DEFAULT_ZONE
from queuetally.workspace import materialize


def agent_id_variants(stats: DataFrame, registry: DataFrame) -> DataFrame:
    """Find agent IDs that differ only in case or padding.

    These variants split one agent's KPIs across several IDs and trigger unnecessary backfills.
    """
    spelling_counts = materialize(
        filter_valid_summary_rows(stats)
        .groupBy("agent")
        .agg(count("*").alias("n_rows"))
        .withColumn("normal_id", lower(strip_id("agent")))
    )
    ids_with_variants = (
        spelling_counts.groupBy("normal_id")
        .agg(
            expr("count(*) AS n_spellings"),
            expr("min_by(agent, struct(-n_rows, agent)) AS main_spelling"),
        )
        .filter("n_spellings > 1")
    )
    variants = with_registered_flag(
        spelling_counts.join(ids_with_variants, "normal_id"), registry
    )
    return variants.select(
        "agent", "normal_id", "n_rows", "main_spelling", "registered"
    )


def allowlist_coverage(
    stats: DataFrame, allowlist: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count the agents and calls that an allowlist load excludes, per day and queue."""
    agent_days = (
        prepare_activity(stats, zone)
        .groupBy("date_local", "queue", "agent")
        .agg(*build_sum_aggregates("received"))
    )
    return (
        with_registered_flag(agent_days, allowlist, "listed")
        .groupBy("date_local", "queue")
        .agg(
            expr("count(*) AS n_agents"),
            expr("count_if(NOT listed) AS n_unlisted"),
            *build_sum_aggregates(
                "received", unlisted_received="if(listed, 0, received)"
            ),
        )
        .withColumn("unlisted_pct", pct("unlisted_received", "received"))
    )


def registry_activity(
    stats: DataFrame,
    registry: DataFrame,
    zone: str = DEFAULT_ZONE,
    dormant_after_days: int = 14,
) -> DataFrame:
    """Classify each agent in the registry or source as ``active``, ``dormant``, ``never_seen`` or ``unregistered``."""
    agent_activity = materialize(
        prepare_activity(stats, zone)
        .select("agent", "date_local", "queue")
        .distinct()
        .groupBy("agent")
        .agg(
            expr("min(date_local) AS first_date"),
            expr("max(date_local) AS last_date"),
            expr("count(DISTINCT date_local) AS n_days"),
            expr("count(DISTINCT queue) AS n_queues"),
        )
    )
    idle_days = datediff(agent_activity.agg(F.max("last_date")).scalar(), "last_date")
    status = (
        when(isnull("registered"), "unregistered")
        .when(isnull("last_date"), "never_seen")
        .when(idle_days > dormant_after_days, "dormant")
        .otherwise("active")
    )
    return (
        agent_activity.join(
            registry.selectExpr("agent", "true AS registered").distinct(),
            "agent",
            "full",
        )
        .select(
            "agent",
            status.alias("status"),
            "first_date",
            "last_date",
            "n_days",
            "n_queues",
        )
        .fillna(0)
    )
