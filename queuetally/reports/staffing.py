"""Staffing reports: agent overlap between queues, staffing pools and required headcount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, posexplode, sort_array

from queuetally.functions.erlang import erlang_c_staffing
from queuetally.functions.kpis import build_sum_aggregates
from queuetally.functions.times import HOUR_S
from queuetally.operators.components import connected_components
from queuetally.operators.filters import filter_valid_summary_rows
from queuetally.operators.rollup import prepare_logged_in_activity
from queuetally.reports.demand import aggregate_queue_hours
from queuetally.settings import DEFAULT_ZONE
from queuetally.workspace import materialize, materialize_in_memory


def queue_agent_overlap(stats_df: DataFrame) -> DataFrame:
    """Count the agents shared by each overlapping queue pair, and the half hours in which they served both.

    Agents and their half-hour slots are pre-aggregated by the set of queues served. Each distinct
    set is then exploded into queue pairs only once, regardless of how many agents share it.
    """
    activity_df = prepare_logged_in_activity(stats_df, "UTC")

    def collect_queue_sets(*group_cols: str) -> DataFrame:
        return activity_df.groupBy(*group_cols).agg(
            sort_array(collect_set("queue")).alias("queues")
        )

    queue_set_counts_df = materialize(
        collect_queue_sets("agent")
        .selectExpr("queues", "1 AS n_agents", "0 AS n_slots")
        .union(collect_queue_sets("agent", "slot_local").selectExpr("queues", "0", "1"))
        .groupBy("queues")
        .agg(*build_sum_aggregates("n_agents", "n_slots"))
    )
    exploded_df = queue_set_counts_df.select(
        "*", posexplode("queues").alias("place", "queue_a")
    )
    queue_sizes_df = materialize_in_memory(
        exploded_df.groupBy("queue_a").agg(*build_sum_aggregates("n_agents"))
    )
    return (
        exploded_df.withColumn(
            "queue_b", expr("explode(slice(queues, place + 2, size(queues)))")
        )
        .groupBy("queue_a", "queue_b")
        .agg(*build_sum_aggregates(n_shared="n_agents", n_shared_slots="n_slots"))
        .join(queue_sizes_df.toDF("queue_a", "size_a"), "queue_a")
        .join(queue_sizes_df.toDF("queue_b", "size_b"), "queue_b")
        .selectExpr(
            "queue_a",
            "queue_b",
            "n_shared",
            "n_shared / (size_a + size_b - n_shared) AS jaccard",
            "n_shared_slots",
        )
    )


def staffing_pools(stats_df: DataFrame) -> DataFrame:
    """Group agents and queues into pools that share staff, directly or transitively.

    Each agent contributes only an edge from each of their queues to their first queue by name. Connected
    components therefore runs on queues alone, and its iteration count does not grow with the number of agents.
    """
    agent_queues_df = materialize(
        filter_valid_summary_rows(stats_df)
        .filter("n_answered > 0")
        .select("agent", "queue")
        .distinct()
        .withColumn("first_queue", F.min("queue").over(Window.partitionBy("agent")))
    )
    components_df = connected_components(agent_queues_df.select("queue", "first_queue"))
    queues_df = agent_queues_df.selectExpr(
        "'queue' AS kind", "queue AS member", "queue AS node"
    ).distinct()
    members_df = (
        queues_df.union(
            agent_queues_df.filter("queue = first_queue").selectExpr(
                "'agent'", "agent", "queue"
            )
        )
        .join(components_df, "node", "left")
        .selectExpr("kind", "member", "coalesce(root, node) AS pool")
    )
    pool_sizes_df = members_df.groupBy("pool").agg(
        expr("count_if(kind = 'queue') AS n_queues"),
        expr("count_if(kind = 'agent') AS n_agents"),
    )
    return members_df.join(materialize_in_memory(pool_sizes_df), "pool").select(
        "kind", "member", "pool", "n_queues", "n_agents"
    )


def required_staffing(
    stats_df: DataFrame,
    zone: str = DEFAULT_ZONE,
    target_level: float = 0.8,
    target_wait_s: float = 20,
) -> DataFrame:
    """Return the Erlang C headcount for the target service level and the actual headcount, per queue and hour."""
    return (
        aggregate_queue_hours(stats_df, zone)
        .filter("answered > 0 AND t_talk > 0 AND received > 0")
        .withColumn("handle_s", expr("t_talk / answered"))
        .withColumn("offered_load", expr(f"received * handle_s / {HOUR_S}"))
        .withColumn(
            "needed",
            erlang_c_staffing("offered_load", "handle_s", target_level, target_wait_s),
        )
        .selectExpr(
            "queue",
            "hour_local",
            "received",
            "offered_load",
            "needed.agents AS required_agents",
            "needed.level AS service_level",
            f"t_logged_in / {HOUR_S} AS logged_in_agents",
        )
    )
