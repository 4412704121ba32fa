"""Detect new agents in a batch and update the agent registry. Id matching is exact and case-sensitive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, expr, lit

from queuetally.functions.text import is_present, strip_id
from queuetally.operators.ranking import with_position


def parse_agent_registry(lines_df: DataFrame) -> DataFrame:
    """Parse raw registry lines into stripped, non-blank agent ids. Duplicates are kept."""
    return lines_df.select(strip_id("agent").alias("agent")).filter("agent != ''")


def with_registered_flag(
    df: DataFrame, agents_df: DataFrame, flag_col: str = "registered"
) -> DataFrame:
    """Add a boolean column indicating whether the row's agent is in ``agents_df``."""
    registered_df = agents_df.select("agent").distinct().withColumn(flag_col, lit(True))
    return df.join(registered_df, "agent", "left").fillna(False, subset=[flag_col])


def aggregate_agent_hours(batch_df: DataFrame) -> DataFrame:
    """Return the first hour, last hour and hour count per queue and agent in a batch of hourly rows."""
    return (
        batch_df.filter(is_present("agent"))
        .groupBy("queue", "agent")
        .agg(
            F.min("hour_local").alias("first_hour_local"),
            F.max("hour_local").alias("last_hour_local"),
            count("*").alias("n_hours"),
        )
    )


def agents_per_queue(batch_df: DataFrame) -> DataFrame:
    """Return each queue's agents, numbered in order of first appearance, with the queue's agent count."""
    hours_df = aggregate_agent_hours(batch_df).drop("last_hour_local")
    ranked_df = with_position(
        hours_df,
        ["first_hour_local", "agent"],
        within=["queue"],
        size_column="n_agents",
    )
    return ranked_df.select(
        "queue", "agent", "first_hour_local", "n_hours", "position", "n_agents"
    )


def detect_new_agents(observed_df: DataFrame, known: DataFrame) -> DataFrame:
    """Return the rows of ``observed_df`` whose agent is not in ``known``."""
    return observed_df.join(known.select("agent"), "agent", "left_anti").select(
        *observed_df.columns
    )


def first_sighting(new_agents_df: DataFrame, queues: DataFrame) -> DataFrame:
    """Add ``queue_ord`` and ``triggers_backfill``, which is true for the first queue each agent appears in.

    The input has one row per queue and agent, so window partition size is bounded by the number of queues.
    """
    first_queue_ord = F.min("queue_ord").over(Window.partitionBy("agent"))
    joined_df = new_agents_df.join(queues.select("queue", "queue_ord"), "queue")
    return joined_df.withColumn(
        "triggers_backfill", col("queue_ord") == first_queue_ord
    )


def extend_registry(known: DataFrame, new_agents_df: DataFrame) -> DataFrame:
    """Append the distinct new agents to the registry, flagged ``added``. Existing entries are never removed."""
    added_df = new_agents_df.selectExpr("agent", "true AS added").distinct()
    return known.selectExpr("agent", "false AS added").unionByName(added_df)


def sort_registry(registry_df: DataFrame) -> DataFrame:
    """Sort registry entries in code-point order, so upper case comes before lower case."""
    return registry_df.orderBy("agent")


def flag_new_agent_alerts(
    batch_df: DataFrame, known: DataFrame, detections_df: DataFrame, queues: DataFrame
) -> DataFrame:
    """Return an ``alerted`` flag for each queue and agent in the batch.

    An unregistered agent triggers an alert unless the probe of an earlier queue already detected them.
    Agents found only in backfilled history are in no probe, so they trigger an alert in every queue
    they appear in.
    """
    first_detection_df = detections_df.groupBy("agent").agg(
        F.min("queue_ord").alias("announced_in")
    )
    return (
        with_registered_flag(aggregate_agent_hours(batch_df), known)
        .join(first_detection_df, "agent", "left")
        .join(queues.select("queue", "queue_ord"), "queue")
        .selectExpr(
            "queue",
            "agent",
            "NOT registered AND coalesce(announced_in >= queue_ord, true) AS alerted",
        )
    )


def new_agent_alerts(flagged_df: DataFrame) -> DataFrame:
    """Aggregate ``flag_new_agent_alerts`` output into one message per queue with the new agents' count and ids.

    Only the alerted ids are collected into the message. For very large numbers of new agents, use the
    rows from ``flag_new_agent_alerts`` directly.
    """
    return (
        flagged_df.groupBy("queue")
        .agg(
            count_if("alerted").alias("n_new"),
            expr(
                "array_join(sort_array(collect_list(if(alerted, agent, NULL))), ',') AS agents"
            ),
        )
        .selectExpr(
            "queue",
            "if(n_new = 0, 'all_known', 'new_agents') AS status",
            "n_new",
            "agents",
        )
    )


def watchlist_presence(hours_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Report whether each watchlist agent is present in each queue of ``hours_df`` (from ``aggregate_agent_hours``).

    The result has one row per queue and watchlist agent by definition. Only the loaded queue names are
    collected into an array and exploded per agent, so the watchlist can be arbitrarily large.
    """
    loaded_queues = hours_df.agg(collect_set("queue")).scalar()
    expected_df = (
        watchlist_df.select("agent").distinct().withColumn("queues", loaded_queues)
    )
    return (
        expected_df.select(explode("queues").alias("queue"), "agent")
        .join(
            hours_df.join(watchlist_df, "agent", "left_semi"),
            ["queue", "agent"],
            "left",
        )
        .fillna(0, subset=["n_hours"])
        .selectExpr(
            "queue", "agent", "n_hours > 0 AS present", "n_hours", "last_hour_local"
        )
    )
