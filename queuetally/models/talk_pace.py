"""Estimate each agent's talk time, adjusted for the difficulty of the queues they serve.

The log of the mean talk time per agent-queue pair is modelled as a queue effect plus an agent effect,
fitted by least squares weighted by calls, with a ridge penalty on the agent effects. Given the queue
effects, each agent's effect has a closed form. Substituting it leaves a linear system with one unknown
per queue, so agent-level data is only aggregated in Spark and the driver solves for the queue effects.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, map_from_entries, struct

from queuetally.workspace import materialize


def compute_adjusted_talk_time(
    pair_totals_df: DataFrame, prior_calls: float = 20
) -> DataFrame:
    """Compute each agent's ``talk_factor`` from the output of ``agent_queue_totals``.

    A factor above 1 means slower than peers in the same queues. The ridge penalty acts like
    ``prior_calls`` calls at the baseline talk time, so agents with few calls are shrunk towards 1.
    """
    if prior_calls <= 0:
        raise ValueError(f"prior_calls must be positive, got {prior_calls}")
    pairs_df = materialize(
        pair_totals_df.filter("talk_s > 0")
        .withColumn("log_talk", expr("ln(talk_s / answered)"))
        .withColumn(
            "pull",
            col("answered")
            / (F.sum("answered").over(Window.partitionBy("agent")) + prior_calls),
        )
    )
    return (
        pairs_df.join(_solve_queue_effects(pairs_df), "queue")
        .groupBy("agent")
        .agg(
            expr("count(*) AS n_queues"),
            expr("sum(answered) AS answered"),
            expr("exp(sum(pull * (log_talk - effect))) AS talk_factor"),
        )
    )


def _solve_queue_effects(pairs_df: DataFrame) -> DataFrame:
    residuals = _compute_residual_talk(pairs_df)
    queues = residuals["queue"]
    rhs = residuals["total"].to_numpy()
    return _create_queue_df(
        pairs_df,
        queues,
        effect=np.linalg.solve(_build_system_matrix(pairs_df, queues), rhs),
    )


def _compute_residual_talk(pairs_df: DataFrame) -> pa.Table:
    """Return the system's right-hand side: weighted log talk time net of agent effects, sorted by queue."""
    agent_effect = F.sum(expr("pull * log_talk")).over(Window.partitionBy("agent"))
    residuals_df = pairs_df.withColumn(
        "rest", col("answered") * (col("log_talk") - agent_effect)
    )
    return (
        residuals_df.groupBy("queue")
        .agg(F.sum("rest").alias("total"))
        .toArrow()
        .sort_by("queue")
    )


def _build_system_matrix(pairs_df: DataFrame, queues: pa.ChunkedArray) -> np.ndarray:
    size = len(queues)
    weights = map_from_entries(
        collect_list(struct("place", "pull")).over(Window.partitionBy("agent"))
    )
    row = expr(
        f"transform(sequence(0L, {size - 1}), other -> double(other = place) - coalesce(pulls[other], 0))"
    )
    matrix_df = (
        pairs_df.join(
            _create_queue_df(pairs_df, queues, place=np.arange(size)), "queue"
        )
        .withColumn("pulls", weights)
        .groupBy("place")
        .agg(
            vector_to_array(
                Summarizer.sum(array_to_vector(row), expr("double(answered)"))
            ).alias("row")
        )
    )
    return np.array(matrix_df.toArrow().sort_by("place")["row"].to_pylist()).reshape(
        size, size
    )


def _create_queue_df(
    pairs_df: DataFrame, queues: pa.ChunkedArray, **columns: np.ndarray
) -> DataFrame:
    return pairs_df.sparkSession.createDataFrame(pa.table({"queue": queues, **columns}))
