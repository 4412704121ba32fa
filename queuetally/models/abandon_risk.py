"""Predict, before an hour starts, the probability that a queue's abandonment rate in that hour exceeds 10%."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, lit, log1p, weekday

from queuetally.functions.times import epoch_hours
from queuetally.reports.demand import HOURS_PER_WEEK

# Lookback window, in hours, for each pair of rolling features.
_LOOKBACK_HOURS = (1, 24, HOURS_PER_WEEK)
_CATEGORICAL_FEATURES = ["queue", "hour_of_day", "weekday"]
_NUMERIC_FEATURES = [
    f"{measure}_{lookback}h"
    for lookback in _LOOKBACK_HOURS
    for measure in ("log_calls", "log_abandoned")
]


def build_risk_examples(queue_hours: DataFrame) -> DataFrame:
    """Build examples labelled ``breached`` from the ``aggregate_queue_hours`` rows that have calls.

    Rolling features use earlier hours only.
    """
    queue_window = Window.partitionBy("queue").orderBy("hour_number")
    features = {"hour_of_day": hour("hour_local"), "weekday": weekday("hour_local")}
    for lookback in _LOOKBACK_HOURS:
        for measure, count_col in (
            ("log_calls", "received"),
            ("log_abandoned", "abandoned"),
        ):
            rolling_sum = F.sum(count_col).over(
                queue_window.rangeBetween(-lookback, -1)
            )
            features[f"{measure}_{lookback}h"] = log1p(greatest(rolling_sum, lit(0)))
    return (
        queue_hours.withColumn("hour_number", epoch_hours("hour_local"))
        .withColumns(features)
        .filter("received > 0")
        .selectExpr(
            "hour_local",
            "received",
            "abandoned * 10 > received AS breached",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
        )
    )


def train_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Feature hashing keeps the model size fixed and lets it score unseen queues."""
    # Add one featureless example per class so the fit is defined even for empty or single-class training data.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS breached"
    )
    labelled = examples.unionByName(
        dummy_examples, allowMissingColumns=True
    ).selectExpr("*", "double(breached) AS label")
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=2**13,
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score each example with ``risk``, its predicted breach probability."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(examples).select(
        "queue", "hour_local", "received", "breached", risk
    )


def evaluate_risk_model(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return the mean squared error of the model and of a baseline that always predicts the training breach rate."""
    return scored.withColumn(
        "usual", training.selectExpr("avg(double(breached))").scalar()
    ).selectExpr(
        "avg(pow(risk - double(breached), 2)) AS model",
        "avg(pow(usual - double(breached), 2)) AS baseline",
    )
