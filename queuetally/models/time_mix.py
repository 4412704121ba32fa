"""Clustering and anomaly detection on how agents divide their logged-in time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from queuetally.models.kmeans import fit_centroids
from queuetally.operators.rollup import prepare_logged_in_activity
from queuetally.settings import DEFAULT_ZONE

_SECONDS_BY_SHARE = {
    "available_share": "t_available",
    "talk_share": "t_on_acd + t_on_other_acd",
    "dnd_share": "t_dnd",
    "acw_share": "t_acw",
    "non_queue_share": "t_on_non_acd",
}
SHARE_COLUMNS = list(_SECONDS_BY_SHARE)

# Added to each variance to keep the covariance matrix invertible when a share is constant.
_VARIANCE_FLOOR = 1e-6
# About one day in a thousand would score above this if the five shares were normally distributed.
ANOMALY_THRESHOLD = 20.5


def compute_time_shares(
    stats_df: DataFrame, *group_cols: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the five shares of logged-in time across all queues, grouped by ``group_cols``."""
    shares = [
        expr(f"sum({seconds}) / sum(t_logged_in) AS {name}")
        for name, seconds in _SECONDS_BY_SHARE.items()
    ]
    return prepare_logged_in_activity(stats_df, zone).groupBy(*group_cols).agg(*shares)


def train_profiles(
    agents_df: DataFrame, n_profiles: int = 4, seed: int = 1
) -> DataFrame:
    """Fit k-means to the agents' shares and return the centroids as ``(profile, centre)``, least idle first.

    If there are at most ``n_profiles`` distinct share vectors, each becomes its own profile.
    """
    centroids = fit_centroids(agents_df, "agent", SHARE_COLUMNS, n_profiles, seed)
    columns = {
        "profile": pa.array(range(len(centroids)), pa.int32()),
        "centre": pa.array(sorted(centroids), pa.list_(pa.float64())),
    }
    return agents_df.sparkSession.createDataFrame(pa.table(columns))


def assign_profiles(agents_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the ``profile`` whose centroid is nearest to each agent's shares."""
    distance = " + ".join(
        f"pow({share} - option.centre[{i}], 2)" for i, share in enumerate(SHARE_COLUMNS)
    )
    nearest = f"array_min(transform(options, option -> struct({distance} AS distance, option.profile AS profile)))"
    centroids = centroids_df.agg(collect_list(struct("profile", "centre"))).scalar()
    return agents_df.withColumn("options", centroids).selectExpr(
        *agents_df.columns, f"{nearest}.profile AS profile"
    )


def fit_baseline_mix(days_df: DataFrame) -> DataFrame:
    """Return one row with the ``mean`` and population ``covariance`` of the shares, computed in a single pass."""

    def build_covariance_row(share: str) -> str:
        cells = (
            f"covar_pop({share}, {other}) + {_VARIANCE_FLOOR if other == share else 0}"
            for other in SHARE_COLUMNS
        )
        return f"array({', '.join(cells)})"

    return days_df.selectExpr(
        f"array({', '.join(f'avg({share})' for share in SHARE_COLUMNS)}) AS mean",
        f"array({', '.join(map(build_covariance_row, SHARE_COLUMNS))}) AS covariance",
    )


def score_days(
    days_df: DataFrame, baseline_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add each day's squared Mahalanobis distance from the baseline; null if the baseline was fitted on no rows."""
    mean, covariance = baseline_df.select("mean", "covariance").first()
    score = "double(NULL)"
    if None not in mean:
        deviations = [
            f"({share} - {share_mean!r}D)"
            for share, share_mean in zip(SHARE_COLUMNS, mean, strict=True)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
        components = (
            " + ".join(map("{!r}D * {}".format, weights, deviations))
            for weights in whitening
        )
        score = " + ".join(f"pow({component}, 2)" for component in components)
    return days_df.withColumn("score", expr(score)).withColumn(
        "unusual", col("score") > threshold
    )
