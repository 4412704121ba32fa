"""Deterministic k-means whose result does not depend on how the input is partitioned.

Random draws come from hashes of the point ids, and sums use decimals so that they are order-independent.
Multiple initialisations share each pass over the data, and the one with the lowest inertia is returned.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

Centroids = list[list[float]]


def fit_centroids(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    seed: int,
    n_starts: int = 4,
    max_iter: int = 100,
) -> Centroids:
    """Fit centroids with k-means++ initialisation, then Lloyd's algorithm until convergence or ``max_iter``.

    Returns fewer than ``k`` centroids if there are fewer than ``k`` distinct points.
    """
    starts_expr = f"explode(sequence(0, {n_starts - 1})) AS start"
    points = df.selectExpr(
        f"{id_column} AS id", f"array({', '.join(features)}) AS point", starts_expr
    )
    centroids = [[] for _ in range(n_starts)]
    for draw in range(k):
        # Weighted sampling: the smallest exponential key selects a point in proportion to its squared distance.
        sampling_key = f"-ln((shiftrightunsigned(xxhash64(id, start, {draw}, {seed}), 12) + 0.5) / {2**52}) / rate"
        weighted = _assign_nearest_centroid(
            points, centroids, len(features)
        ).withColumn("rate", expr("coalesce(distance, 1)"))
        sampled = (
            weighted.filter("rate > 0")
            .groupBy("start")
            .agg(expr(f"min_by(point, struct({sampling_key}, id))"))
        )
        for start, point in sampled.collect():
            centroids[start].append(point)

    mean_exprs = ", ".join(
        f"double(avg(CAST(point[{dim}] AS DECIMAL(34, 12))))"
        for dim in range(len(features))
    )
    aggregations = [
        expr(f"array({mean_exprs})"),
        expr("sum(CAST(least(distance, 1e15) AS DECIMAL(28, 12)))"),
    ]
    for _ in range(max_iter):
        clusters = (
            _assign_nearest_centroid(points, centroids, len(features))
            .groupBy("start", "number")
            .agg(*aggregations)
        )
        previous, centroids, inertias = (
            centroids,
            [list(start_centroids) for start_centroids in centroids],
            [0] * n_starts,
        )
        for start, cluster_id, mean, inertia in clusters.collect():
            centroids[start][cluster_id] = mean
            inertias[start] += inertia
        best = inertias.index(min(inertias))
        if centroids[best] == previous[best]:
            break
    return centroids[best]


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[Centroids], n_dims: int
) -> DataFrame:
    """Add the index (``number``) and squared ``distance`` of the nearest centroid in each point's ``start``.

    Both are null if that initialisation has no centroids yet.
    """
    candidates = from_json(lit(json.dumps(centroids)), "array<array<array<double>>>")[
        col("start")
    ]
    distance = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in range(n_dims)
    )
    nearest = expr(
        f"array_min(transform(options, (centre, at) -> struct({distance} AS distance, at AS number)))"
    )
    return (
        points.withColumn("options", candidates)
        .withColumn("nearest", nearest)
        .select(*points.columns, "nearest.*")
    )
