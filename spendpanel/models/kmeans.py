"""Deterministic k-means: the result is independent of row order and partitioning.

MLlib's ``KMeans`` seeds its initialisation per partition, so repartitioning changes the clusters.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    min_by,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

log = logging.getLogger(__name__)

MAX_STEPS = 100
# The algorithm has converged when an iteration reassigns at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.01


def assign_clusters(points_df: DataFrame, features: Sequence[str], k: int) -> Column:
    """Run Lloyd's algorithm on materialised points and return each row's zero-based cluster label.

    All ``k`` clusters are used unless there are fewer than ``k`` distinct points.
    """
    centroids = _seeds(points_df, features, k)
    if len(centroids) < 2:
        return lit(0)
    prev_label = lit(-1)
    for _ in range(MAX_STEPS):
        label = _nearest_centre(features, centroids)
        clusters = (
            points_df.groupBy(label.alias("label"))
            .agg(
                count("*").alias("size"),
                count_if(label != prev_label).alias("joined"),
                array(*map(avg, features)).alias("mean"),
            )
            .collect()
        )
        empty_labels = set(range(len(centroids))) - {row.label for row in clusters}
        if empty_labels:
            centroids[min(empty_labels)], prev_label = _farthest_point(
                points_df, features, centroids
            ), lit(-1)
            continue
        reassigned_ratio = sum(row.joined for row in clusters) / sum(
            row.size for row in clusters
        )
        if reassigned_ratio <= CONVERGENCE_TOLERANCE:
            return prev_label
        centroids = np.array([row.mean for row in sorted(clusters)])
        prev_label = label
    log.warning("k-means has not settled after %d steps", MAX_STEPS)
    return _nearest_centre(features, centroids)


def _seeds(points_df: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Initialise centroids with k-means++ (Arthur and Vassilvitskii, 2007), one pass per centroid.

    Each distinct point gets an exponential sampling key derived from its hash, divided by its
    squared distance to the nearest existing centroid. Taking the minimum key samples a point with
    probability proportional to that squared distance.
    """
    # Round before hashing, because the low-order bits of floating-point sums vary between runs.
    rounded_df = points_df.select(*(F.round(name, 9).alias(name) for name in features))
    centroids: list[list[float]] = []
    for i in range(k):
        uniform = (shiftrightunsigned(xxhash64(lit(i), *features), 12) + 0.5) / 2**52
        weight = (
            array_min(_squared_distances(features, np.array(centroids)))
            if centroids
            else lit(1)
        )
        sampling_key = try_divide(-F.log(uniform), weight)
        [centroid] = rounded_df.agg(min_by(array(*features), sampling_key)).first()
        if centroid is None:
            break
        centroids.append(centroid)
    return np.array(centroids)


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = []
    for centroid in centroids.tolist():
        diffs = (
            f"(`{name}` - {value!r}D)"
            for name, value in zip(features, centroid, strict=True)
        )
        distances.append(expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))
    return array(*distances)


def _nearest_centre(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _farthest_point(
    points_df: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> list[float]:
    distance = array_min(_squared_distances(features, centroids))
    return list(points_df.orderBy(distance.desc(), *features).select(*features).first())
