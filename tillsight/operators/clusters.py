"""K-means customer clustering, for comparison with the rule-based segments.

Centroids are initialised from the segment means, which MLlib's DataFrame k-means does not support.
This needs no random seed and guarantees clusters at least as compact as the segments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.segments import RFM_METRICS, SEGMENT_DESCRIPTIONS
from tillsight.sources.storage import materialize

N_CLUSTERS = len(SEGMENT_DESCRIPTIONS)

Point = tuple[float, ...]

# Round centroids so that floating-point summation order cannot affect the clustering.
_CENTRE_DIGITS = 10
_FLOAT_EPSILON = 1e-12


def customer_clusters(customers: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Assign each scored customer a ``cluster``, with its ``centre`` and their ``distance`` from it.

    Each iteration is one aggregation returning up to ten rows. The algorithm converges when every
    centroid is within ``tolerance`` standard deviations of its cluster's mean. While there are fewer
    than ten clusters, the customer farthest from their centroid seeds a new one.
    """
    points = materialize(_standardise_features(customers))
    centroids = list(_compute_centroids(points, "segment").values()) or [
        (0.0,) * len(RFM_METRICS)
    ]
    while True:
        assignments = _assign_clusters(points, centroids)
        means = _compute_centroids(assignments, "cluster")
        new_seeds = (
            _farthest_point(assignments, tolerance) if len(means) < N_CLUSTERS else []
        )
        converged = all(
            math.dist(centroids[cluster_id], mean) <= tolerance
            for cluster_id, mean in means.items()
        )
        if converged and not new_seeds:
            break
        centroids = [*means.values(), *new_seeds]
    centroid = F.lit([list(point) for point in centroids])[F.col("cluster")].alias(
        "centre"
    )
    return assignments.select("customer_id", "segment", "cluster", centroid, "distance")


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Log-transform each RFM metric and convert it to a z-score, or to 0 if it is constant."""
    features = customers.select(
        "customer_id", "segment", *(F.log1p(m).alias(m) for m in RFM_METRICS)
    )
    moments = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in RFM_METRICS)
    ).first()
    for name, (mean, stddev) in zip(RFM_METRICS, moments):
        has_variance = stddev is not None and stddev > _FLOAT_EPSILON
        features = features.withColumn(
            name, (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return features


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    def squared_distance(centroid: Point) -> str:
        diffs = (
            f"({name} - {value:.17e})" for name, value in zip(RFM_METRICS, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    squared_distances = F.expr(f"array({', '.join(map(squared_distance, centroids))})")
    min_squared_distance = F.array_min("squares")
    return points.withColumn("squares", squared_distances).withColumns(
        {
            "cluster": F.array_position("squares", min_squared_distance).cast("int")
            - 1,
            "distance": F.sqrt(min_squared_distance),
        }
    )


def _compute_centroids(points: DataFrame, group_col: str) -> dict:
    rows = (
        points.groupBy(group_col).agg(*(F.avg(name) for name in RFM_METRICS)).collect()
    )
    return {
        key: tuple(round(x, _CENTRE_DIGITS) for x in mean)
        for key, *mean in sorted(rows)
    }


def _farthest_point(assignments: DataFrame, tolerance: float) -> list[Point]:
    candidates = assignments.filter(F.col("distance") > tolerance).orderBy(
        F.desc("distance"), *RFM_METRICS
    )
    return [tuple(row) for row in candidates.select(*RFM_METRICS).take(1)]
