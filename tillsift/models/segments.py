"""Cluster stores by their rates of late, invalid and replayed rows using k-means.

Cluster assignment and averaging run in Spark; only the centroids are collected. The `pyspark.ml` k-means is not used
because it does not accept initial centroids and may return fewer clusters than requested.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import Groups, group_sum, running_sum
from tillsift.operators.monitoring import quality_counts
from tillsift.operators.silver import judge
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import KEY

FEATURE_COLUMNS = ("late_share", "invalid_share", "replay_share")

Centroids = list[tuple[float, ...]]

_POINT_SQL = f"struct({', '.join(FEATURE_COLUMNS)})"
_CENTROID_SQL = f"struct({', '.join(f'avg({feature})' for feature in FEATURE_COLUMNS)})"


def store_quality_segments(
    bronze: DataFrame, stores: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the three fault rates and the segment of each store in `stores` that has bronze rows."""
    return segment_stores(compute_store_fault_rates(bronze, stores, policy))


def compute_store_fault_rates(
    bronze: DataFrame, stores: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rates of late, invalid and duplicate-id rows for each store in `stores` that has bronze rows."""
    return (
        judge(bronze, policy)
        .groupBy("store_id")
        .agg(*quality_counts(), F.count_distinct(KEY).alias("ids"))
        .join(stores, "store_id", "left_semi")
        .selectExpr(
            "store_id",
            "late_rows / total_rows AS late_share",
            "invalid_rows / total_rows AS invalid_share",
            "1 - ids / total_rows AS replay_share",
        )
    )


def segment_stores(fault_rates: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add `segment`, numbered from 1 by increasing lateness, to the output of `compute_store_fault_rates`.

    Runs k-means from two initializations at once, lateness quantiles and the most extreme stores, and keeps the
    lower-cost result. The result is therefore never worse than simply bucketing stores by lateness.
    """
    points = checkpoint(fault_rates)
    quantile_centroids = _init_quantile_centroids(points, num_segments)
    if not quantile_centroids:
        return points.withColumn("segment", F.lit(1))
    trials = [quantile_centroids, _init_extreme_centroids(points)[:num_segments]]
    while True:
        clusters_by_trial = _summarize_clusters(points, trials)
        updated_trials = [
            _update_centroids(clusters, num_segments) for clusters in clusters_by_trial
        ]
        if all(map(_has_converged, trials, updated_trials)):
            break
        trials = updated_trials
    costs = [
        sum(cluster.cost for cluster in clusters) for clusters in clusters_by_trial
    ]
    best_centroids = sorted(trials[costs.index(min(costs))])
    return _assign_clusters(points, [best_centroids]).selectExpr(
        *points.columns, "nearest.number + 1 AS segment"
    )


def _init_quantile_centroids(points: DataFrame, num_buckets: int) -> Centroids:
    """Return the means of equal-sized buckets of stores ordered by lateness; the first buckets take any remainder."""
    one = F.lit(1)
    ranked = Groups.of(points.withColumn("chain", one), "chain").with_scans(
        ["late_share", "store_id"], rank=running_sum(one), stores=group_sum(one)
    )
    bucket_size = f"(stores div {num_buckets})"
    bucket = f"greatest((rank - 1) div ({bucket_size} + 1), (rank - 1 - stores % {num_buckets}) div nullif({bucket_size}, 0))"
    return sorted(
        tuple(row.mean)
        for row in ranked.groupBy(F.expr(bucket))
        .agg(F.expr(f"{_CENTROID_SQL} AS mean"))
        .collect()
    )


def _init_extreme_centroids(points: DataFrame) -> Centroids:
    """Return centroids at the store with the lowest total fault rate and at the worst store for each feature."""
    metrics = [f"-({' + '.join(FEATURE_COLUMNS)})", *FEATURE_COLUMNS]
    extremes = points.selectExpr(
        *(f"max(struct({metric}, {_POINT_SQL} AS point)).point" for metric in metrics)
    )
    return [tuple(point) for point in extremes.first()]


def _assign_clusters(points: DataFrame, trials: list[Centroids]) -> DataFrame:
    """Return one row per point and `trial`, with the index of and squared distance to its `nearest` centroid."""
    centroids_json = repr(
        [[list(centroid) for centroid in centroids] for centroids in trials]
    )
    distance = " + ".join(
        f"pow({feature} - centre[{axis}], 2)"
        for axis, feature in enumerate(FEATURE_COLUMNS)
    )
    nearest = f"array_min(transform(centres, (centre, number) -> struct({distance} AS distance, number AS number)))"
    return points.selectExpr(
        "*",
        f"posexplode(from_json('{centroids_json}', 'array<array<array<double>>>')) AS (trial, centres)",
    ).withColumn("nearest", F.expr(nearest))


def _summarize_clusters(points: DataFrame, trials: list[Centroids]) -> list[list[Row]]:
    """Return the mean, cost and farthest point of each non-empty cluster, grouped by trial."""
    rows = (
        _assign_clusters(points, trials)
        .groupBy("trial", "nearest.number")
        .agg(
            F.expr(f"{_CENTROID_SQL} AS mean"),
            F.expr("sum(nearest.distance) AS cost"),
            F.expr(f"max(struct(nearest.distance, {_POINT_SQL} AS point)) AS farthest"),
        )
        .collect()
    )
    return [
        sorted(row for row in rows if row.trial == trial)
        for trial in range(len(trials))
    ]


def _update_centroids(clusters: list[Row], num_clusters: int) -> Centroids:
    """Return the cluster means. If there are too few, seed a new cluster at the point farthest from its centroid."""
    centroids = [tuple(cluster.mean) for cluster in clusters]
    farthest = tuple(max(cluster.farthest for cluster in clusters).point)
    if len(centroids) < num_clusters and not any(
        _has_converged([farthest], [centroid]) for centroid in centroids
    ):
        centroids.append(farthest)
    return centroids


def _has_converged(old: Centroids, new: Centroids) -> bool:
    return len(old) == len(new) and all(
        math.dist(before, after) < 1e-12 for before, after in zip(old, new)
    )
