"""Behavioural segmentation of the user dimension using k-means.

Centroids are initialized from equal-sized activity groups rather than randomly as in MLlib. The result is
therefore deterministic, and its within-cluster variance is never higher than that of the initial split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import checkpoint_to_scratch

MEASURES = ("n_events", "n_completed_orders", "lifetime_revenue")

Centroids = list[list[float]]

_AXES = [f"axis_{i}" for i in range(len(MEASURES))]
# K-means has converged once at most this fraction of users is closer to another segment's centroid.
_SETTLED_SHARE = 0.005
_MAX_ITERATIONS = 300


def segment_users(dim_users: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster users by their log-transformed, standardized measures. Segment 0 has the fewest events."""
    users = _standardize_features(dim_users)
    # Many users have identical features, so cluster the distinct points, weighted by user count.
    points = checkpoint_to_scratch(users.groupBy(*_AXES).count())
    centroids = _run_kmeans(points, _init_centroids_by_activity(users, n_segments))
    return _assign_nearest_centroid(users, centroids, "segment").select(
        "user_id", *MEASURES, "segment"
    )


def _standardize_features(dim_users: DataFrame) -> DataFrame:
    log_exprs = (
        f"log1p(greatest(double({name}), 0d)) as {axis}"
        for name, axis in zip(MEASURES, _AXES)
    )
    users = checkpoint_to_scratch(
        dim_users.selectExpr("user_id", *MEASURES, *log_exprs)
    )
    feature_stats = users.agg(
        *(F.struct(F.avg(axis), F.stddev_pop(axis)) for axis in _AXES)
    ).first()
    return users.withColumns(
        {
            axis: (F.col(axis) - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in zip(_AXES, feature_stats)
        }
    )


def _init_centroids_by_activity(users: DataFrame, n_groups: int) -> Centroids:
    by_activity = OrderedGroups.in_ranges(
        users.select("n_events", "user_id", *_AXES), [], ["n_events", "user_id"]
    )
    ranked = by_activity.running_sums(
        {"rank": F.lit(1).cast("long")}, totals={"n": "rank"}
    )
    # Match ntile semantics: the first n % n_groups groups get one extra user.
    size_sql = f"(n div {n_groups})"
    group_sql = f"greatest((rank - 1) div ({size_sql} + 1), (rank - 1 - n % {n_groups}) div greatest({size_sql}, 1))"
    means = ranked.groupBy(F.expr(group_sql)).agg(
        F.array(*map(F.avg, _AXES)).alias("mean")
    )
    return sorted(row.mean for row in means.collect())


def _run_kmeans(points: DataFrame, centroids: Centroids) -> Centroids:
    """Run weighted k-means until the assignments converge. Each iteration collects one row per centroid."""
    previous_centroids: Centroids = []
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_nearest_centroid(
            _assign_nearest_centroid(points, previous_centroids, "earlier_segment"),
            centroids,
            "segment",
        )
        cluster_stats = assigned.groupBy("segment").agg(
            F.array(
                *(F.expr(f"sum(count * {axis}) / sum(count)") for axis in _AXES)
            ).alias("mean"),
            F.expr("sum(count) as n_users"),
            F.expr("sum(if(segment = earlier_segment, 0, count)) as n_moved"),
        )
        clusters = cluster_stats.collect()
        means = [cluster.mean for cluster in clusters]
        if len(means) < len(centroids):
            previous_centroids = []
            centroids = sorted(
                means + _find_farthest_points(points, means, len(centroids))
            )
        elif sum(cluster.n_moved for cluster in clusters) <= _SETTLED_SHARE * sum(
            cluster.n_users for cluster in clusters
        ):
            return previous_centroids
        else:
            previous_centroids = centroids
            centroids = sorted(means)
    raise RuntimeError(
        f"The segments have not settled after {_MAX_ITERATIONS} iterations"
    )


def _find_farthest_points(
    points: DataFrame, centroids: Centroids, n_segments: int
) -> Centroids:
    """Return the farthest points to reseed empty clusters, provided there are more distinct points than centroids."""
    farthest = (
        _assign_nearest_centroid(points, centroids, "segment")
        .orderBy(F.desc("distance"))
        .select(*_AXES)
        .take(n_segments)
    )
    return [list(point) for point in farthest[: len(farthest) - len(centroids)]]


def _assign_nearest_centroid(
    df: DataFrame, centroids: Centroids, name: str
) -> DataFrame:
    """Add the index of each row's nearest centroid as column ``name``, along with its squared ``distance``."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - {coordinate!r}d, 2)"
            for axis, coordinate in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    with_distances = df.withColumn(
        "distances",
        F.expr(f"cast(array({', '.join(distance_exprs)}) as array<double>)"),
    )
    min_distance = F.array_min("distances")
    return with_distances.withColumns(
        {
            name: (F.array_position("distances", min_distance) - 1).cast("int"),
            "distance": min_distance,
        }
    )
