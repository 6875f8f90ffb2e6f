"""K-means clustering of servers by daily load profile.

Only the centroids are collected to the driver. Seeds are chosen by hashing the server name, so the
result does not depend on partitioning. Empty clusters are reseeded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from fleetpulse.functions.numeric import exact_mean
from fleetpulse.functions.times import hour_of_day
from fleetpulse.operators.samples import RATE_UNIT
from fleetpulse.session import materialized

HOURS = range(24)

# Once no centroid moves more than this, each profile's assigned centroid is at most 0.001 farther
# away than its nearest one.
_CONVERGENCE_TOLERANCE = 0.0004

# Profiles within this squared distance differ only by rounding error and are treated as equal.
_SQUARED_DISTANCE_EPSILON = 1e-20

Centroid = list[float]


def compute_daily_profiles(
    rates: DataFrame, rate_column: str = "questions_psec"
) -> DataFrame:
    """Compute each source's hour-of-day mean rates, normalized by their mean. Missing hours get 1."""
    hourly_means = (
        rates.filter(col(rate_column).isNotNull())
        .groupBy("source", expr(f"{hour_of_day('ts')} AS hour"))
        .agg(expr(exact_mean(rate_column, RATE_UNIT)).alias("mean"))
    )
    means_sql = ", ".join(f"max(if(hour = {hour}, mean, NULL))" for hour in HOURS)
    return (
        hourly_means.groupBy("source")
        .agg(expr("int(count(*)) AS hours_seen"), expr(f"array({means_sql}) AS means"))
        .withColumn(
            "level",
            expr("aggregate(array_compact(means), 0D, (a, b) -> a + b) / hours_seen"),
        )
        .filter("level <> 0")
        .selectExpr(
            "source",
            "hours_seen",
            "transform(means, m -> coalesce(m / level, 1D)) AS shape",
        )
    )


def cluster_workloads(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each source's `cluster`, its `distance` to the centroid and the centroid's `peak_hour`.

    Each iteration reduces the sum of squared distances, so the loop always ends in convergence.
    """
    profiles = materialized(profiles)
    centroids: list[Centroid] = []
    while True:
        prev_centroids = _seed_centroids(profiles, centroids, num_clusters)
        centroids = _update_centroids(profiles, prev_centroids)
        shifts = map(math.dist, prev_centroids, centroids)
        if (
            len(centroids) == len(prev_centroids)
            and max(shifts, default=0) <= _CONVERGENCE_TOLERANCE
        ):
            break
    peak_hours = lit([centroid.index(max(centroid)) for centroid in centroids]).cast(
        "array<int>"
    )
    return _assign_clusters(profiles, prev_centroids).select(
        *("source", "hours_seen", "cluster"),
        expr(f"sqrt(get({_squared_distances(centroids)}, cluster)) AS distance"),
        get(peak_hours, "cluster").alias("peak_hour"),
    )


def _squared_distances(centroids: list[Centroid]) -> str:
    centroid_literals = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    return f"""
        transform(CAST(array({centroid_literals}) AS ARRAY<ARRAY<DOUBLE>>), centre -> aggregate(
            zip_with(shape, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term
        ))
    """


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as `cluster` and the `squared` distance to it."""
    return profiles.selectExpr(
        "*", f"{_squared_distances(centroids)} AS distances"
    ).selectExpr(
        "*",
        "array_min(distances) AS squared",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )


def _seed_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Seed missing centroids with k-means++, sampling profiles weighted by squared distance."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        uniform = (
            f"(pmod(xxhash64(source, {len(centroids)}), {2**40}) + 0.5D) / {2**40}"
        )
        candidate = (
            _assign_clusters(profiles, centroids)
            .filter(f"squared IS NULL OR squared > {_SQUARED_DISTANCE_EPSILON}")
            .orderBy(expr(f"coalesce(squared, 1D) / ln({uniform})"), "source")
            .select("shape")
            .first()
        )
        if candidate is None:
            break
        centroids.append(candidate.shape)
    return centroids


def _update_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    mean_profile = expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)}) AS centre"
    )
    centroid_rows = (
        _assign_clusters(profiles, centroids)
        .groupBy("cluster")
        .agg(mean_profile)
        .collect()
    )
    return [row.centre for row in sorted(centroid_rows)]
