"""K-means clustering of daily usage patterns, such as day shift or night shift."""

import json
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    col,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
    pmod,
    struct,
    when,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import compute_device_presence
from fleetpulse.runtime import materialize
from fleetpulse.settings import MINUTE_WINDOWS, DEFAULTS, Settings

HOURS_PER_DAYPART = 4
DAYPARTS = range(24 // HOURS_PER_DAYPART)

# Squared distances below this are floating-point error from averaging, not distinct profiles.
SQUARED_DISTANCE_EPSILON = 1e-24

Centroids = Mapping[int, list[float]]

_DISTANCES_SQL = """transform_values(centres, (cluster, centre) ->
    aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (total, d) -> total + d * d))"""
_NEAREST_CENTROID_SQL = """array_min(
    transform(map_entries(distances), e -> struct(e.value AS distance, e.key AS cluster)))"""
_MEAN_PROFILE_SQL = f"array({', '.join(f'avg(profile[{part}])' for part in DAYPARTS)})"


def build_usage_profiles(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's ``active_minutes`` and their fraction per daypart (``profile``)."""
    # With one-minute windows, each presence bitmask block covers one clock hour.
    hourly_presence = compute_device_presence(
        heartbeats(messages, settings), MINUTE_WINDOWS, with_bounds=False
    )
    minutes = bit_count("open")
    daypart = floor_div(pmod("block", lit(24)), HOURS_PER_DAYPART)
    fractions = (
        F.sum(when(daypart == p, minutes).otherwise(0)) / F.sum(minutes)
        for p in DAYPARTS
    )
    return hourly_presence.groupBy("dev_id").agg(
        F.sum(minutes).alias("active_minutes"), array(*fractions).alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.005,
    max_passes: int = 200,
) -> DataFrame:
    """Assign each profile a ``cluster`` and compute its ``squared_distance`` to the centroid.

    Lloyd's algorithm is initialized by grouping profiles by peak daypart. Unlike the random
    initialization of Spark's k-means, this makes the result deterministic and never worse than
    that baseline grouping. Each iteration is one aggregation that returns a row per cluster. The
    loop stops when the fraction of devices that would be reassigned is at most ``tolerance``, or
    with a warning after ``max_passes`` iterations.
    """
    profiles = materialize(profiles)
    peak_daypart = array_position("profile", array_max("profile")).cast("int") - 1
    assignments = profiles.withColumn(
        "cluster", least(peak_daypart, lit(num_clusters - 1))
    )
    centroids, _ = _compute_centroids(
        assignments.withColumn("previous", col("cluster"))
    )
    for _ in range(max_passes if centroids else 0):
        candidate_centroids = _reseed_empty_cluster(profiles, centroids, num_clusters)
        next_assignments = _assign_clusters(
            candidate_centroids, assignments.withColumnRenamed("cluster", "previous")
        )
        next_centroids, reassigned_fraction = _compute_centroids(next_assignments)
        if (
            len(candidate_centroids) == len(centroids)
            and reassigned_fraction <= tolerance
        ):
            break
        assignments = _assign_clusters(candidate_centroids, profiles)
        centroids = next_centroids
    else:
        if centroids:
            warnings.warn(
                f"the clusters have not settled after {max_passes} passes", stacklevel=2
            )

    squared_distance = col("distances")[col("cluster")].alias("squared_distance")
    distances_df = _with_distances(centroids, assignments)
    return distances_df.select("dev_id", "active_minutes", "cluster", squared_distance)


def _compute_centroids(assignments: DataFrame) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the fraction of devices reassigned."""
    cluster_stats = (
        assignments.groupBy("cluster")
        .agg(
            expr(_MEAN_PROFILE_SQL).alias("mean"),
            count("*").alias("devices"),
            count_if(col("cluster") != col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.devices for row in cluster_stats), 1
    )
    return {row.cluster: row.mean for row in cluster_stats}, reassigned_fraction


def _reseed_empty_cluster(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = set(range(num_clusters)) - set(centroids)
    if not empty_clusters:
        return centroids
    farthest = F.max(struct(expr(_NEAREST_CENTROID_SQL)["distance"], "profile"))
    distance, profile = _with_distances(centroids, profiles).select(farthest).first()[0]
    return (
        {**centroids, min(empty_clusters): profile}
        if distance > SQUARED_DISTANCE_EPSILON
        else centroids
    )


def _assign_clusters(centroids: Centroids, profiles: DataFrame) -> DataFrame:
    """Assign each profile to the ``cluster`` with the nearest centroid."""
    return _with_distances(centroids, profiles).withColumn(
        "cluster", expr(_NEAREST_CENTROID_SQL)["cluster"]
    )


def _with_distances(centroids: Centroids, profiles: DataFrame) -> DataFrame:
    """Add ``distances``, a map from each cluster to the squared distance to its centroid."""
    centroid_map = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    with_centroids = profiles.withColumn(
        "centres", centroid_map.cast("map<int, array<double>>")
    )
    return with_centroids.withColumn("distances", expr(_DISTANCES_SQL))
