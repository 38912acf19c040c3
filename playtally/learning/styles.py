"""Play styles: k-means clustering on each section's share of a player's activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import number_array, sum_or_zero, value_in
from playtally.model import SECTIONS
from playtally.session import materialize

STYLE_SECTIONS = tuple(section for section in SECTIONS if section != "custom")

Points = Sequence[Sequence[float]]


def _centroid_distances(centroids: Points) -> Column:
    """Return the Euclidean distance from a profile to each centroid."""

    def distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda a, b: a - b)
        return F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )

    return F.transform(number_array(centroids, "array<double>"), distance)


def _assign_clusters(profiles: DataFrame, centroids: Points) -> DataFrame:
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return profiles.withColumn("distances", _centroid_distances(centroids)).withColumn(
        "cluster", nearest
    )


def _compute_cluster_means(assignments: DataFrame) -> dict[int, list[float]]:
    mean = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(STYLE_SECTIONS))))
    return dict(sorted(assignments.groupBy("cluster").agg(mean).collect()))


def _fit_nonempty_clusters(
    profiles: DataFrame, num_clusters: int, seed: int
) -> tuple[Points, Points]:
    """Fit up to `num_clusters` non-empty clusters and return their centroids and member means."""
    if profiles.isEmpty():
        return [], []
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=50, tol=1e-3).fit(
        vectors
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assignments = _assign_clusters(profiles, centroids)
        means = _compute_cluster_means(assignments)
        centroids = [centroids[cluster] for cluster in means]
        if len(centroids) == num_clusters:
            break
        # k-means can return too few clusters; seed another with the farthest profile.
        worst_fit = F.max(F.struct(F.array_min("distances"), "profile"))
        max_distance, farthest_profile = assignments.agg(worst_fit).first()[0]
        if max_distance == 0:
            break
        centroids.append(farthest_profile)
    return centroids, list(means.values())


def cluster_play_styles(
    counters: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return `(uuid, activity, cluster, distance)` for each player with activity outside `custom`.

    `distance` is measured from the player's section shares to the mean of their cluster.
    """
    activity = F.sum("stat_value")
    shares = (sum_or_zero(value_in(section)) / activity for section in STYLE_SECTIONS)
    profiles = materialize(
        counters.filter(
            F.col("section").isin(*STYLE_SECTIONS) & (F.col("stat_value") > 0)
        )
        .groupBy("uuid")
        .agg(activity.alias("activity"), F.array(*shares).alias("profile"))
    )
    centroids, means = _fit_nonempty_clusters(profiles, num_clusters, seed)
    distance = _centroid_distances(means)[F.col("cluster")].alias("distance")
    return _assign_clusters(profiles, centroids).select(
        "uuid", "activity", "cluster", distance
    )
