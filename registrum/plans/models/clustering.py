"""Cluster municipalities by economic activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from registrum.concurrency import map_concurrently
from registrum.datasets import MAIN_ACTIVITY, MUNICIPALITY
from registrum.functions.identifiers import division
from registrum.sources.register import Register
from registrum.workspace import store

# Division codes have two digits.
NUM_DIVISIONS = 100

NUM_RESTARTS = 3
MAX_ITERATIONS = 200


def cluster_municipalities(
    spark: SparkSession,
    data_dir: str,
    *,
    num_clusters: int = 5,
    min_rows: int = 10,
    seed: int = 42
) -> DataFrame:
    """Cluster municipalities by their distribution of economic activity using k-means.

    ``squared_distance`` is the squared Euclidean distance from a profile to its cluster centroid.
    """
    profiles = build_activity_profiles(Register(spark, data_dir).establishments)
    stored = store(profiles.where(col("row_count") >= min_rows), "profiles")
    points = stored.frame.withColumn("features", array_to_vector("profile"))
    if stored.row_count:
        assignments = _fit_best_model(points, num_clusters, seed).transform(points)
    else:
        assignments = points.withColumn("cluster_id", lit(0))

    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # The centroids are small enough to broadcast: one row per cluster.
    return assignments.join(
        broadcast(_compute_centroids(assignments)), "cluster_id"
    ).select(
        MUNICIPALITY,
        "row_count",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def build_activity_profiles(establishments: DataFrame) -> DataFrame:
    """Return each municipality's ``row_count`` and ``profile`` (share of rows per division)."""
    counts = (
        establishments.groupBy(
            MUNICIPALITY, division(MAIN_ACTIVITY).cast("int").alias("division")
        )
        .count()
        .dropna()
        .groupBy(MUNICIPALITY)
        .agg(
            F.sum("count").alias("row_count"),
            map_from_entries(collect_list(struct("division", "count"))).alias("counts"),
        )
    )
    profile = transform(
        sequence(lit(0), lit(NUM_DIVISIONS - 1)),
        lambda code: coalesce(try_element_at("counts", code), lit(0))
        / col("row_count"),
    )
    return counts.select(MUNICIPALITY, "row_count", profile.alias("profile"))


def _fit_best_model(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit with several seeds and pick the model with the fewest empty clusters, then lowest cost.

    Profiles are deduplicated and weighted so a common one is not sampled for every centroid.
    """
    weighted_points = (
        points.groupBy("profile")
        .count()
        .withColumn("features", array_to_vector("profile"))
    )

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed + restart,
            # With few points, each initialization step guarantees only one new centroid.
            initSteps=num_clusters - 1,
            # The block solver fails if there are fewer points than centroids.
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
            weightCol="count",
            predictionCol="cluster_id",
        ).fit(weighted_points)

    def get_sort_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(
        map_concurrently(points.sparkSession, fit, range(NUM_RESTARTS)),
        key=get_sort_key,
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    shares = assignments.select(
        "cluster_id", posexplode("profile").alias("division", "share")
    )
    means = shares.groupBy("cluster_id", "division").agg(avg("share").alias("share"))
    sorted_means = sort_array(collect_list(struct("division", "share")))
    return means.groupBy("cluster_id").agg(sorted_means["share"].alias("centre"))
