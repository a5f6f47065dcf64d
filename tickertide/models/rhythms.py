"""Cluster symbols by the time of day at which they are discussed, a proxy for their audience's region."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.times import epoch_hour, hour_of_day
from tickertide.functions.vectors import array_sum, euclidean_distance
from tickertide.sources.scratch import stage, stage_and_measure
from tickertide.sources.sinks import overwrite_snapshot

NUM_CLUSTERS = 4
MIN_MENTIONS = 100

_HOURS = range(24)

# K-means can leave a cluster empty, in which case the fit is retried with the next seed.
_SEEDS = range(10)


def build_daily_profiles(mentions_df: DataFrame) -> DataFrame:
    """Build a ``profile`` of mention shares by UTC hour of day for each symbol with at least ``MIN_MENTIONS``."""
    hourly_totals = F.array(
        *(F.expr(f"sum(if(hour_of_day = {hour}, count, 0d))") for hour in _HOURS)
    )
    return (
        mentions_df.filter("count > 0")
        .withColumn("hour_of_day", hour_of_day(epoch_hour(F.col("timestamp"))))
        .groupBy("symbol")
        .agg(hourly_totals.alias("by_hour"))
        .withColumn("mentions", array_sum(F.col("by_hour")))
        .filter(F.col("mentions") >= MIN_MENTIONS)
        .select(
            "symbol",
            "mentions",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda total: total / F.col("mentions")).alias(
                "profile"
            ),
        )
    )


def cluster_daily_rhythms(
    mentions_df: DataFrame, centroids_path: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the profiles, save the centroids, and return each symbol's cluster and distance to its centroid."""
    clustered_df = _assign_clusters(build_daily_profiles(mentions_df), num_clusters)
    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias(
        "mean_profile"
    )
    centroids_df = overwrite_snapshot(
        clustered_df.groupBy("cluster").agg(
            F.count("*").alias("symbols"), mean_profile
        ),
        centroids_path,
    )
    distance = euclidean_distance(F.col("profile"), F.col("mean_profile")).alias(
        "distance"
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "symbol", "mentions", "peak_hour", "cluster", distance
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    profiles_df = stage(profiles_df)
    points_df, num_points = stage_and_measure(
        profiles_df.groupBy("profile").agg(F.count("*").alias("weight")), F.count("*")
    )
    num_clusters = min(num_clusters, num_points)
    if num_clusters < 2:
        return profiles_df.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.col("profile"))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            weightCol="weight",
            predictionCol="cluster",
        )
        model = kmeans.fit(points_df.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles_df.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"every seed left one of the {num_clusters} clusters empty")
