"""Cluster bike stations into usage types (e.g. residential, office) by daily occupancy profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, lit

from dockwind.analytics.availability import occupancy
from dockwind.errors import ConvergenceError
from dockwind.functions.clock import local_hour
from dockwind.models.readings import load_bike_readings, is_usable
from dockwind.store import Store, Table
from dockwind.workspace import checkpointed, new_folder

CENTRES = Table("centres")
NUM_CLUSTERS = 4
HOURS_PER_DAY = 24
# k-means is retried with the next seed if it leaves a cluster empty or fails to converge.
SEEDS = range(8)
MAX_ITERATIONS = 500


def occupancy_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean occupancy per station and local hour, filling gaps with the profile's mean."""
    profile = f"transform(sequence(0, {HOURS_PER_DAY - 1}), h -> coalesce(by_hour[h], mean_occupancy))"
    return (
        readings.filter(is_usable())
        .groupBy("station_id", local_hour("api_request_at").alias("hour"))
        .agg(avg(occupancy()).alias("occupancy"))
        .groupBy("station_id")
        .agg(
            expr("int(count(*)) AS hours_observed"),
            expr("avg(occupancy) AS mean_occupancy"),
            expr("map_from_entries(collect_list((hour, occupancy))) AS by_hour"),
        )
        .selectExpr(
            "station_id", "hours_observed", "mean_occupancy", f"{profile} AS profile"
        )
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add a cluster label as `prediction`, capping k at the number of distinct profiles."""
    k = profiles.select("profile").distinct().limit(NUM_CLUSTERS).count()
    if k < 2:
        return profiles.withColumn("prediction", lit(0))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    for seed in SEEDS:
        k_means = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=MAX_ITERATIONS)
        model = k_means.fit(profiles)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == k and model.summary.numIter < MAX_ITERATIONS:
            return model.transform(profiles)
    raise ConvergenceError(f"k-means did not settle on {k} clusters from any seed")


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = f"zip_with({left_col}, {right_col}, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )


def cluster_stations(readings: DataFrame, store: Store) -> DataFrame:
    """Cluster stations with k-means, save the centres, and return the cluster assignments."""
    assignments = _assign_clusters(checkpointed(occupancy_profiles(readings)))
    mean_profile = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    centres = (
        assignments.groupBy("prediction")
        .agg(
            F.min("station_id").alias("first_station"),
            expr(f"array({mean_profile}) AS centre"),
        )
        .selectExpr(
            "sort_array(collect_list((first_station, prediction, centre))) AS clusters"
        )
        .selectExpr("posexplode(clusters) AS (cluster_no, found)")
        .select("cluster_no", "found.*")
    )
    store.replace(CENTRES, centres)
    # Safe to broadcast: the centres table has at most NUM_CLUSTERS rows.
    return assignments.join(broadcast(store.read(CENTRES)), "prediction").select(
        "station_id",
        "hours_observed",
        "mean_occupancy",
        "cluster_no",
        _euclidean_distance("profile", "centre").alias("centre_distance"),
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's usage cluster (one of four) and its distance to the cluster centre."""
    with Store(spark, new_folder(spark, "station_usage_clusters")) as store:
        return cluster_stations(load_bike_readings(spark, data_dir), store)
