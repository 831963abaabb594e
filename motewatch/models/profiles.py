"""Cluster sensors by the shape of their daily PM2.5 cycle."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log1p,
    sqrt,
    when,
)

from motewatch.folders import cut_lineage
from motewatch.functions.times import hour_of_day
from motewatch.operators.readings import filter_non_negative, filter_pm25

SLOTS_PER_DAY = 8


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean log PM2.5 per three-hour slot, normalised by its daily average.

    Only sensors with readings in every slot are included.
    """
    slot_columns = [f"slot_{slot}" for slot in range(SLOTS_PER_DAY)]
    slot_readings = filter_non_negative(filter_pm25(readings, "sensor_id")).select(
        "sensor_id",
        floor(hour_of_day("event_time") * SLOTS_PER_DAY / 24).alias("slot"),
        log1p("value").alias("level"),
    )
    slot_means = slot_readings.groupBy("sensor_id").agg(
        *[
            avg(when(col("slot") == slot, col("level"))).alias(name)
            for slot, name in enumerate(slot_columns)
        ]
    )
    complete_profiles = slot_means.withColumn(
        "average", sum(map(col, slot_columns)) / SLOTS_PER_DAY
    ).filter("average > 0")
    profile = array(*[col(name) / col("average") for name in slot_columns])
    return complete_profiles.select("sensor_id", profile.alias("profile"))


def cluster_profiles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each profile with its k-means ``cluster`` and its ``distance`` to the centroid."""
    profiles = cut_lineage(build_daily_profiles(readings))
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        predictionCol="cluster",
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-5,
        solver="row",
    )
    clustered = kmeans.fit(vectors).transform(vectors)

    coordinates = [col("profile")[slot] for slot in range(SLOTS_PER_DAY)]
    centroids = clustered.groupBy("cluster").agg(
        array(*map(avg, coordinates)).alias("mean")
    )
    squared_diffs = [
        F.pow(value - col("mean")[slot], 2) for slot, value in enumerate(coordinates)
    ]
    # There is one centroid per cluster, so the table is always small enough to broadcast.
    joined = clustered.join(broadcast(centroids), "cluster")
    return joined.select(
        "sensor_id", "profile", "cluster", sqrt(sum(squared_diffs)).alias("distance")
    )
