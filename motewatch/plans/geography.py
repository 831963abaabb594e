"""Geospatial jobs for pollution maps and site neighbourhood analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motewatch.analytics import maps, neighbours, traceability
from motewatch.plans import timeline
from motewatch.sources.archive import read_readings, read_table


def pollution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly PM2.5 on a latitude/longitude grid."""
    return maps.compute_hourly_grid(read_readings(spark, data_dir))


def interpolated_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 between sensors, weighting nearby sites by distance."""
    return maps.interpolate(read_readings(spark, data_dir))


def smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high PM2.5 readings that are adjacent in space and time into smog events."""
    return maps.detect_smog_events(read_readings(spark, data_dir))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbours, for cross-checks."""
    return neighbours.nearest_sites(read_readings(spark, data_dir))


def corroborated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish pollution from sensor faults by checking for same-hour alerts at nearby sites."""
    return neighbours.corroborate_alerts(read_readings(spark, data_dir))


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by spatial density."""
    return neighbours.cluster_sites(read_readings(spark, data_dir))


def calibration_hops(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.RECENTLY_INSPECTED_FROM,
) -> DataFrame:
    """Count hops in the neighbour graph from each site to a recently verified sensor."""
    inspections = read_table(spark, data_dir, "sensor_inspections")
    verified = inspections.filter((col("faulty") == 0) & (col("inspected_at") >= since))
    return traceability.compute_hops_from_verified(
        read_readings(spark, data_dir), verified
    )
