"""Machine learning jobs over the archived readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motewatch.models import calibration, faults, field, forecasts, plumes, profiles
from motewatch.plans import timeline
from motewatch.sources.archive import read_readings, read_table


def sensor_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's gain relative to nearby sensors."""
    return calibration.estimate_relative_gains(read_readings(spark, data_dir))


def humidity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor model's PM2.5 response to humidity and temperature."""
    return calibration.fit_weather_response(read_readings(spark, data_dir))


def pm25_forecast(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = timeline.READINGS_HELD_OUT_FROM,
) -> DataFrame:
    """Forecast each sensor's PM2.5 level one hour ahead over the holdout period."""
    return forecasts.level_forecasts(read_readings(spark, data_dir), train_before)


def alert_risk(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = timeline.READINGS_HELD_OUT_FROM,
) -> DataFrame:
    """Predict the next-hour alert probability for sensors currently below the threshold."""
    return forecasts.alert_risks(read_readings(spark, data_dir), train_before)


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by the shape of their diurnal PM2.5 profile."""
    return profiles.cluster_profiles(read_readings(spark, data_dir))


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = timeline.INSPECTIONS_HELD_OUT_FROM,
) -> DataFrame:
    """Train a fault classifier on inspection results and score all dust sensors."""
    inspections = read_table(spark, data_dir, "sensor_inspections")
    return faults.compute_fault_scores(
        read_readings(spark, data_dir), inspections, test_from
    )


def pollution_field_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a PM2.5 field with uncertainty and score candidate locations for new sensors."""
    return field.estimate_pollution_field(read_readings(spark, data_dir))


def smoke_plume_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track smoke plumes and estimate their origin, direction and speed."""
    return plumes.track_plumes(read_readings(spark, data_dir))
