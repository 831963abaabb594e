"""Air quality analytics jobs over the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from motewatch.analytics import (
    alerting,
    correlation,
    distributions,
    quality_index,
    series,
)
from motewatch.sources.archive import read_readings, read_table


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily air quality index per site, using the worse of PM2.5 and PM10."""
    return quality_index.compute_daily_aqi(read_readings(spark, data_dir))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily medians and upper percentiles per country and metric."""
    return distributions.compute_daily_percentiles(read_readings(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of every metric per region."""
    countries = read_table(spark, data_dir, "countries")
    return distributions.estimate_regional_quantiles(
        read_readings(spark, data_dir), countries
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's diurnal profile for the four dashboard metrics."""
    countries = read_table(spark, data_dir, "countries")
    return distributions.compute_diurnal_profile(
        read_readings(spark, data_dir), countries
    )


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hourly and trailing 24-hour PM2.5 means."""
    return series.compute_rolling_means(read_readings(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's PM2.5 hourly and fill short gaps by linear interpolation."""
    return series.fill_hourly_gaps(read_readings(spark, data_dir))


def daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's time-weighted daily PM2.5 and time above the alert threshold."""
    return series.daily_exposure(read_readings(spark, data_dir))


def humidity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each PM2.5 reading to the latest humidity reading from the same site."""
    return series.with_latest_humidity(read_readings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerting sensors for each candidate threshold."""
    return alerting.threshold_sweep(read_readings(spark, data_dir))


def worst_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sensors by alert hours per country and day."""
    return alerting.worst_sensors(read_readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's high PM2.5 readings into episodes."""
    return alerting.find_alert_episodes(read_readings(spark, data_dir))


def alert_lead_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a sensor's readings in the two hours before each of its alerts."""
    return alerting.compute_pre_alert_stats(read_readings(spark, data_dir))


def country_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose hourly PM2.5 levels are correlated, with or without a lag."""
    return correlation.compute_lagged_correlations(read_readings(spark, data_dir))
