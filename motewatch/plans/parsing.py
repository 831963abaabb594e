"""Batch jobs to inspect or backfill each stage from raw messages to statistics and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motewatch.operators import alerts, records, statistics
from motewatch.operators.enrich import with_country
from motewatch.sources.archive import read_table


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a nested record, with all fields null if it is not a JSON object."""
    return records.decode(read_table(spark, data_dir, "topic_messages"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp and parsed event time, which is null if parsing fails."""
    parsed = records.with_event_time(read_table(spark, data_dir, "sensor_records"))
    return parsed.select("id", "timestamp", "event_time")


def explode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per measurement, leaving values as strings."""
    exploded = records.measurements(read_table(spark, data_dir, "sensor_records"))
    return exploded.select("id", "timestamp", "value_type", "value")


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records into typed rows, including those with an unparseable timestamp or value."""
    return records.flatten(read_table(spark, data_dir, "sensor_records"))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into readings with a non-null event time and value."""
    return records.parse_message_readings(read_table(spark, data_dir, "topic_messages"))


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived records into valid readings with country name and region."""
    readings = records.to_readings(read_table(spark, data_dir, "sensor_records"))
    return with_country(readings, read_table(spark, data_dir, "countries"))


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add country name and region to the topic's readings."""
    return with_country(
        valid_readings(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute statistics per country and metric over the archived readings."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return statistics.aggregate_by_window(readings.filter(col("value").isNotNull()))


def window_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics table rows from the full topic, including open windows."""
    countries = read_table(spark, data_dir, "countries")
    return statistics.compute_country_statistics(
        valid_readings(spark, data_dir), countries
    )


def threshold_anomalies(
    spark: SparkSession, data_dir: str, rule: alerts.AlertRule = alerts.HIGH_PM25
) -> DataFrame:
    """Flag the archived readings that trigger an alert rule."""
    return alerts.flag_anomalies(read_table(spark, data_dir, "sensor_readings"), rule)


def anomaly_rows(
    spark: SparkSession, data_dir: str, rule: alerts.AlertRule = alerts.HIGH_PM25
) -> DataFrame:
    """Compute the anomaly table rows from the full topic."""
    countries = read_table(spark, data_dir, "countries")
    return alerts.anomalies(valid_readings(spark, data_dir), countries, rule)
