"""Data quality reports for the feed and its ingestion."""

from pyspark.sql import DataFrame, SparkSession

from motewatch.analytics import feed, records
from motewatch.sources.archive import read_table


def measurement_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measurements dropped during parsing by sensor model, metric and reason."""
    return records.count_measurement_outcomes(
        read_table(spark, data_dir, "sensor_records")
    )


def wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each record's four dashboard metrics into columns and flag PM2.5 above PM10."""
    return records.pivot_metrics(read_table(spark, data_dir, "sensor_records"))


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each sensor's reported location."""
    return records.build_location_history(read_table(spark, data_dir, "sensor_records"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that appear in the feed but are missing from the record schema."""
    return feed.find_undeclared_fields(read_table(spark, data_dir, "topic_messages"))


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and previously fetched records in each snapshot."""
    return feed.compute_snapshot_overlap(read_table(spark, data_dir, "feed_snapshots"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the archived topic."""
    return feed.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped under each candidate watermark delay."""
    return feed.simulate_watermark_drops(read_table(spark, data_dir, "topic_messages"))
