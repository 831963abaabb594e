"""Sensor health jobs over the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from motewatch.analytics import distributions, health
from motewatch.folders import get_output_folder
from motewatch.functions.times import Period
from motewatch.plans import timeline
from motewatch.sinks.parquet import rewrite_table
from motewatch.sources.archive import read_readings


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps that are long relative to each sensor's typical reporting interval."""
    return health.detect_outages(read_readings(spark, data_dir))


def clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors with clock skew, and those that would close windows prematurely."""
    return health.detect_clock_skew(read_readings(spark, data_dir))


def sensor_completeness(
    spark: SparkSession, data_dir: str, period: Period = timeline.REPORTING_PERIOD
) -> DataFrame:
    """Compute each sensor's daily data completeness, including days with no readings."""
    return health.compute_completeness(read_readings(spark, data_dir), period)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that repeatedly report exactly the same value."""
    return health.detect_stuck_values(read_readings(spark, data_dir))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are outliers relative to their sensor's baseline."""
    return health.detect_outliers(read_readings(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hour at which a sustained shift in a sensor's PM2.5 level began."""
    return health.level_shifts(read_readings(spark, data_dir))


def approx_active_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per country and day, then estimate distinct sensor counts from them."""
    sketches_df = distributions.build_sensor_sketches(read_readings(spark, data_dir))
    stored_df = rewrite_table(
        sketches_df, get_output_folder(spark, output_dir) / "sketches"
    )
    return distributions.estimate_active_sensors(stored_df)
