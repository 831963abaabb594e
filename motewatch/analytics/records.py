"""Views of decoded sensor records: data quality, pivoted metrics and location history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, transform, trim, when

from motewatch.defaults import DASHBOARD_METRICS
from motewatch.functions.times import utc_day
from motewatch.functions.values import all_not_null, is_finite, parse_number
from motewatch.operators.enrich import with_country
from motewatch.operators.readings import aggregate_max_per_timestamp
from motewatch.operators.records import measurements, with_event_time
from motewatch.operators.sequences import runs, with_row_number

_LOCATION_COLUMNS = ("country", "latitude", "longitude")
_OUTCOMES = ("bad_time", "missing", "not_numeric", "not_finite", "usable")


def count_measurement_outcomes(records: DataFrame) -> DataFrame:
    """Count measurements by validation outcome for each sensor type and metric."""
    exploded = measurements(with_event_time(records))
    parsed = exploded.withColumn("number", parse_number(col("value")))
    outcome = (
        when(col("event_time").isNull(), "bad_time")
        .when(col("value").isNull() | (trim("value") == ""), "missing")
        .when(col("number").isNull(), "not_numeric")
        .when(~is_finite(col("number")), "not_finite")
        .otherwise("usable")
    )
    classified = parsed.select(
        col("sensor.sensor_type.name").alias("sensor_type"),
        col("value_type").alias("metric"),
        outcome.alias("outcome"),
    )
    return classified.groupBy("sensor_type", "metric").agg(
        count("*").alias("measurements"),
        *[count_if(col("outcome") == name).alias(name) for name in _OUTCOMES],
    )


def compute_lookup_coverage(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Count records per country code. Codes missing from the lookup have a null name."""
    by_country = records.groupBy(col("location.country").alias("country"))
    return with_country(by_country.agg(count("*").alias("records")), countries)


def pivot_metrics(records: DataFrame) -> DataFrame:
    """Pivot each timestamped record to one row with the first finite value per dashboard metric.

    PM2.5 is a subset of PM10, so ``pm_inverted`` flags invalid records where it exceeds PM10.
    """

    def get_first_finite_value(metric: str) -> Column:
        numbers = transform(
            F.filter("sensordatavalues", lambda entry: entry["value_type"] == metric),
            lambda entry: parse_number(entry["value"]),
        )
        return get(F.filter(numbers, is_finite), 0).alias(metric.lower())

    timestamped = with_event_time(records).filter(all_not_null("event_time"))
    pivoted = timestamped.select(
        col("id").alias("record_id"),
        col("sensor.id").alias("sensor_id"),
        "event_time",
        *map(get_first_finite_value, DASHBOARD_METRICS),
    )
    return pivoted.withColumn("pm_inverted", col("p2") > col("p1"))


def build_location_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of reported sensor locations, with versions and validity periods."""
    required_columns = (
        "event_time",
        "sensor.id",
        *[f"location.{name}" for name in _LOCATION_COLUMNS],
    )
    valid_records = with_event_time(records).filter(all_not_null(*required_columns))
    locations = valid_records.withColumns(
        {"sensor_id": col("sensor.id"), "value": col("location")}
    )
    location_runs = runs(
        aggregate_max_per_timestamp(locations, ["sensor_id"]),
        ["sensor_id"],
        col("value"),
    )

    # Devices sharing an id change location on every record, so runs per sensor can be heavily skewed.
    versions = with_row_number(
        location_runs, ["sensor_id"], "started_at", utc_day("started_at")
    )
    return versions.select(
        "sensor_id",
        col("number").cast("int").alias("version"),
        "label.*",
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
    )
