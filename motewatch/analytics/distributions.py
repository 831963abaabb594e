"""Distributions of values and sensors by country, region and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from motewatch.defaults import DASHBOARD_METRICS
from motewatch.functions.times import hour_of_day, utc_day
from motewatch.functions.values import all_not_null
from motewatch.operators.enrich import with_country
from motewatch.operators.percentiles import compute_percentiles
from motewatch.operators.readings import filter_finite

# A sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_daily_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Compute exact percentiles per day, country and metric."""
    keys = ["day", "country", "metric"]
    with_day = filter_finite(readings, "event_time").withColumn(
        "day", utc_day("event_time")
    )
    return compute_percentiles(
        with_day, keys, {f"p{percentile}": percentile for percentile in percentiles}
    )


def estimate_regional_quantiles(
    readings: DataFrame,
    countries: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per region and metric in one pass, to ``1 / accuracy`` rank error."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    enriched = with_country(filter_finite(readings, "metric"), countries)
    return enriched.groupBy("region", "metric").agg(
        count("*").alias("sample_count"),
        *[
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def compute_diurnal_profile(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Average each dashboard metric by region and hour of day, weighting sensors equally."""
    valid_readings = filter_finite(readings, "sensor_id", "event_time")
    enriched = with_country(
        valid_readings.filter(col("metric").isin(*DASHBOARD_METRICS)), countries
    )
    per_sensor = enriched.groupBy(
        "region", "metric", hour_of_day("event_time").alias("hour_of_day"), "sensor_id"
    ).agg(avg("value").alias("mean"))
    return per_sensor.groupBy("region", "metric", "hour_of_day").agg(
        count("*").alias("sensors"), avg("mean").alias("avg_val")
    )


def build_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the active sensors per country and day."""
    valid_readings = readings.filter(all_not_null("sensor_id", "event_time"))
    return valid_readings.groupBy("country", utc_day("event_time").alias("day")).agg(
        hll_sketch_agg("sensor_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensor counts per country and day, per country, per day and overall."""
    level = lit(["country_day", "country", "day", "all"])[grouping_id().cast("int")]
    sensor_count = hll_sketch_estimate(hll_union_agg("sketch"))
    totals = sketches.cube("country", "day").agg(
        level.alias("level"), sensor_count.alias("sensors")
    )
    return totals.select("level", "country", "day", "sensors")
