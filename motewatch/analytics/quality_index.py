"""Daily air quality index (AQI), which maps PM2.5 and PM10 to a common health risk scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, struct, when

from motewatch.defaults import PM10, PM25
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.functions.times import utc_day
from motewatch.operators.readings import (
    filter_finite,
    hour_start,
    filter_valid_positions,
    filter_non_negative,
    aggregate_by_hour,
)

# US EPA breakpoints (2024 revision): the category, its AQI range, and the corresponding
# 24-hour PM2.5 and PM10 ranges in micrograms per cubic metre.
_AQI_BREAKPOINTS = (
    ("good", (0, 50), {PM25: (0.0, 9.0), PM10: (0, 54)}),
    ("moderate", (51, 100), {PM25: (9.1, 35.4), PM10: (55, 154)}),
    (
        "unhealthy for sensitive groups",
        (101, 150),
        {PM25: (35.5, 55.4), PM10: (155, 254)},
    ),
    ("unhealthy", (151, 200), {PM25: (55.5, 125.4), PM10: (255, 354)}),
    ("very unhealthy", (201, 300), {PM25: (125.5, 225.4), PM10: (355, 424)}),
    ("hazardous", (301, 500), {PM25: (225.5, 325.4), PM10: (425, 604)}),
)

# Concentrations are truncated to a multiple of 1 / scale before the AQI is computed.
_TRUNCATION_SCALES = {PM25: 10, PM10: 1}


def compute_daily_aqi(readings: DataFrame, min_hours: int = 18) -> DataFrame:
    """Return the dominant ``pollutant`` per site and day, with its ``aqi``, ``category`` and ``mean``.

    A pollutant's daily mean is the average of its hourly means and requires ``min_hours`` of them.
    """
    valid_readings = filter_non_negative(
        filter_valid_positions(filter_finite(readings, "event_time"))
    )
    pm_readings = valid_readings.filter(col("metric").isin(*_TRUNCATION_SCALES))
    daily_means = (
        aggregate_by_hour(pm_readings, [*SITE_COLUMNS, "metric"], mean=avg("value"))
        .groupBy(
            *SITE_COLUMNS,
            utc_day(hour_start()).alias("day"),
            col("metric").alias("pollutant")
        )
        .agg(count("*").alias("hours"), avg("mean").alias("mean"))
        .filter(col("hours") >= min_hours)
    )
    aqi = (
        when(col("pollutant") == PM25, _compute_pollutant_aqi(PM25))
        .otherwise(_compute_pollutant_aqi(PM10))
        .alias("aqi")
    )
    daily_max = daily_means.groupBy(*SITE_COLUMNS, "day").agg(
        F.max(struct(aqi, "pollutant", "mean")).alias("worst")
    )

    category = lit(None)
    for name, (aqi_low, _), _ in _AQI_BREAKPOINTS:
        category = when(col("worst.aqi") >= aqi_low, name).otherwise(category)
    return daily_max.select(*SITE_COLUMNS, "day", "worst.*", category.alias("category"))


def _compute_pollutant_aqi(pollutant: str) -> Column:
    """Linearly interpolate the AQI of ``mean`` between breakpoints, extrapolating past the last."""
    # Round first so that floating-point error cannot truncate a mean of exactly 9.1 to 9.0.
    scaled_mean = floor(F.round(col("mean") * _TRUNCATION_SCALES[pollutant], 6)).cast(
        "double"
    )
    aqi = lit(None)
    for _, (aqi_low, aqi_high), ranges in _AQI_BREAKPOINTS:
        lower, upper = (
            round(bound * _TRUNCATION_SCALES[pollutant]) for bound in ranges[pollutant]
        )
        interpolated = aqi_low + (scaled_mean - lower) * (aqi_high - aqi_low) / (
            upper - lower
        )
        aqi = when(scaled_mean >= lower, interpolated).otherwise(aqi)
    return floor(aqi + 0.5)
