"""Sensor calibration models for per-sensor gain and weather effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, exp, lit, log1p, when

from motewatch.defaults import HUMIDITY, PM25, TEMPERATURE
from motewatch.folders import materialise
from motewatch.functions.geo import SITE_COLUMNS, encode_cell_id, grid_cell
from motewatch.functions.values import all_not_null
from motewatch.models.linear import fit_planes
from motewatch.operators.readings import (
    filter_finite,
    is_plausible,
    filter_valid_positions,
    filter_non_negative,
    aggregate_by_hour,
    filter_pm25,
)
from motewatch.operators.sizing import broadcast_if_few_rows

_CELL_HOUR_KEY = ["cell", "hour"]
_ITERATIONS_PER_QUERY = 5


def estimate_relative_gains(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's gain relative to sensors in the same grid cell and hour.

    A sensor's log level is modelled as the cell-hour level plus the sensor's bias, fitted by
    alternating least squares. Sensors are compared with the cell-hour mean, avoiding a self-join.

    Observations are materialised once. Biases and levels are counted once and broadcast if small
    enough; otherwise adaptive query execution handles join skew from dense cell-hours.
    """
    valid_readings = filter_non_negative(
        filter_valid_positions(filter_pm25(readings, "sensor_id"))
    )
    cell = encode_cell_id(*grid_cell()).alias("cell")
    observations = materialise(
        aggregate_by_hour(valid_readings, [cell, "sensor_id"], y=log1p(avg("value")))
    )
    sensor_count, cell_hour_count = observations.agg(
        count_distinct("sensor_id"), count_distinct(*_CELL_HOUR_KEY)
    ).first()

    with_bias = observations.withColumn("bias", lit(0.0))
    for iteration in range(1, iterations + 1):
        levels = with_bias.groupBy(*_CELL_HOUR_KEY).agg(
            count("*").alias("sensors"), avg(col("y") - col("bias")).alias("level")
        )
        colocated = observations.join(
            broadcast_if_few_rows(levels.filter("sensors > 1"), cell_hour_count),
            _CELL_HOUR_KEY,
        )
        biases = colocated.groupBy("sensor_id").agg(
            count("*").alias("observations"), avg(col("y") - col("level")).alias("bias")
        )
        if iteration % _ITERATIONS_PER_QUERY == 0:
            biases = materialise(biases)
        with_bias = observations.join(
            broadcast_if_few_rows(biases, sensor_count), "sensor_id"
        )
    return biases.select("sensor_id", "observations", exp("bias").alias("gain"))


def fit_weather_response(readings: DataFrame, min_observations: int = 100) -> DataFrame:
    """Regress log PM2.5 on humidity and temperature at the same site and hour, per sensor type."""

    def average_metric(metric: str) -> Column:
        return avg(when(is_plausible(metric), col("value")))

    valid_readings = filter_valid_positions(filter_finite(readings, "event_time"))
    hourly_weather = aggregate_by_hour(
        valid_readings.filter(is_plausible(HUMIDITY) | is_plausible(TEMPERATURE)),
        SITE_COLUMNS,
        humidity=average_metric(HUMIDITY),
        temperature=average_metric(TEMPERATURE),
    )
    hourly_pm25 = aggregate_by_hour(
        filter_non_negative(valid_readings).filter(
            (col("metric") == PM25) & all_not_null("sensor_type")
        ),
        [*SITE_COLUMNS, "sensor_type"],
        y=log1p(avg("value")),
    )
    observations = hourly_pm25.join(
        hourly_weather.filter(all_not_null("humidity", "temperature")),
        [*SITE_COLUMNS, "hour"],
    )
    fits = fit_planes(observations, ["sensor_type"], "y", "humidity", "temperature")
    eligible_fits = fits.filter(col("observations") >= min_observations)
    return eligible_fits.select("sensor_type", "observations", "fit.*").drop(
        "explained"
    )
