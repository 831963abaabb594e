"""Per-sensor PM2.5 time series: rolling means, gap filling, exposure and a humidity as-of join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)
from pyspark.sql.window import WindowSpec

from motewatch.defaults import ALERT_THRESHOLD, HUMIDITY, PM25
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.functions.times import DAY, HOUR, to_seconds
from motewatch.operators.readings import (
    sensor_hour_window,
    filter_finite,
    hour_start,
    compute_hourly_means,
    is_plausible,
    filter_valid_positions,
    aggregate_max_per_timestamp,
    filter_pm25,
)

_DAY_SECONDS = to_seconds(DAY)


def compute_rolling_means(
    readings: DataFrame, window_hours: int = 24, min_hours: int = 18
) -> DataFrame:
    """Return hourly means with a trailing ``window_hours`` mean, null below ``min_hours`` of data."""
    trailing_window = sensor_hour_window().rangeBetween(
        1 - window_hours, Window.currentRow
    )
    hours_present = count("*").over(trailing_window)
    return compute_hourly_means(readings).select(
        "sensor_id",
        hour_start(),
        col("mean").alias("hour_mean"),
        hours_present.cast("int").alias("hours_present"),
        when(hours_present >= min_hours, avg("mean").over(trailing_window)).alias(
            "day_mean"
        ),
    )


def fill_hourly_gaps(readings: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Return hourly means, linearly interpolating between those at most ``max_step_hours`` apart."""
    intervals = compute_hourly_means(readings).withColumns(
        {
            "step": lead("hour").over(sensor_hour_window()) - col("hour"),
            "rise": lead("mean").over(sensor_hour_window()) - col("mean"),
        }
    )
    hours_to_fill = when(col("step") <= max_step_hours, col("step") - 1).otherwise(0)
    exploded = intervals.withColumn("ahead", explode(sequence(lit(0), hours_to_fill)))
    is_filled = col("ahead") > 0
    delta = when(is_filled, col("rise") * col("ahead") / col("step")).otherwise(0.0)
    return exploded.withColumn("hour", col("hour") + col("ahead")).select(
        "sensor_id",
        hour_start(),
        (col("mean") + delta).alias("value"),
        is_filled.alias("filled"),
    )


def daily_exposure(
    readings: DataFrame, max_age: timedelta = HOUR, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute time-weighted PM2.5 per sensor and day, forward-filling values up to ``max_age``."""
    points = aggregate_max_per_timestamp(
        filter_pm25(readings, "sensor_id"), ["sensor_id"]
    )
    epoch_seconds = col("second")
    day_start = col("day") * _DAY_SECONDS
    interval_end = least(
        lead(epoch_seconds).over(_day_window(["sensor_id"])),
        epoch_seconds + to_seconds(max_age),
        day_start + _DAY_SECONDS,
    )
    intervals = _explode_to_day_partitions(points, max_age).withColumn(
        "held", interval_end - greatest(epoch_seconds, day_start)
    )

    duration, value = col("held"), col("value")
    by_sensor_day = intervals.filter(duration > 0).groupBy("sensor_id", "day")
    daily_stats = by_sensor_day.agg(
        F.sum(duration).alias("covered_seconds"),
        (F.sum(duration * value) / F.sum(duration)).alias("weighted_mean"),
        F.sum(when(value > threshold, duration).otherwise(0)).alias("seconds_above"),
    )
    return daily_stats.withColumn("day", date_from_unix_date(col("day").cast("int")))


def with_latest_humidity(readings: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """As-of join each PM2.5 reading to its site's latest humidity, if at most ``max_age`` old.

    Matches are computed once per site and second on a deduplicated timeline, then joined back to
    the readings on both keys, which avoids skew from high-volume sites. Each reading matches at
    most one humidity value.
    """
    valid_readings = filter_valid_positions(filter_finite(readings, "event_time"))
    is_pm25 = col("metric") == PM25
    is_humidity = is_plausible(HUMIDITY)
    by_site_time = valid_readings.filter(is_pm25 | is_humidity).groupBy(
        *SITE_COLUMNS, "event_time"
    )
    timeline = by_site_time.agg(
        F.max(when(is_humidity, col("value"))).alias("humidity"),
        bool_or(is_pm25).alias("has_dust"),
    )

    running_window = _day_window(SITE_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measured_at = when(col("humidity").isNotNull(), col("event_time"))
    forward_filled = _explode_to_day_partitions(timeline, max_age).withColumns(
        {
            "humidity_time": F.max(measured_at).over(running_window),
            "humidity": last("humidity", ignorenulls=True).over(running_window),
        }
    )
    is_event_day = col("second") >= col("day") * _DAY_SECONDS
    is_fresh = col("second") - unix_seconds("humidity_time") <= to_seconds(max_age)
    matches = forward_filled.filter(col("has_dust") & is_event_day & is_fresh)
    joined = valid_readings.filter(is_pm25).join(
        matches, [*SITE_COLUMNS, "event_time"], "left"
    )
    return joined.select(
        "record_id", "sensor_id", "event_time", "value", "humidity_time", "humidity"
    )


def _explode_to_day_partitions(points: DataFrame, overlap: timedelta) -> DataFrame:
    """Emit each point for its own ``day`` and any later day that starts within ``overlap``.

    Each day partition then contains every point it needs and can be processed independently.
    """
    epoch_seconds = unix_seconds("event_time")
    first_day, last_day = (
        floor(time / _DAY_SECONDS)
        for time in (epoch_seconds, epoch_seconds + to_seconds(overlap))
    )
    return points.select(
        "*",
        epoch_seconds.alias("second"),
        explode(sequence(first_day, last_day)).alias("day"),
    )


def _day_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "day").orderBy("second")
