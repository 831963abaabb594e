"""Sensor health checks: outages, clock skew, stuck values, outliers and level shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    log1p,
    lpad,
    map_from_entries,
    row_number,
    split,
    struct,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from motewatch.defaults import WATERMARK_DELAY
from motewatch.folders import cut_lineage
from motewatch.functions.times import (
    DAY,
    HOUR,
    Period,
    hours_bitmask,
    to_seconds,
    utc_day,
)
from motewatch.functions.values import all_not_null, is_finite
from motewatch.operators.percentiles import compute_median_and_mad
from motewatch.operators.readings import (
    sensor_hour_window,
    filter_finite,
    hour_start,
    compute_hourly_means,
    filter_non_negative,
    aggregate_max_per_timestamp,
)
from motewatch.operators.sequences import runs, with_next_row
from motewatch.operators.sizing import join_summaries

_SERIES_KEYS = ("sensor_id", "metric")


def detect_outages(
    readings: DataFrame,
    min_gap: timedelta = HOUR,
    median_multiplier: int = 3,
    max_clock_skew: timedelta = DAY,
) -> DataFrame:
    """Find gaps exceeding both ``min_gap`` and ``median_multiplier`` times the sensor's median gap.

    Neither aggregation buffer grows with a sensor's traffic. Its gaps sum to the observed time, so
    a year has fewer than 8,000 distinct gap lengths and fewer than 9,000 gaps longer than an hour.
    """
    clock_skew = F.abs(unix_micros("event_time") - unix_micros("received_at")) / 1e6
    valid_readings = readings.filter(
        all_not_null("sensor_id") & (clock_skew <= to_seconds(max_clock_skew))
    )
    timestamps = valid_readings.select("sensor_id", "event_time").distinct()
    gaps = with_next_row(
        timestamps, ["sensor_id"], "event_time", utc_day("event_time")
    ).select(
        "sensor_id",
        col("event_time").alias("last_before"),
        col("next.event_time").alias("first_after"),
        (unix_seconds("next.event_time") - unix_seconds("event_time")).alias(
            "gap_seconds"
        ),
    )
    gap = col("gap_seconds")
    long_gap = when(
        gap > to_seconds(min_gap), struct("last_before", "first_after", gap)
    )
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_seconds)")
    per_sensor = gaps.groupBy("sensor_id").agg(
        collect_list(long_gap).alias("long"),
        lower_median.cast("long").alias("usual_seconds"),
    )
    candidates = per_sensor.select("sensor_id", inline("long"), "usual_seconds")
    return candidates.filter(gap > median_multiplier * col("usual_seconds"))


def detect_clock_skew(
    readings: DataFrame,
    max_lead: timedelta = timedelta(minutes=1),
    max_lag: timedelta = DAY,
) -> DataFrame:
    """Find sensors whose event times are too far ahead of or behind ``received_at``.

    ``closes_windows_early`` flags a lead above the watermark delay, which affects all sensors.
    """
    lead = unix_seconds("event_time") - unix_seconds("received_at")
    is_ahead = lead > to_seconds(max_lead)
    is_behind = lead < -to_seconds(max_lag)
    valid_readings = readings.filter(all_not_null("sensor_id", "event_time"))
    per_sensor = valid_readings.groupBy("sensor_id").agg(
        count("*").alias("readings"),
        count_if(is_ahead).alias("ahead"),
        count_if(is_behind).alias("behind"),
        F.max(lead).alias("greatest_lead_seconds"),
        F.max(when(is_ahead | is_behind, col("received_at"))).alias("last_wrong_at"),
        (F.max(lead) > to_seconds(WATERMARK_DELAY)).alias("closes_windows_early"),
    )
    return per_sensor.filter(all_not_null("last_wrong_at"))


def compute_completeness(readings: DataFrame, period: Period) -> DataFrame:
    """Return the hours covered and longest gap per day of the period, for each sensor ever seen."""
    dates, day = period.days(), utc_day("event_time")
    is_valid_in_period = is_finite(col("value")) & day.between(dates[0], dates[-1])
    daily_masks = (
        readings.filter(all_not_null("sensor_id"))
        .groupBy("sensor_id", when(is_valid_in_period, day).alias("day"))
        .agg(hours_bitmask("event_time").alias("hours"))
    )
    coverage_entries = collect_list(when(all_not_null("day"), struct("day", "hours")))
    date_spine = (
        daily_masks.groupBy("sensor_id")
        .agg(map_from_entries(coverage_entries).alias("hours_by_day"))
        .withColumn("day", explode(lit(dates)))
    )
    hours_mask = zeroifnull(try_element_at("hours_by_day", "day"))
    gaps = split(lpad(F.bin(hours_mask), 24, "0"), "1")
    return date_spine.select(
        "sensor_id",
        "day",
        bit_count(hours_mask).alias("hours_covered"),
        length(array_max(gaps)).alias("longest_silence"),
    )


def detect_stuck_values(
    readings: DataFrame,
    min_points: int = 6,
    min_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Find runs of identical consecutive values per sensor and metric."""
    points = aggregate_max_per_timestamp(
        filter_finite(readings, *_SERIES_KEYS, "event_time"), _SERIES_KEYS, by_day=True
    )
    duration = unix_seconds("ended_at") - unix_seconds("started_at")
    return (
        runs(points, _SERIES_KEYS, col("value"), min_points=min_points, day="day")
        .filter(duration >= to_seconds(min_duration))
        .select(
            *_SERIES_KEYS,
            "started_at",
            "ended_at",
            "points",
            col("label").alias("value")
        )
    )


def detect_outliers(
    readings: DataFrame, max_mads: float = 8.0, min_readings: int = 20
) -> DataFrame:
    """Find readings more than ``max_mads`` median absolute deviations from their series' median."""
    valid_readings = filter_finite(readings, *_SERIES_KEYS)
    baselines = cut_lineage(compute_median_and_mad(valid_readings, _SERIES_KEYS))
    with_baseline = join_summaries(
        valid_readings, baselines, _SERIES_KEYS, "sample_count"
    )
    has_baseline = (col("sample_count") >= min_readings) & (col("spread") > 0)
    is_outlier = F.abs(col("value") - col("median_val")) > max_mads * col("spread")
    return with_baseline.filter(has_baseline & is_outlier).select(
        "record_id",
        "sensor_id",
        "event_time",
        "metric",
        "value",
        "median_val",
        "spread",
    )


def level_shifts(
    readings: DataFrame, min_hours: int = 12, min_shift: float = 0.7
) -> DataFrame:
    """Find each sensor's best change point in hourly log PM2.5, if the shift is large enough."""
    levels = compute_hourly_means(filter_non_negative(readings)).withColumn(
        "level", log1p("mean")
    )
    prior_window = sensor_hour_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = sensor_hour_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = levels.withColumns(
        {
            "hours_before": count("*").over(prior_window),
            "hours_after": count("*").over(full_window) - count("*").over(prior_window),
            "sum_before": F.sum("level").over(prior_window),
            "sum_after": F.sum("level").over(full_window)
            - F.sum("level").over(prior_window),
        }
    )
    hours_before = col("hours_before")
    hours_after = col("hours_after")
    shift = col("shift")
    candidates = splits.filter(
        least(hours_before, hours_after) >= min_hours
    ).withColumn(
        "shift", col("sum_after") / hours_after - col("sum_before") / hours_before
    )
    rank_window = Window.partitionBy("sensor_id").orderBy(
        desc(hours_before * hours_after * shift * shift), "hour"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    change_points = ranked.filter((col("place") == 1) & (F.abs(shift) >= min_shift))
    return change_points.select(
        "sensor_id", hour_start("shift_hour"), hours_before, hours_after, shift
    )
