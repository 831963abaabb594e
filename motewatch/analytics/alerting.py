"""PM2.5 alert analytics: threshold sweeps, sensor rankings, episodes and pre-alert statistics."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from motewatch.defaults import ALERT_THRESHOLD, PM25
from motewatch.functions.times import hours_bitmask, to_seconds, utc_day
from motewatch.functions.values import all_not_null
from motewatch.operators.readings import aggregate_max_per_timestamp, filter_pm25
from motewatch.operators.sequences import runs


def threshold_sweep(
    readings: DataFrame, thresholds: Sequence[int] = (25, 50, 100, 150, 250)
) -> DataFrame:
    """Count alerts and alerting sensors per country for each candidate threshold, in one pass."""
    valid_readings = readings.filter(
        (col("metric") == PM25) & all_not_null("event_time", "value")
    )
    per_sensor = valid_readings.groupBy("country", "sensor_id").agg(
        count("*").alias("readings"),
        *[
            count_if(col("value") > threshold).alias(f"above_{threshold}")
            for threshold in thresholds
        ],
    )
    has_sensor_id = all_not_null("sensor_id")
    threshold_stats = [
        struct(
            lit(threshold).alias("threshold"),
            F.sum("readings").alias("readings"),
            F.sum(f"above_{threshold}").alias("alerts"),
            count_if(has_sensor_id & (col(f"above_{threshold}") > 0)).alias(
                "alerting_sensors"
            ),
        )
        for threshold in thresholds
    ]
    per_country = per_sensor.groupBy("country").agg(
        array(*threshold_stats).alias("outcomes")
    )
    return per_country.select("country", inline("outcomes"))


def worst_sensors(
    readings: DataFrame, top_n: int = 5, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` sensors per day and country, ranked by hours above the threshold."""
    alerts = filter_pm25(readings, "sensor_id", "country").filter(
        col("value") > threshold
    )
    daily_stats = alerts.groupBy(
        utc_day("event_time").alias("day"), "country", "sensor_id"
    ).agg(
        bit_count(hours_bitmask("event_time")).alias("alert_hours"),
        F.max("value").alias("peak"),
    )
    rank_window = Window.partitionBy("day", "country").orderBy(
        desc("alert_hours"), desc("peak"), "sensor_id"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = daily_stats.select(
        "day", "country", rank, "sensor_id", "alert_hours", "peak"
    )
    return ranked.filter(col("place") <= top_n)


def find_alert_episodes(
    readings: DataFrame,
    max_gap: timedelta = timedelta(minutes=90),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Group each sensor's consecutive above-threshold readings into episodes.

    ``recovered`` is true if the episode ended with a normal reading rather than a gap in the data.
    """
    points = aggregate_max_per_timestamp(
        filter_pm25(readings, "sensor_id"), ["sensor_id"]
    )
    episodes = runs(
        points, ["sensor_id"], when(col("value") > threshold, True), max_gap
    )
    gap_seconds = unix_seconds("next_at") - unix_seconds("ended_at")
    recovered = coalesce(gap_seconds <= to_seconds(max_gap), lit(False)).alias(
        "recovered"
    )
    return episodes.select(
        "sensor_id", "started_at", "ended_at", "points", "peak", recovered
    )


def compute_pre_alert_stats(
    readings: DataFrame,
    lookback: timedelta = timedelta(hours=2),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the count, mean and maximum of the sensor's readings in each alert's lookback window.

    A sliding frame or a range join would process every reading once per later alert. Instead, time
    is bucketed into blocks of length ``lookback``. Each lookback window is then a prefix of the
    alert's block plus a suffix of the previous block, and both are running aggregates. The suffix
    is evaluated at a probe, a placeholder row inserted at the start of the lookback window.
    """
    per_timestamp = (
        filter_pm25(readings, "sensor_id")
        .groupBy("sensor_id", "event_time")
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("value"),
        )
    )
    is_alert = col("value") > threshold
    is_probe = col("is_probe")
    probe_flags = when(is_alert, lit([False, True])).otherwise(lit([False]))
    offset_seconds = when(is_probe, to_seconds(lookback)).otherwise(0)
    timeline = (
        per_timestamp.withColumn("is_probe", explode(probe_flags))
        .withColumn("second", unix_seconds("event_time") - offset_seconds)
        .withColumn("block", floor(col("second") / to_seconds(lookback)))
    )

    block_window = Window.partitionBy("sensor_id", "block")
    prefix_window = block_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("second")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def build_partial_agg(
        agg_func: Callable[[Column], Column], column_name: str
    ) -> Column:
        agg_expr = agg_func(when(~is_probe, col(column_name)))
        return when(is_probe, agg_expr.over(suffix_window)).otherwise(
            agg_expr.over(prefix_window)
        )

    partial_stats = timeline.withColumns(
        {
            "n": build_partial_agg(F.sum, "n"),
            "total": build_partial_agg(F.sum, "total"),
            "top": build_partial_agg(F.max, "value"),
        }
    )
    alerts = partial_stats.filter(is_alert).groupBy("sensor_id", "event_time", "value")
    return alerts.agg(
        zeroifnull(F.sum("n")).alias("prior_count"),
        (F.sum("total") / F.sum("n")).alias("prior_mean"),
        F.max("top").alias("prior_max"),
    )
