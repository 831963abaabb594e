"""Windowed streaming aggregations, kept in Spark's state store and bounded by a watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    session_window,
    when,
    window,
)

from motewatch.defaults import (
    ALERT_THRESHOLD,
    CLIMATE_METRICS,
    HUMIDITY,
    PM25,
    WATERMARK_DELAY,
    WINDOW,
)
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.functions.times import HOUR, to_interval_string
from motewatch.operators.devices import parse_device_readings
from motewatch.operators.enrich import with_country
from motewatch.operators.readings import (
    filter_finite,
    is_plausible,
    filter_valid_positions,
    filter_pm25,
)
from motewatch.operators.records import parse_message_readings
from motewatch.operators.statistics import (
    WATERMARK_COLUMN,
    WATERMARK_SHIFT,
    aggregate_by_window,
    with_watermark,
    with_window_bounds,
)

# Start ``sessionize_incidents`` queries with this setting. Each task then merges its alerts into
# sessions before the shuffle, which avoids sending all of the busiest country's alerts to one task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sliding_region_means(
    readings: DataFrame,
    countries: DataFrame,
    length: timedelta = HOUR,
    slide: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate PM2.5 per region over sliding windows of ``length`` that start every ``slide``.

    Readings are pre-aggregated into tumbling windows of size ``slide``, so only the partial
    aggregates, not the raw readings, are replicated into each overlapping window.
    """
    if length % slide:
        raise ValueError(
            f"a window of {length} is not a whole number of steps of {slide}"
        )
    enriched = with_watermark(with_country(filter_pm25(readings), countries), delay)
    partials = enriched.groupBy(
        window(WATERMARK_COLUMN, to_interval_string(slide)), "region"
    ).agg(
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
        count("*").alias("samples"),
    )
    windows = partials.groupBy(
        window("window", to_interval_string(length), to_interval_string(slide)),
        "region",
    ).agg(
        (F.sum("total") / F.sum("samples")).alias("avg_val"),
        F.max("peak").alias("max_val"),
        F.sum("samples").alias("sample_count"),
    )
    return with_window_bounds(windows, WATERMARK_SHIFT)


def sessionize_incidents(
    anomalies: DataFrame,
    session_gap: timedelta = timedelta(minutes=15),
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Group each country's alerts into incidents separated by gaps longer than ``session_gap``."""
    sessions = with_watermark(anomalies, delay).groupBy(
        "country", session_window(WATERMARK_COLUMN, to_interval_string(session_gap))
    )
    return sessions.agg(
        F.min("event_time").alias("first_alert"),
        F.max("event_time").alias("last_alert"),
        count("*").alias("alerts"),
        F.max("value").alias("peak"),
    ).drop("session_window")


def fog_alerts(
    readings: DataFrame,
    length: timedelta = timedelta(minutes=30),
    threshold: float = ALERT_THRESHOLD,
    fog_humidity: float = 90.0,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate alerts and humidity per site and window; optical sensors mistake fog for dust.

    Both metrics feed a single aggregation. A stream-stream join would keep every reading in state
    and pair each alert with every humidity reading in the window.
    """
    is_alert = (col("metric") == PM25) & (col("value") > threshold)
    is_humidity = is_plausible(HUMIDITY)
    filtered = filter_valid_positions(filter_finite(readings, "event_time")).filter(
        is_alert | is_humidity
    )
    aggregates = [
        count_if(is_alert).alias("alerts"),
        F.max(when(is_alert, col("value"))).alias("peak"),
        F.max(when(is_humidity, col("value"))).alias("max_humidity"),
    ]
    windows = aggregate_by_window(
        with_watermark(filtered, delay), SITE_COLUMNS, aggregates, length
    )
    return windows.filter(col("alerts") > 0).select(
        *SITE_COLUMNS,
        "window_start",
        "alerts",
        "peak",
        "max_humidity",
        (col("max_humidity") >= fog_humidity).alias("foggy"),
    )


def device_statistics(
    requests: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate temperature and humidity per window and device."""
    readings = with_watermark(parse_device_readings(requests), delay)
    return aggregate_by_window(readings, ["device_id", "metric"]).drop("window_end")


def combined_climate(
    messages: DataFrame, requests: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate temperature and humidity per window across feed and device readings.

    Each source has its own watermark, so the faster source cannot make the other's readings late.
    """

    def prepare_source(readings: DataFrame, from_feed: bool) -> DataFrame:
        filtered = filter_finite(readings).filter(col("metric").isin(*CLIMATE_METRICS))
        tagged = filtered.select(
            "event_time", "metric", "value", lit(from_feed).alias("from_feed")
        )
        return with_watermark(tagged, delay)

    feed = prepare_source(parse_message_readings(messages), from_feed=True)
    devices = prepare_source(parse_device_readings(requests), from_feed=False)
    aggregates = [
        count_if("from_feed").alias("feed_samples"),
        count_if(~col("from_feed")).alias("device_samples"),
        avg("value").alias("avg_val"),
    ]
    return aggregate_by_window(feed.unionByName(devices), ["metric"], aggregates).drop(
        "window_end"
    )
