"""Common filters and initial aggregations for analyses of archived readings.

The aggregations also limit skew from high-volume sensors or sites: each is reduced to at most one
row per second or per hour, regardless of how many it sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, lag, row_number
from pyspark.sql.window import WindowSpec

from motewatch.defaults import HUMIDITY, PM25, TEMPERATURE
from motewatch.functions.geo import SITE_COLUMNS, has_valid_position
from motewatch.functions.times import (
    DAY,
    HOUR,
    to_seconds,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from motewatch.functions.values import all_not_null, is_finite
from motewatch.operators.sizing import MAX_SALTED_KEYS

# Values outside these ranges are sensor error codes, not real measurements.
_PLAUSIBLE_RANGES = {HUMIDITY: (0, 100), TEMPERATURE: (-90, 60)}


def filter_finite(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Return readings with a finite value and no nulls in ``required_cols``."""
    return readings.filter(is_finite(col("value")) & all_not_null(*required_cols))


def filter_pm25(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Return finite PM2.5 readings with no nulls in ``event_time`` or ``required_cols``."""
    return filter_finite(readings, "event_time", *required_cols).filter(
        col("metric") == PM25
    )


def filter_valid_positions(readings: DataFrame) -> DataFrame:
    return readings.filter(has_valid_position())


def filter_non_negative(readings: DataFrame) -> DataFrame:
    return readings.filter(col("value") >= 0)


def is_plausible(metric: str) -> Column:
    """Check whether a row is a reading of the given climate metric within its plausible range."""
    return (col("metric") == metric) & col("value").between(*_PLAUSIBLE_RANGES[metric])


def get_distinct_sites(readings: DataFrame) -> DataFrame:
    return filter_valid_positions(readings).select(*SITE_COLUMNS).distinct()


def aggregate_max_per_timestamp(
    readings: DataFrame, keys: Sequence[str], by_day: bool = False
) -> DataFrame:
    """Return the maximum ``value`` per key and ``event_time``.

    With ``by_day``, the result has a UTC ``day`` column, is partitioned by key and day, and is
    sorted by time within each. Matching downstream windows then need no extra shuffle or sort.
    """
    if not by_day:
        return readings.groupBy(*keys, "event_time").agg(F.max("value").alias("value"))

    day = utc_day("event_time")
    partitioned = (
        _preaggregate_hot_keys(readings, keys)
        .repartition(*keys, day)
        .withColumn("day", day)
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("event_time", desc("value"))
    is_new_time = lag("event_time").over(day_window) < col("event_time")
    is_peak = (row_number().over(day_window) == 1) | is_new_time
    return partitioned.withColumn("is_peak", is_peak).filter("is_peak").drop("is_peak")


def aggregate_by_hour(
    readings: DataFrame, keys: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Aggregate per key and ``hour``, the number of whole hours since the Unix epoch."""
    grouped = readings.groupBy(
        *keys, time_bucket_index("event_time", HOUR).alias("hour")
    )
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def hour_start(output_col: str = "hour_start", hour_col: str = "hour") -> Column:
    """Convert an epoch hour to its start timestamp."""
    return time_bucket_start(col(hour_col), HOUR).alias(output_col)


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Return the ``mean`` PM2.5 per sensor and ``hour``."""
    return aggregate_by_hour(
        filter_pm25(readings, "sensor_id"), ["sensor_id"], mean=avg("value")
    )


def sensor_hour_window() -> WindowSpec:
    """Return a window partitioned by sensor and ordered by hour.

    Even the highest-volume sensor has fewer than 9,000 hourly rows per year.
    """
    return Window.partitionBy("sensor_id").orderBy("hour")


def _preaggregate_hot_keys(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select keys, times and values, reducing hot keys to their maximum per timestamp.

    A (key, day) pair is hot if it has more rows than there are seconds in a day. Detecting hot
    pairs costs one scan, and aggregating them another if any exist. Only the ``MAX_SALTED_KEYS``
    largest are broadcast; any other pair holds less than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    group_cols = [*keys, "day"]
    dated = readings.select(
        *keys, "event_time", "value", utc_day("event_time").alias("day")
    )
    hot_keys = dated.groupBy(*group_cols).count().filter(col("count") > to_seconds(DAY))
    top_hot_keys = broadcast(
        hot_keys.orderBy(desc("count"), *group_cols).limit(MAX_SALTED_KEYS)
    )
    preaggregated = aggregate_max_per_timestamp(
        dated.join(top_hot_keys, group_cols, "left_semi"), keys
    )
    return (
        dated.join(top_hot_keys, group_cols, "left_anti")
        .drop("day")
        .unionByName(preaggregated)
    )
