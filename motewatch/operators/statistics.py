"""Tumbling-window statistics and merging of partial aggregates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, timestamp_micros, unix_micros

from motewatch.defaults import WATERMARK_DELAY, WINDOW
from motewatch.functions.times import to_interval_string
from motewatch.operators.enrich import with_country
from motewatch.schemas import WINDOW_STATS

SERIES_KEY = ("country", "metric")
WINDOW_KEY = ("window_start", *SERIES_KEY)
STAT_COLUMNS = ("avg_val", "min_val", "max_val", "sample_count")

# The shift moves year 1 past the Unix epoch and is a multiple of all common window durations.
WATERMARK_COLUMN = "stream_clock"
WATERMARK_SHIFT = timedelta(days=720_720)


def stat_aggregates() -> list[Column]:
    """Return the average, minimum, maximum and count expressions for reading values."""
    return [
        agg_func("value").alias(name)
        for agg_func, name in zip((avg, F.min, F.max, count), STAT_COLUMNS)
    ]


def merged_stat_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates, weighting averages by sample count."""
    total_samples = F.sum("sample_count")
    return [
        (F.sum(col("avg_val") * col("sample_count")) / total_samples).alias("avg_val"),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
        total_samples.alias("sample_count"),
    ]


def with_watermark(
    readings: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Add a watermark that closes windows ending at least ``delay`` before the latest event time.

    Spark's initial watermark is the Unix epoch, so readings from a sensor with a reset clock would
    immediately count as late. The watermark is therefore set on ``WATERMARK_COLUMN``, the event
    time shifted forward by ``WATERMARK_SHIFT``. Window on that column, then undo the shift with
    ``with_window_bounds``.
    """
    shifted = readings.withColumn(
        WATERMARK_COLUMN, _shift_timestamp(col("event_time"), WATERMARK_SHIFT)
    )
    return shifted.withWatermark(WATERMARK_COLUMN, to_interval_string(delay))


def with_window_bounds(windows: DataFrame, shift: timedelta = timedelta()) -> DataFrame:
    """Replace ``window`` with leading ``window_start``/``window_end`` columns, minus ``shift``."""
    bounds = {
        f"window_{bound}": _shift_timestamp(col("window")[bound], -shift)
        for bound in ("start", "end")
    }
    return windows.select(
        *(column.alias(name) for name, column in bounds.items()), "*"
    ).drop("window")


def aggregate_by_window(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    aggregates: Sequence[Column] | None = None,
    length: timedelta = WINDOW,
) -> DataFrame:
    """Aggregate batch or streaming readings by tumbling window and ``keys``.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    time_col, shift = (
        (WATERMARK_COLUMN, WATERMARK_SHIFT)
        if WATERMARK_COLUMN in readings.columns
        else ("event_time", timedelta())
    )
    window = F.window(
        time_col,
        to_interval_string(length),
        to_interval_string(length),
        to_interval_string(shift % length),
    )
    grouped = readings.groupBy(window, *keys)
    return with_window_bounds(grouped.agg(*(aggregates or stat_aggregates())), shift)


def compute_country_statistics(
    readings: DataFrame, countries: DataFrame, length: timedelta = WINDOW
) -> DataFrame:
    """Compute the statistics table rows per window, country and metric.

    Country names are joined after aggregation, so the join handles far fewer rows and streaming
    state does not depend on a lookup table that may change while a window is open.
    """
    return enrich_statistics(aggregate_by_window(readings, length=length), countries)


def enrich_statistics(windows: DataFrame, countries: DataFrame) -> DataFrame:
    return with_country(windows, countries).select(*WINDOW_STATS.columns)


def merge_windows(rows: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per window, country and metric."""
    bounds = [name for name in ("window_start", "window_end") if name in rows.columns]
    return rows.groupBy(*bounds, *SERIES_KEY).agg(*merged_stat_aggregates())


def _shift_timestamp(timestamp: Column, shift: timedelta) -> Column:
    return (
        timestamp_micros(unix_micros(timestamp) + shift // timedelta(microseconds=1))
        if shift
        else timestamp
    )
