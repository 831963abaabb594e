"""Order-dependent operations on series that may be too long for one task.

A window over a whole series would send all rows of a hot key to a single task. These operators
split each series into chunks of bounded size, process the chunks in parallel, and then merge the
results using only the first and last row of each chunk.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
)

from motewatch.folders import cut_lineage
from motewatch.functions.times import utc_day


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column
) -> DataFrame:
    """Add ``next``: the non-key columns of the next row in the series, or null for the last row.

    ``order_col`` must be unique within a series, and ``chunk`` non-decreasing in that order.
    """
    row_struct = struct(*[name for name in df.columns if name not in keys])
    chunk_window = Window.partitionBy(*keys, chunk).orderBy(order_col)
    with_lead = df.select(
        "*",
        lead(row_struct).over(chunk_window).alias("next"),
        lag(order_col).over(chunk_window).isNull().alias("opens_chunk"),
    )
    is_chunk_end = col("next").isNull()
    chunk_ends = (
        with_lead.filter(col("opens_chunk") | is_chunk_end)
        .withColumn(
            "beyond",
            lead(row_struct).over(Window.partitionBy(*keys).orderBy(order_col)),
        )
        .filter(is_chunk_end)
        .select(*df.columns, col("beyond").alias("next"))
    )
    return with_lead.filter(~is_chunk_end).drop("opens_chunk").unionByName(chunk_ends)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column
) -> DataFrame:
    """Add ``number``, the 1-based row number within each series.

    The requirements of ``with_next_row`` apply, and the keys must not be null.
    """
    chunked = df.withColumn("chunk", chunk)
    chunk_sizes = chunked.groupBy(*keys, "chunk").agg(count("*").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("chunk"))
    offsets = chunk_sizes.withColumn("before", cumulative_size - col("size"))
    chunk_row_number = row_number().over(
        Window.partitionBy(*keys, "chunk").orderBy(order_col)
    )
    joined = chunked.join(offsets, [*keys, "chunk"])
    return joined.select(
        *df.columns, (col("before") + chunk_row_number).alias("number")
    )


def runs(
    points: DataFrame,
    keys: Sequence[str],
    label: Column,
    max_gap: timedelta | None = None,
    min_points: int = 1,
    day: str | None = None,
) -> DataFrame:
    """Group consecutive points that share a ``label`` and are at most ``max_gap`` apart into runs.

    ``points`` must have a ``value`` and one row per key and ``event_time``. A null label ends a run
    without starting a new one. Each run of at least ``min_points`` yields the keys, ``label``,
    ``started_at``, ``ended_at``, ``points``, ``peak`` (its maximum value) and ``next_at``, the
    timestamp of the next point in the series, if any.

    If the input is already partitioned by key and UTC day and sorted, pass the day column's name
    as ``day`` to avoid reshuffling it.
    """
    point_segments = points.select(
        *keys,
        (col(day) if day else utc_day("event_time")).alias("day"),
        label.alias("label"),
        col("event_time").alias("started_at"),
        col("event_time").alias("ended_at"),
        lit(1).alias("points"),
        col("value").alias("peak"),
        lit(None).cast("timestamp").alias("next_at"),
    )
    is_day_boundary = col("is_first") | col("next_at").isNull()
    has_label = col("label").isNotNull()
    is_valid_run = has_label & (col("points") >= min_points)

    # Most points can be ruled out of any valid run by checking only the previous and next row.
    marked = _mark_run_boundaries(point_segments, [*keys, "day"], max_gap)
    is_candidate = has_label & ~col("is_alone") if min_points > 1 else has_label
    daily_runs = _merge_run_segments(
        marked.filter(is_day_boundary | is_candidate), [*keys, "day"]
    )
    daily_runs = cut_lineage(
        daily_runs.filter(is_day_boundary | is_valid_run).drop("day")
    )

    boundary_runs = _merge_run_segments(
        _mark_run_boundaries(daily_runs.filter(is_day_boundary), keys, max_gap), keys
    )
    return (
        daily_runs.filter(~is_day_boundary)
        .unionByName(boundary_runs)
        .filter(is_valid_run)
        .drop("is_first")
    )


def with_preceding_max(
    df: DataFrame, name: str, value: str, order_col: str, chunk: Column
) -> DataFrame:
    """Add column ``name``: the maximum ``value`` over all rows with a strictly lower ``order_col``.

    ``chunk`` must be non-decreasing in ``order_col``. Only one row per chunk is sorted globally.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    chunked = df.withColumn("chunk", chunk)
    preceding_chunk_max = (
        chunked.groupBy("chunk")
        .agg(F.max(value).alias("top"))
        .select(
            "chunk",
            F.max("top")
            .over(Window.orderBy("chunk").rowsBetween(*preceding_frame))
            .alias(name),
        )
    )
    chunk_window = (
        Window.partitionBy("chunk").orderBy(order_col).rangeBetween(*preceding_frame)
    )
    joined = chunked.join(preceding_chunk_max, "chunk")
    return joined.select(
        *df.columns, greatest(name, F.max(value).over(chunk_window)).alias(name)
    )


def _mark_run_boundaries(
    pieces: DataFrame, keys: Sequence[str], max_gap: timedelta | None
) -> DataFrame:
    """Set ``breaks`` on each segment that does not continue the previous one.

    A segment with a non-null ``next_at`` is already known to end its run and is never extended.
    """
    series_window = Window.partitionBy(*keys).orderBy("started_at")
    label = col("label")
    previous_end = lag("ended_at").over(series_window)
    continues_run = (
        previous_end.isNotNull()
        & lag("next_at").over(series_window).isNull()
        & lag(label).over(series_window).eqNullSafe(label)
    )
    if max_gap is not None:
        gap_micros = unix_micros("started_at") - unix_micros(previous_end)
        continues_run &= gap_micros <= max_gap // timedelta(microseconds=1)
    return pieces.withColumns(
        {
            "is_first": previous_end.isNull(),
            "breaks": ~continues_run,
            "is_alone": ~continues_run
            & ~lead(label).over(series_window).eqNullSafe(label),
            "next_at": coalesce("next_at", lead("started_at").over(series_window)),
        }
    )


def _merge_run_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments into runs, starting a new run wherever ``breaks`` is true."""
    series_window = Window.partitionBy(*keys).orderBy("started_at")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        segments.withColumn("run", count_if("breaks").over(cumulative_window))
        .groupBy(*keys, "run", "label")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            F.max("peak").alias("peak"),
            max_by("next_at", "ended_at").alias("next_at"),
            bool_or("is_first").alias("is_first"),
        )
        .drop("run")
    )
