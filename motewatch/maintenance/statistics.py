"""Merge and compact the duplicate and partial statistics appended by retries and separate runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from motewatch.defaults import WINDOW
from motewatch.folders import Folder
from motewatch.functions.times import HOUR, time_bucket_index, time_bucket_start
from motewatch.maintenance.checks import require_equal
from motewatch.operators.statistics import (
    STAT_COLUMNS,
    SERIES_KEY,
    WINDOW_KEY,
    merged_stat_aggregates,
    aggregate_by_window,
)
from motewatch.schemas import WINDOW_STATS
from motewatch.sinks.parquet import UpsertTable, rewrite_table

_MERGED_SCHEMA = StructType(
    [
        *[WINDOW_STATS.schema[name] for name in (*WINDOW_KEY, *STAT_COLUMNS)],
        StructField("action", StringType()),
    ]
)


class MergedStatistics:
    """Statistics with one row per window, country and metric, which late readings can update.

    ``action`` records a row's source: ``kept`` for imported history only, ``inserted`` for merged
    readings only, and ``updated`` for both.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = UpsertTable(folder, _MERGED_SCHEMA, _merge_window_stats)

    def import_history(self, statistics: DataFrame, load_id: str) -> None:
        """Import the append-only table, deduplicating identical rows as retries."""
        history = statistics.distinct().select(*WINDOW_KEY, *STAT_COLUMNS)
        self.table.merge(history.withColumn("action", lit("kept")), load_id)

    def merge(self, readings: DataFrame, load_id: str) -> None:
        """Aggregate readings by window and upsert the results. Idempotent per ``load_id``."""
        new_stats = aggregate_by_window(readings).drop("window_end")
        self.table.merge(new_stats.withColumn("action", lit("inserted")), load_id)


def compacted(
    statistics: DataFrame,
    rollup_before: datetime,
    coarse_window: timedelta = HOUR,
    fine_window: timedelta = WINDOW,
) -> DataFrame:
    """Return one row per window, country and metric, rolling older rows up to ``coarse_window``.

    Bounds are derived from ``window_start`` only, so a corrupt ``window_end`` cannot split a group.
    """

    def get_window_bound(offset: int) -> Column:
        coarse, fine = (
            time_bucket_start(time_bucket_index("window_start", size) + offset, size)
            for size in (coarse_window, fine_window)
        )
        return when(col("window_start") < rollup_before, coarse).otherwise(fine)

    bounds = [
        get_window_bound(0).alias("window_start"),
        get_window_bound(1).alias("window_end"),
    ]
    return (
        statistics.distinct()
        .groupBy(*bounds, *SERIES_KEY)
        .agg(*merged_stat_aggregates())
    )


def write_compacted(
    statistics: DataFrame, rollup_before: datetime, folder: Folder
) -> DataFrame:
    """Write the compacted table partitioned by day and read it back.

    The write is committed only if the deduplicated sample count is unchanged.
    """

    def validate_sample_count(written: DataFrame) -> None:
        require_equal(
            "samples", _count_samples(statistics.distinct()), _count_samples(written)
        )

    return rewrite_table(
        compacted(statistics, rollup_before),
        folder,
        "window_start",
        validate_sample_count,
    )


def _count_samples(statistics: DataFrame) -> int | None:
    return statistics.agg(F.sum("sample_count")).first()[0]


def _merge_window_stats(rows: DataFrame) -> DataFrame:
    is_updated = bool_or(col("action") != "kept") & bool_or(col("action") != "inserted")
    is_kept = bool_and(col("action") == "kept")
    action = when(is_updated, "updated").when(is_kept, "kept").otherwise("inserted")
    return rows.groupBy(*WINDOW_KEY).agg(
        *merged_stat_aggregates(), action.alias("action")
    )
