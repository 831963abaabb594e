"""Historical rollups and downsampling of the statistics table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    grouping,
    inline,
    min_by,
    struct,
    when,
)

from motewatch.functions.times import time_bucket_index, utc_day
from motewatch.functions.values import all_not_null, is_finite
from motewatch.operators.statistics import (
    STAT_COLUMNS,
    SERIES_KEY,
    merged_stat_aggregates,
)


def compute_daily_rollup(statistics: DataFrame) -> DataFrame:
    """Compute sample-weighted statistics per day and metric at country, region and overall level.

    Identical rows come from retried batches and are deduplicated.
    """
    valid_stats = statistics.filter(is_finite(col("avg_val"))).distinct()
    keys = ["day", "metric", "region", "country"]
    level = (
        when(grouping("region") == 1, "all")
        .when(grouping("country") == 1, "region")
        .otherwise("country")
    )
    return (
        valid_stats.withColumn("day", utc_day("window_start"))
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(level.alias("level"), *merged_stat_aggregates())
        .select("level", *keys, *STAT_COLUMNS)
    )


def downsample(
    statistics: DataFrame, interval: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Keep each series' first, last, minimum and maximum point per ``interval`` (M4 aggregation).

    With one interval per pixel, the line chart looks the same as one drawn from all points.
    """
    valid_stats = statistics.filter(
        all_not_null(*SERIES_KEY) & is_finite(col("avg_val"))
    )
    points = valid_stats.groupBy(*SERIES_KEY, col("window_end").alias("time")).agg(
        F.max("avg_val").alias("value")
    )
    point = struct("time", "value")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("value", "time")),
        min_by(point, struct(-col("value"), "time")),
    )
    buckets = points.groupBy(*SERIES_KEY, time_bucket_index("time", interval))
    downsampled = buckets.agg(array_distinct(m4_points).alias("kept"))
    return downsampled.select(*SERIES_KEY, inline("kept"))
