"""Lagged cross-correlation of PM2.5 levels between countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    least,
    lit,
    stddev_pop,
    when,
)

from motewatch.operators.readings import aggregate_by_hour, filter_pm25
from motewatch.operators.sizing import spread

# A series with a standard deviation below this is treated as constant, so its correlation is null.
_MIN_DEVIATION = 1e-9


def compute_lagged_correlations(
    readings: DataFrame, lags_hours: Sequence[int] = (0, 3, 6), min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means per leader country, follower country and lag.

    Readings are first aggregated to one mean per country and hour, and country codes with fewer
    than ``min_hours`` hours are filtered out. The size of the self-join therefore depends only on
    the number of countries and hours, not on the number of readings.
    """
    hourly_means = aggregate_by_hour(
        filter_pm25(readings, "country"), ["country"], mean=avg("value")
    )
    with_counts = hourly_means.withColumn(
        "hours", count("*").over(Window.partitionBy("country"))
    )
    series = with_counts.filter(col("hours") >= min_hours).drop("hours")

    leaders = (
        series.toDF("leader", "hour", "leading")
        .withColumn("lag_hours", explode(lit(list(lags_hours))))
        .withColumn("hour", col("hour") + col("lag_hours"))
    )
    pairs = spread(leaders, "hour").join(
        series.toDF("follower", "hour", "following"), "hour"
    )
    stddevs = [stddev_pop(column) for column in ("leading", "following")]
    coefficient = covar_pop("leading", "following") / (stddevs[0] * stddevs[1])
    return (
        pairs.filter(col("leader") != col("follower"))
        .groupBy("leader", "follower", "lag_hours")
        .agg(
            count("*").alias("hours"),
            when(least(*stddevs) >= _MIN_DEVIATION, coefficient).alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )
