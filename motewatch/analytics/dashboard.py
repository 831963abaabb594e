"""Dashboard panels and legends, computed from the statistics and anomaly tables.

Statistics are filtered and timestamped by window end. In a time series, the ``metric`` column
holds the series label (a country or region), because that is what charting tools expect.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from motewatch import defaults
from motewatch.defaults import PM25
from motewatch.functions.times import Period, slot_start
from motewatch.functions.values import all_not_null
from motewatch.schemas import ANOMALIES, WINDOW_STATS, ResultTable


def filter_by_period(df: DataFrame, table: ResultTable, period: Period) -> DataFrame:
    return df.filter(period.covers(table.time_column))


def filter_by_metric(df: DataFrame, metric: str = PM25) -> DataFrame:
    return df.filter(col("metric") == metric)


def severity(count: Column) -> Column:
    """Map an anomaly count to its severity colour."""
    return (
        when(count >= defaults.RED_THRESHOLD, "red")
        .when(count >= defaults.ORANGE_THRESHOLD, "orange")
        .otherwise("green")
    )


def country_series(
    statistics: DataFrame, period: Period, metric: str = PM25
) -> DataFrame:
    """Return each country's time series, with one point per stored row, sorted by time."""
    return (
        _get_country_series(statistics, period, metric)
        .toDF("time", "metric", "value")
        .sort("time")
    )


def region_series(
    statistics: DataFrame, period: Period, metric: str = PM25
) -> DataFrame:
    """Return one point per window and region, sorted by time. Countries are weighted equally."""
    return (
        _get_region_series(statistics, period, metric)
        .toDF("time", "metric", "value")
        .sort("time")
    )


def compute_legend_stats(
    statistics: DataFrame, period: Period, metric: str = PM25
) -> DataFrame:
    """Return the latest value of every series and the maximum of each country series."""
    countries = _get_country_series(statistics, period, metric).withColumn(
        "kind", lit("country")
    )
    regions = _get_region_series(statistics, period, metric).withColumn(
        "kind", lit("region")
    )
    series = countries.unionByName(regions).groupBy("kind", "label")
    return series.agg(
        F.max("time").alias("last_time"),
        F.max(struct("time", "value"))["value"].alias("last_val"),
        when(col("kind") == "country", F.max("value")).alias("max_val"),
    )


def anomaly_count(anomalies: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the anomaly count and severity, even if the count is zero."""
    counts = filter_by_period(anomalies, ANOMALIES, period).agg(
        F.count("*").alias("anomalies")
    )
    return counts.withColumn("severity", severity(col("anomalies")))


def compute_severity_history(
    anomalies: DataFrame, interval: timedelta = defaults.DASHBOARD_RANGE
) -> DataFrame:
    """Return the anomaly count and severity for each non-empty, clock-aligned interval."""
    periods = anomalies.groupBy(
        slot_start("event_time", interval).alias("period_start")
    )
    counts = periods.agg(F.count("*").alias("anomalies"))
    return counts.withColumn("severity", severity(col("anomalies")))


def recent_anomalies(
    anomalies: DataFrame, period: Period, limit: int = defaults.RECENT_ANOMALIES
) -> DataFrame:
    """Return the latest anomalies, breaking ties deterministically so refreshes are stable."""
    period_anomalies = filter_by_period(anomalies, ANOMALIES, period).select(
        "event_time", "country", "sensor_id", "sensor_type", "metric", "value"
    )
    tiebreakers = ("sensor_id", "value", "country", "sensor_type", "metric")
    return period_anomalies.orderBy(
        desc("event_time"), *map(asc_nulls_last, tiebreakers)
    ).limit(limit)


def top_countries(
    statistics: DataFrame, period: Period, limit: int = defaults.TOP_COUNTRIES
) -> DataFrame:
    """Return the top countries by sample count across all metrics. Names fall back to codes."""
    country_stats = filter_by_period(statistics, WINDOW_STATS, period).filter(
        all_not_null("country")
    )
    totals = country_stats.groupBy(
        coalesce("country_name", "country").alias("country")
    ).agg(F.sum("sample_count").alias("samples"))
    return totals.orderBy(desc("samples"), "country").limit(limit)


def count_anomalies_by_region(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("region").agg(F.count("*").alias("anomalies"))


def compute_country_severity(
    anomalies: DataFrame, countries: DataFrame, period: Period
) -> DataFrame:
    """Return each known country's anomaly count and severity, plus its previous-period count."""
    both_periods = Period(period.start - period.length, period.end)
    is_current = col("event_time") >= period.start
    counts = (
        filter_by_period(anomalies, ANOMALIES, both_periods)
        .groupBy(col("country").alias("country_code"))
        .agg(
            count_if(is_current).alias("anomalies"),
            count_if(~is_current).alias("previous_anomalies"),
        )
    )
    country_lookup = countries.select("country_code", "country_name")
    country_counts = country_lookup.join(counts, "country_code", "left").fillna(0)
    return country_counts.withColumn("severity", severity(col("anomalies")))


def panels(
    statistics: DataFrame, anomalies: DataFrame, period: Period, metric: str = PM25
) -> DataFrame:
    """Union all five panels into one query with ``panel``, ``time``, ``label`` and ``value``."""
    if metric not in defaults.DASHBOARD_METRICS:
        raise ValueError(
            f"the metric must be one of {defaults.DASHBOARD_METRICS}, not {metric!r}"
        )
    null_col = lit(None)
    panel_dfs = {
        "country_series": _get_country_series(statistics, period, metric),
        "region_series": _get_region_series(statistics, period, metric),
        "top_countries": top_countries(statistics, period).select(
            null_col, "country", "samples"
        ),
        "anomaly_count": anomaly_count(anomalies, period).select(
            null_col, null_col, "anomalies"
        ),
        "recent_anomalies": recent_anomalies(anomalies, period).select(
            "event_time", "country", "value"
        ),
    }
    labelled_dfs = [
        df.toDF("time", "label", "value").select(
            lit(panel).alias("panel"), "time", "label", col("value").cast("double")
        )
        for panel, df in panel_dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _select_time_series(
    statistics: DataFrame, period: Period, metric: str, label_column: str
) -> DataFrame:
    filtered = filter_by_metric(
        filter_by_period(statistics, WINDOW_STATS, period), metric
    ).filter(all_not_null(label_column))
    return filtered.select("window_end", label_column, "avg_val").toDF(
        "time", "label", "value"
    )


def _get_country_series(
    statistics: DataFrame, period: Period, metric: str
) -> DataFrame:
    return _select_time_series(statistics, period, metric, "country")


def _get_region_series(statistics: DataFrame, period: Period, metric: str) -> DataFrame:
    points = _select_time_series(statistics, period, metric, "region")
    return points.groupBy("time", "label").agg(avg("value").alias("value"))
