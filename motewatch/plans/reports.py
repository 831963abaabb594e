"""Dashboard and reporting jobs over the stored statistics and mirrored anomalies."""

from pyspark.sql import DataFrame, SparkSession

from motewatch.analytics import dashboard, history
from motewatch.defaults import PM25
from motewatch.functions.times import Period
from motewatch.plans.timeline import DASHBOARD_PERIOD
from motewatch.schemas import WINDOW_STATS
from motewatch.sources.archive import read_table


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    metric: str = PM25,
) -> DataFrame:
    """Compute all five dashboard panels in one query."""
    return dashboard.panels(
        _read_statistics(spark, data_dir),
        _read_anomalies(spark, data_dir),
        period,
        metric,
    )


def time_range_filter(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Filter the statistics to windows that end within the period."""
    return dashboard.filter_by_period(
        _read_statistics(spark, data_dir), WINDOW_STATS, period
    )


def metric_filter(spark: SparkSession, data_dir: str, metric: str = PM25) -> DataFrame:
    """Filter the statistics to a single metric."""
    return dashboard.filter_by_metric(_read_statistics(spark, data_dir), metric)


def country_series(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    metric: str = PM25,
) -> DataFrame:
    """Return a time series of a metric's five-minute averages for each country."""
    return dashboard.country_series(_read_statistics(spark, data_dir), period, metric)


def region_series(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    metric: str = PM25,
) -> DataFrame:
    """Return a metric's time series per region, as the unweighted mean of country averages."""
    return dashboard.region_series(_read_statistics(spark, data_dir), period, metric)


def series_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    metric: str = PM25,
) -> DataFrame:
    """Compute chart legend values: the latest value per series and the maximum per country."""
    return dashboard.compute_legend_stats(
        _read_statistics(spark, data_dir), period, metric
    )


def anomaly_count(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Return the anomaly count and severity colour for the period."""
    return dashboard.anomaly_count(_read_anomalies(spark, data_dir), period)


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count and severity colour for each six-hour window with anomalies."""
    return dashboard.compute_severity_history(_read_anomalies(spark, data_dir))


def recent_anomalies(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Return the 100 most recent anomalies in the period."""
    return dashboard.recent_anomalies(_read_anomalies(spark, data_dir), period)


def top_countries(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Rank the top 15 countries by sample count in the period."""
    return dashboard.top_countries(_read_statistics(spark, data_dir), period)


def anomalies_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all mirrored anomalies per region."""
    return dashboard.count_anomalies_by_region(_read_anomalies(spark, data_dir))


def country_severity(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Compare each known country's anomaly count and severity colour with the previous period."""
    countries_df = read_table(spark, data_dir, "countries")
    return dashboard.compute_country_severity(
        _read_anomalies(spark, data_dir), countries_df, period
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the statistics to daily aggregates at country, region and network level."""
    return history.compute_daily_rollup(_read_statistics(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample country series for long charts to each bucket's first, last, min and max."""
    return history.downsample(_read_statistics(spark, data_dir))


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_window_stats")


def _read_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_anomalies")
