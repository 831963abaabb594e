"""Threshold alerts on individual readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from motewatch.defaults import ALERT_LABEL, ALERT_THRESHOLD, PM25
from motewatch.functions.values import exceeds_threshold, is_finite
from motewatch.operators.enrich import with_country
from motewatch.schemas import ANOMALIES


@dataclass(frozen=True)
class AlertRule:
    """Readings of ``metric`` strictly above ``threshold`` raise an alert named ``label``.

    NaN and positive infinity count as exceeding the threshold unless ``finite_only`` is set.
    """

    metric: str = PM25
    threshold: float = ALERT_THRESHOLD
    label: str = ALERT_LABEL
    finite_only: bool = False

    def is_broken(self) -> Column:
        value = col("value")
        is_violation = (col("metric") == self.metric) & exceeds_threshold(
            value, self.threshold
        )
        return is_violation & is_finite(value) if self.finite_only else is_violation


HIGH_PM25 = AlertRule()


def flag_anomalies(readings: DataFrame, rule: AlertRule = HIGH_PM25) -> DataFrame:
    """Return readings that violate the rule, with its label in an ``alert`` column."""
    return readings.filter(rule.is_broken()).select("*", lit(rule.label).alias("alert"))


def anomalies(
    readings: DataFrame, countries: DataFrame, rule: AlertRule = HIGH_PM25
) -> DataFrame:
    """Build the anomaly table rows. This is stateless, so late-arriving readings still alert."""
    return with_country(flag_anomalies(readings, rule), countries).select(
        *ANOMALIES.columns
    )
