"""One-hour-ahead forecasts using a single model shared by all sensors.

Features describe a sensor at the end of an hour. Their window frames end at that hour, which
prevents data leakage from the hour being forecast.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    struct,
    tanh,
    when,
    zeroifnull,
)

from motewatch.defaults import ALERT_THRESHOLD
from motewatch.folders import cut_lineage
from motewatch.functions.times import HOUR, time_bucket_start
from motewatch.models.linear import fit_logistic, fit_ridge
from motewatch.operators.readings import (
    sensor_hour_window,
    hour_start,
    filter_non_negative,
    aggregate_by_hour,
    filter_pm25,
)

# A change in log level above this (about 3x) is treated as a spike, not a change in air quality.
JUMP_THRESHOLD = 1.1

# Prior for sensors with no history: one spike per this many readings.
_READINGS_PER_SPIKE = 200


def level_forecasts(readings: DataFrame, learn_before: datetime) -> DataFrame:
    """Return predicted and actual log PM2.5 for each hour from ``learn_before`` onwards.

    The model predicts the change from the previous hour. It learns that trends persist, spikes
    revert, and an hour's last reading is more predictive than its mean.
    """
    log_value = log1p("value")
    hourly_stats = aggregate_by_hour(
        filter_non_negative(filter_pm25(readings, "sensor_id")),
        ["sensor_id"],
        previous=log1p(avg("value")),
        typical=avg(log_value),
        lowest=F.min(log_value),
        latest=_latest_value(log_value),
    )
    level, delta = col("previous"), _step("typical")
    features = {
        "to_latest": col("latest") - level,
        "to_lowest": col("lowest") - level,
        "to_typical": col("typical") - level,
        "to_recent": _trailing_mean("typical", hours=3) - level,
        "to_daily": _trailing_mean("typical", hours=24) - level,
        "step": delta,
        "jump_up": _excess(delta, JUMP_THRESHOLD),
        "jump_down": _excess(-delta, JUMP_THRESHOLD),
        "late_spike": _excess(col("latest") - col("lowest"), JUMP_THRESHOLD),
    }
    examples = _build_labelled_examples(hourly_stats, features, outcome=level)
    examples = examples.withColumns(
        {"hour": col("hour") + 1, "change": col("outcome") - level}
    )

    model = fit_ridge(
        examples.filter(_hour_ends_by(learn_before)),
        list(features),
        "change",
        penalty=1e-3,
    )
    return examples.filter(hour_start() >= learn_before).select(
        "sensor_id",
        hour_start(),
        col("outcome").alias("actual"),
        level,
        (level + model.value()).alias("predicted"),
    )


def alert_risks(
    readings: DataFrame, learn_before: datetime, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Predict next-hour alert probability for each alert-free hour from ``learn_before`` onwards.

    Alerts are caused by smog build-up, captured by the level and its trend, and by spikes, which
    are more likely for sensors that have spiked more often or report more frequently.
    """
    log_value = log1p(greatest("value", lit(0.0)))
    hourly_stats = aggregate_by_hour(
        filter_pm25(readings, "sensor_id"),
        ["sensor_id"],
        peak=F.max("value"),
        level=F.max(log_value),
        latest=_latest_value(log_value),
        reports=count("*"),
    ).withColumn("step", _step("level"))

    elevated_level = math.log(threshold / 4)
    excess_level = _excess(col("level"), elevated_level)
    is_spike = col("step") > JUMP_THRESHOLD
    features = {
        "height": excess_level,
        "latest_height": _excess(col("latest"), elevated_level),
        "climb": excess_level * tanh("step"),
        "spike_height": excess_level * is_spike.cast("double"),
        "daily_level": _trailing_mean("level", hours=24),
        "pace": log(_trailing_mean("reports", hours=24)),
        "spike_rate": _cumulative_log_rate(is_spike),
        "false_alert_rate": _cumulative_log_rate(is_spike & (col("peak") > threshold)),
    }
    examples = _build_labelled_examples(
        hourly_stats, features, outcome=col("peak") > threshold
    )
    alert_free_examples = examples.filter(col("peak") <= threshold)

    training_examples = alert_free_examples.filter(_hour_ends_by(learn_before - HOUR))
    model = fit_logistic(training_examples, list(features), "outcome", penalty=1e-3)
    return alert_free_examples.filter(hour_start() >= learn_before).select(
        "sensor_id",
        hour_start(),
        "peak",
        col("outcome").alias("alerted"),
        model.probability().alias("risk"),
    )


def _build_labelled_examples(
    hours: DataFrame, features: dict[str, Column], outcome: Column
) -> DataFrame:
    """Add features and the next consecutive hour's ``outcome``, dropping rows without one."""
    has_next_hour = lead("hour").over(sensor_hour_window()) == col("hour") + 1
    next_outcome = when(has_next_hour, lead(outcome).over(sensor_hour_window()))
    examples = hours.withColumns({**features, "outcome": next_outcome})
    return cut_lineage(examples.filter(col("outcome").isNotNull()))


def _hour_ends_by(cutoff: datetime) -> Column:
    return time_bucket_start(col("hour") + 1, HOUR) <= cutoff


def _latest_value(value: Column) -> Column:
    return F.max(struct("event_time", value.alias("value")))["value"]


def _step(column: str) -> Column:
    return zeroifnull(col(column) - lag(column).over(sensor_hour_window()))


def _trailing_mean(column: str, hours: int) -> Column:
    return avg(column).over(
        sensor_hour_window().rangeBetween(1 - hours, Window.currentRow)
    )


def _excess(value: Column, threshold: float) -> Column:
    return greatest(value - threshold, lit(0.0))


def _cumulative_log_rate(condition: Column) -> Column:
    event_count = count_if(condition).over(sensor_hour_window())
    reading_count = F.sum("reports").over(sensor_hour_window())
    return log((event_count + 0.5) / (reading_count + 0.5 * _READINGS_PER_SPIKE))
