"""Detect faulty PM2.5 sensors from their readings, using field inspections as training labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    log1p,
    min_by,
    percent_rank,
    sqrt,
    stddev_pop,
    struct,
    tanh,
    when,
    zeroifnull,
)

from motewatch.defaults import PM25
from motewatch.folders import cut_lineage
from motewatch.functions.values import all_not_null
from motewatch.models.forecasts import JUMP_THRESHOLD
from motewatch.models.linear import fit_logistic
from motewatch.operators.readings import (
    sensor_hour_window,
    filter_finite,
    aggregate_by_hour,
)

# Outdoor air is rarely below this log level, which is under 2 micrograms per cubic metre.
_DEAD_SENSOR_THRESHOLD = 1.0


def extract_fault_features(readings: DataFrame) -> DataFrame:
    """Return one row per PM2.5 sensor, with a feature for each failure mode.

    The failure modes are stuck values, spikes, near-zero output, noise and drift.
    """

    def sqrt_fraction(condition: Column) -> Column:
        return sqrt(avg(condition.cast("double")))

    # Negative values are error codes. Treat them as null so their sensor still gets a row.
    log_value = when(col("value") >= 0, log1p("value"))
    hourly_stats = aggregate_by_hour(
        filter_finite(readings, "sensor_id").filter(col("metric") == PM25),
        ["sensor_id"],
        level=avg(log_value),
        high=F.max(log_value),
        low=F.min(log_value),
        reports=count("*"),
    )
    hourly_deltas = hourly_stats.withColumns(
        {
            f"{name}_step": col(name) - lag(name).over(sensor_hour_window())
            for name in ("level", "high", "low")
        }
    ).withColumn("progress", percent_rank().over(sensor_hour_window()))

    feature_exprs = {
        "frozen": sqrt_fraction((col("high_step") == 0) & (col("low_step") == 0)),
        "spiky": sqrt(
            count_if(col("high_step") > JUMP_THRESHOLD) / (F.sum("reports") + 10)
        ),
        "dead": sqrt_fraction(col("level") < _DEAD_SENSOR_THRESHOLD),
        "noisy": avg(tanh(F.abs("level_step"))),
        "drift": F.abs(covar_pop("level", "progress")),
        "usual_level": avg("level"),
        "variation": stddev_pop("level"),
    }
    return hourly_deltas.groupBy("sensor_id").agg(
        *[zeroifnull(expr).alias(name) for name, expr in feature_exprs.items()]
    )


def compute_fault_scores(
    readings: DataFrame, inspections: DataFrame, test_start: datetime
) -> DataFrame:
    """Return each PM2.5 sensor's fault probability and its earliest inspection label, if any.

    Sensors first inspected at or after ``test_start`` are held out: their labels affect no score.
    """
    labelled_inspections = inspections.filter(all_not_null("faulty"))
    labels = labelled_inspections.groupBy("sensor_id").agg(
        when(F.min("inspected_at") < test_start, "train")
        .otherwise("test")
        .alias("role"),
        min_by("faulty", struct("inspected_at", "inspection_id")).alias("label"),
    )
    features = extract_fault_features(readings)
    dataset = cut_lineage(
        features.join(labels, "sensor_id", "left").fillna({"role": "unlabelled"})
    )
    feature_columns = features.drop("sensor_id").columns
    model = fit_logistic(
        dataset.filter(col("role") == "train"), feature_columns, "label", penalty=0.02
    )
    return dataset.select(
        "sensor_id", "role", "label", model.probability().alias("score")
    )
