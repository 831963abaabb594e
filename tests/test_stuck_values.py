"""Tests for stuck-value detection: invalid readings, data skew and shuffle volume."""

import math

from pyspark.sql.functions import col, explode, lit, sequence

from motewatch.analytics.health import detect_stuck_values
from motewatch.folders import cut_lineage
from motewatch.functions.times import DAY, to_seconds
from motewatch.operators import sequences
from motewatch.operators.readings import aggregate_max_per_timestamp
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import at, make_reading
from tests.test_models import count_shuffled_rows


def get_stuck_values_and_shuffle_count(readings, monkeypatch):
    """Return the stuck values and the number of rows shuffled to find runs within each day."""
    shuffle_counts = []

    def checkpoint_and_record_shuffle(df):
        checkpointed_df = cut_lineage(df)
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(sequences, "cut_lineage", checkpoint_and_record_shuffle)
    return detect_stuck_values(readings), sum(shuffle_counts)


def test_readings_are_shuffled_once(spark, monkeypatch):
    readings = samples.readings(
        spark, [make_reading(minute, 5.0) for minute in range(2000)]
    )
    result_df, shuffle_count = get_stuck_values_and_shuffle_count(readings, monkeypatch)
    assert_same_rows(result_df, [(1, "P2", at(0), at(1999), 2000, 5.0)])
    assert 2000 <= shuffle_count < 2100


def test_skewed_readings_are_aggregated_before_shuffle(spark, monkeypatch):
    evening_df = samples.readings(
        spark, [make_reading(60 * hour, 5.0) for hour in (-3, -2, -1)]
    )
    morning_df = samples.readings(
        spark, [make_reading(60 * hour, 5.0) for hour in (0, 1, 2)]
    )
    exploded_df = evening_df.withColumn(
        "copy", explode(sequence(lit(0), lit(to_seconds(DAY))))
    )
    skewed_df = exploded_df.withColumn("value", col("value") - col("copy")).drop("copy")
    result_df, shuffle_count = get_stuck_values_and_shuffle_count(
        skewed_df.unionByName(morning_df), monkeypatch
    )
    assert_same_rows(result_df, [(1, "P2", at(-180), at(120), 6, 5.0)])
    assert 0 < shuffle_count < 100


def test_duplicate_and_invalid_readings_do_not_split_or_extend_runs(spark):
    minutes = range(-180, 180, 60)
    rows = [
        make_reading(minute, value) for minute in minutes for value in (4.0, 5.0, 5.0)
    ]
    rows += [
        make_reading(minute, value)
        for minute in (0, 30)
        for value in (None, math.nan, math.inf)
    ]
    rows += [make_reading(None, 5.0), make_reading(180, 5.0), make_reading(180, 6.0)]
    for null_column in ("sensor_id", "metric"):
        rows += [make_reading(minute, 5.0, **{null_column: None}) for minute in minutes]
    rows += 2 * [make_reading(minute, 5.0, sensor_id=2) for minute in minutes[1:]]
    result_df = detect_stuck_values(samples.readings(spark, rows))
    assert_same_rows(result_df, [(1, "P2", at(-180), at(120), 6, 5.0)])
    assert_same_rows(detect_stuck_values(samples.readings(spark, [])), [])


def test_partitioning_by_day_does_not_change_max_per_timestamp(spark):
    values_by_minute = {
        None: [1.0, 2.0],
        -1: [None],
        0: [None, -3.0],
        1: [math.nan, 9.0],
        2: [7.0, 7.0],
    }
    rows = [
        make_reading(minute, value, sensor_id=sensor_id)
        for sensor_id in (None, 1)
        for minute in values_by_minute
        for value in values_by_minute[minute]
    ]
    readings = samples.readings(spark, rows)
    result_df = aggregate_max_per_timestamp(readings, ["sensor_id"], by_day=True).drop(
        "day"
    )
    assert_same_rows(result_df, aggregate_max_per_timestamp(readings, ["sensor_id"]))
