"""Edge-case tests for the analytics functions, using small inputs with hand-computed results."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from motewatch import schemas
from motewatch.analytics import (
    alerting,
    correlation,
    dashboard,
    feed,
    health,
    records,
    series,
)
from motewatch.analytics.quality_index import compute_daily_aqi
from motewatch.functions.times import Period
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import at, message, make_reading, record

MIDNIGHT = 24 * 60


def points(spark, *pairs):
    return samples.readings(spark, [make_reading(*pair) for pair in pairs])


def test_severity_colour_changes_at_one_and_fifty(spark):
    cases = [(0, "green"), (1, "orange"), (49, "orange"), (50, "red")]
    counts_df = samples.table(spark, [case[:1] for case in cases], "n long")
    assert_same_rows(
        counts_df.withColumn("colour", dashboard.severity(col("n"))), cases
    )


def test_dashboard_rejects_unknown_metric_or_reversed_period():
    with pytest.raises(ValueError, match="pressure"):
        dashboard.panels(None, None, Period(at(0), at(1)), "pressure")
    with pytest.raises(ValueError, match="after its end"):
        Period(at(1), at(0))


def test_aqi_uses_breakpoints_and_dominant_pollutant(spark):
    cases = [
        (9.09, 0.0, 50, "P2", "good"),
        (9.1, 0.0, 51, "P2", "moderate"),
        (35.9, 0.0, 102, "P2", "unhealthy for sensitive groups"),
        (1.0, 354.9, 200, "P1", "unhealthy"),
        (325.4, 0.0, 500, "P2", "hazardous"),
    ]
    rows = [
        make_reading(MIDNIGHT * day + 60 * hour, value, metric=metric)
        for day, case in enumerate(cases)
        for metric, value in zip(("P2", "P1"), case)
        for hour in range(18)
    ]
    incomplete_day_rows = [make_reading(-60 * hour, 5.0) for hour in range(1, 18)]
    result_df = compute_daily_aqi(samples.readings(spark, rows + incomplete_day_rows))
    assert_same_rows(
        result_df.select("aqi", "pollutant", "category"), [case[2:] for case in cases]
    )


def test_exposure_splits_at_midnight_and_caps_reading_duration_at_one_hour(spark):
    df = points(
        spark, (MIDNIGHT - 20, 1.0), (MIDNIGHT - 20, 200.0), (MIDNIGHT + 20, 150.0)
    )
    assert_same_rows(
        series.daily_exposure(df.union(points(spark, (3 * MIDNIGHT - 60, 9.0)))),
        [
            (1, date(2024, 1, 1), 1200, 200.0, 1200),
            (1, date(2024, 1, 2), 4800, 162.5, 1200),
            (1, date(2024, 1, 3), 3600, 9.0, 0),
        ],
    )


def test_humidity_asof_join_has_inclusive_one_hour_tolerance_across_midnight(spark):
    minute = MIDNIGHT - 30
    humidity_rows = [
        make_reading(minute, value, metric="humidity") for value in (40.0, 70.0, 100.5)
    ]
    pm_rows = [make_reading(minute + age, 5.0) for age in (-1, 0, 60, 60, 60.02)]
    result_df = series.with_latest_humidity(
        samples.readings(spark, humidity_rows + pm_rows)
    )
    matched = [(at(minute + age), at(minute), 70.0) for age in (0, 60, 60)]
    unmatched = [(at(minute + age), None, None) for age in (-1, 60.02)]
    assert_same_rows(
        result_df.select("event_time", "humidity_time", "humidity"), matched + unmatched
    )


def test_interpolates_only_gaps_up_to_six_hours(spark):
    result_df = series.fill_hourly_gaps(
        points(spark, (0, 0.0), (6 * 60, 12.0), (13 * 60, 1.0))
    )
    filled_rows = [(1, at(60 * hour), 2.0 * hour, 0 < hour < 6) for hour in range(7)]
    assert_same_rows(result_df, [*filled_rows, (1, at(13 * 60), 1.0, False)])


def test_pre_alert_window_includes_start_and_excludes_alert(spark):
    df = points(
        spark,
        (29.98, 99.0),
        (30, 10.0),
        (30, 10.0),
        (120, 160.0),
        (150, 200.0),
        (150, 1.0),
    )
    assert_same_rows(
        alerting.compute_pre_alert_stats(df.union(points(spark, (900, 300.0)))),
        [
            (1, at(120), 160.0, 3, 119 / 3, 99.0),
            (1, at(150), 200.0, 3, 60.0, 160.0),
            (1, at(900), 300.0, 0, None, None),
        ],
    )


def test_alert_episode_ends_on_recovery_or_inactivity(spark):
    df = points(
        spark, (-45, 200.0), (45, 300.0), (135, 150.0), (140, 151.0), (231, 152.0)
    )
    assert_same_rows(
        alerting.find_alert_episodes(df),
        [
            (1, at(-45), at(45), 2, 300.0, True),
            (1, at(140), at(140), 1, 151.0, False),
            (1, at(231), at(231), 1, 152.0, False),
        ],
    )


def test_outage_detection_uses_lower_median_interval(spark):
    df = points(spark, *[(minute, None) for minute in (0, 10, 10, 40, 130, 221)])
    assert_same_rows(
        health.detect_outages(df), [(1, at(130), at(221), 91 * 60, 30 * 60)]
    )


def test_sensor_without_valid_readings_has_full_day_gap(spark):
    rows = [
        make_reading(0, 1.0),
        make_reading(5 * 60, 1.0),
        make_reading(9 * 60, math.inf),
        make_reading(None, 1.0, sensor_id=2),
    ]
    result_df = health.compute_completeness(
        samples.readings(spark, rows), Period(at(0), at(1))
    )
    assert_same_rows(
        result_df, [(1, date(2024, 1, 1), 2, 18), (2, date(2024, 1, 1), 0, 24)]
    )


def test_constant_series_has_null_correlation(spark):
    value_fn_by_country = {
        "A": lambda hour: hour % 5,
        "B": lambda hour: -((hour - 3) % 5),
        "C": lambda hour: 0.1,
    }
    rows = [
        make_reading(60 * hour, float(value_fn(hour)), country=country)
        for country, value_fn in value_fn_by_country.items()
        for hour in range(27)
    ]
    result_df = correlation.compute_lagged_correlations(
        samples.readings(spark, rows), lags_hours=(3, 6)
    )
    assert_same_rows(
        result_df.filter("leader = 'A'"),
        [("A", "B", 3, 24, -1.0), ("A", "C", 3, 24, None)],
    )


def test_returning_to_previous_location_creates_new_version(spark):
    locations = [(0, "A"), (1, "A"), (1, "B"), (MIDNIGHT, "B"), (2 * MIDNIGHT, "A")]
    rows = [
        (
            1,
            f"{at(minute):%Y-%m-%d %H:%M:%S}",
            {"country": country, "latitude": "1", "longitude": "2"},
            {"id": 7},
            [],
        )
        for minute, country in locations
    ]
    result_df = records.build_location_history(
        samples.table(spark, rows, schemas.RECORD)
    )
    assert_same_rows(
        result_df.select("version", "country", "valid_from", "valid_to"),
        [
            (1, "A", at(0), at(1)),
            (2, "B", at(1), at(2 * MIDNIGHT)),
            (3, "A", at(2 * MIDNIGHT), None),
        ],
    )


def test_schema_drift_counts_only_fields_of_valid_json_objects(spark):
    documents = [
        '{"ID": null, "ID": 1, "location": {"z": {"deeper": 1}}, "sensor": "{\\"pin\\": 1}"}',
        json.dumps({"id": 1, "sensor": {"pin": None}}),
        '{"cut": 1',
    ]
    result_df = feed.find_undeclared_fields(samples.messages(spark, documents))
    expected = [("record", "ID", 1), ("location", "z", 1), ("sensor", "pin", 1)]
    assert_same_rows(result_df.select("parent", "member", "messages"), expected)


def test_drops_reading_when_window_end_equals_watermark(spark):
    arrivals = [(MIDNIGHT - 1, 15), (MIDNIGHT - 0.9, 0), (MIDNIGHT + 1, 0)]
    rows = [
        message(record(1, event_min, 1), minutes=arrival_min)
        for arrival_min, event_min in arrivals
    ]
    result_df = feed.simulate_watermark_drops(
        samples.table(spark, rows, schemas.MESSAGE), delays_minutes=(10, 11)
    )
    assert_same_rows(result_df, [(10, 3, 1, 1), (11, 3, 0, 0)])
