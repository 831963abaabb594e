"""Boundary-condition tests for jobs, using small inputs with hand-computed results."""

import math

import pyarrow.parquet as pq
import pytest

from motewatch.plans import get_all_jobs
from motewatch.sources.archive import TABLE_SCHEMAS
from tests.comparing import assert_same_rows
from tests.samples import COUNTRIES, START, make_arrow_table, at, make_reading


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]),
                tmp_path / f"{name}.parquet",
            )
        return get_all_jobs()[job](spark, str(tmp_path))

    return run_job


def window(end, mean, sample_count=1, country="DE"):
    return (
        at(end - 5),
        at(end),
        country,
        None,
        "Europe",
        "P2",
        mean,
        mean,
        mean,
        sample_count,
    )


def test_reading_belongs_to_twelve_sliding_windows(run):
    readings = [make_reading(0, 10.0), make_reading(5, 30.0), make_reading(70, 1.0)]
    result_df = run(
        "stream_sliding_stats", sensor_readings=readings, countries=COUNTRIES
    )
    shared_windows = [
        (at(start), at(start + 60), "Europe", 20.0, 30.0, 2)
        for start in range(-50, 5, 5)
    ]
    assert_same_rows(
        result_df, [(at(-55), at(5), "Europe", 10.0, 10.0, 1), *shared_windows]
    )


def test_device_window_closes_exactly_ten_minutes_after_window_end(run):
    readings = [(0, '"20"'), (4.99, "30.50"), (1, '"err"'), (5, "40"), (15, "0")]
    requests = [
        (0, at(t), f'{{"device_id": 7, "temperature": {value}}}')
        for t, value in readings
    ]
    result_df = run("stream_device_stats", device_requests=requests)
    assert_same_rows(result_df, [(at(0), "7", "temperature", 25.25, 20.0, 30.5, 2)])


def test_level_shift_requires_twelve_hours_per_side_and_minimum_magnitude(run):
    readings = [
        make_reading(
            60 * hour, math.expm1(1 + shift * (hour >= 12)), sensor_id=sensor_id
        )
        for sensor_id, (hours, shift) in enumerate([(24, 0.71), (24, 0.69), (23, 2.0)])
        for hour in range(hours)
    ]
    assert_same_rows(
        run("level_shifts", sensor_readings=readings), [(0, at(720), 12, 12, 0.71)]
    )


def test_downsampling_keeps_endpoints_and_earliest_min_max_per_bucket(run):
    points = {
        0: 5.0,
        5: 9.0,
        10: 9.0,
        15: 1.0,
        20: 4.0,
        25: math.inf,
        355: 5.0,
        360: 6.0,
    }
    result_df = run(
        "chart_downsample",
        stored_window_stats=[window(*point) for point in points.items()],
    )
    assert_same_rows(
        result_df, [("DE", "P2", at(end), points[end]) for end in (0, 5, 15, 355, 360)]
    )


def test_rollup_weights_by_sample_count_and_distinguishes_null_keys_from_totals(run):
    rows = [window(5, 10.0, 3), window(5, 10.0, 3), window(1440, 30.0, country=None)]
    day, total = START.date(), (15.0, 10.0, 30.0, 4)
    expected = [
        ("country", day, "P2", "Europe", "DE", 10.0, 10.0, 10.0, 3),
        ("country", day, "P2", "Europe", None, 30.0, 30.0, 30.0, 1),
        ("region", day, "P2", "Europe", None, *total),
        ("all", day, "P2", None, None, *total),
    ]
    assert_same_rows(run("region_rollup", stored_window_stats=rows), expected)


def test_thresholds_are_exclusive_and_nan_exceeds_all(run):
    readings = [
        make_reading(0, 50.0),
        make_reading(0, 150.0),
        make_reading(0, math.nan, sensor_id=None),
    ]
    counts = {25: (3, 1), 50: (2, 1), 100: (2, 1), 150: (1, 0), 250: (1, 0)}
    expected = [("DE", threshold, 3, *alerts) for threshold, alerts in counts.items()]
    assert_same_rows(run("threshold_sweep", sensor_readings=readings), expected)


def test_counts_hops_along_chain_of_dense_clusters(run):
    """Clusters are 2.5 km apart, and each contains 40 sites within a few metres of one another."""
    sites = [
        (10 + 0.0225 * cluster, 20 + 1e-6 * n)
        for cluster in range(12)
        for n in range(40)
    ]
    readings = [
        make_reading(
            0, 1.0, sensor_id=sensor_id, latitude=latitude, longitude=longitude
        )
        for sensor_id, (latitude, longitude) in enumerate(sites)
    ]
    inspections = [(0, 0, START.replace(year=2026), 0)]
    result_df = run(
        "calibration_hops", sensor_readings=readings, sensor_inspections=inspections
    )
    assert_same_rows(
        result_df, [(*site, n and max(n // 40, 1)) for n, site in enumerate(sites)]
    )
