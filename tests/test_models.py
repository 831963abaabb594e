"""Tests for estimators and models: holdout accuracy, data leakage and parameter recovery."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from motewatch.analytics.distributions import (
    estimate_active_sensors,
    build_sensor_sketches,
)
from motewatch.functions.geo import CELL_COLUMNS, KM_PER_DEGREE
from motewatch.functions.times import time_bucket_index, time_bucket_start
from motewatch.models import calibration, faults, field, forecasts, plumes, profiles
from motewatch.plans import air_quality, sensor_health
from motewatch.plans.timeline import INSPECTIONS_HELD_OUT_FROM, READINGS_HELD_OUT_FROM
from motewatch.sources.archive import read_readings, read_table
from tests import samples
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    query_duckdb,
    collect_rows,
)
from tests.samples import at, make_reading

HOURLY_SQL = """
    SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, max(value) AS peak,
        ln(1 + avg(value) FILTER (value >= 0)) AS level
    FROM sensor_readings WHERE metric = 'P2' AND isfinite(value) GROUP BY ALL
"""
CONSECUTIVE_HOURS_SQL = f"""
    ({HOURLY_SQL}) a JOIN ({HOURLY_SQL}) b
    ON a.sensor_id = b.sensor_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
"""


@pytest.fixture(scope="module")
def large(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def small(data_root):
    return data_root / "sf0.01"


def roc_auc(labels, scores):
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return np.mean((positive > negative) + 0.5 * (positive == negative))


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


class TestForecasts:
    def test_level_forecasts_beat_persistence_baseline(self, spark, large):
        forecasts_df = forecasts.level_forecasts(
            read_readings(spark, large), READINGS_HELD_OUT_FROM
        )
        expected_sql = f"""
            SELECT b.sensor_id, b.hour_start, b.level, a.level AS previous FROM {CONSECUTIVE_HOURS_SQL}
            WHERE b.hour_start >= '2025-02-14' AND a.level + b.level IS NOT NULL
        """
        assert_same_rows(
            forecasts_df.drop("predicted"), query_duckdb(large, expected_sql)
        )
        pdf = forecasts_df.toPandas()
        baseline_rmse = root_mean_square(pdf.actual - pdf.previous)
        assert root_mean_square(pdf.actual - pdf.predicted) < 0.9 * baseline_rmse

    def test_alert_risks_rank_pre_alert_hours_higher(self, spark, large):
        risks_df = forecasts.alert_risks(
            read_readings(spark, large), READINGS_HELD_OUT_FROM
        )
        expected_sql = f"""
            SELECT a.sensor_id, a.hour_start, a.peak, b.peak > 150 FROM {CONSECUTIVE_HOURS_SQL}
            WHERE a.hour_start >= '2025-02-14' AND a.peak <= 150
        """
        assert_same_rows(risks_df.drop("risk"), query_duckdb(large, expected_sql))
        pdf = risks_df.toPandas()
        assert pdf.risk.between(0, 1).all()
        assert roc_auc(pdf.alerted, pdf.risk) > 0.82

    @pytest.mark.parametrize(
        ("forecast", "column", "hours_seen"),
        [
            (forecasts.level_forecasts, "predicted", 0),
            (forecasts.alert_risks, "risk", 1),
        ],
    )
    def test_future_readings_do_not_leak(
        self, spark, small, forecast, column, hours_seen
    ):
        readings_df = read_readings(spark, small)
        is_future = col("event_time") >= READINGS_HELD_OUT_FROM + timedelta(
            hours=hours_seen
        )
        perturbed_df = readings_df.withColumn(
            "value", col("value") * when(is_future, 9).otherwise(1)
        )
        before, after = (
            forecast(df, READINGS_HELD_OUT_FROM)
            .where(col("hour_start") == READINGS_HELD_OUT_FROM)
            .select("sensor_id", column)
            .collect()
            for df in (readings_df, perturbed_df)
        )
        assert before
        assert_same_rows(before, after)

    def test_forecasts_without_training_data(self, spark):
        df = samples.readings(
            spark,
            [make_reading(0, 9.0), make_reading(60, 200.0), make_reading(None, 1.0)],
        )
        (level,) = forecasts.level_forecasts(df, at(0)).collect()
        (risk,) = forecasts.alert_risks(df, at(0)).collect()
        assert level.predicted == level.previous
        assert risk.alerted and 0 < risk.risk < 1

    def test_predicts_constant_series_exactly(self, spark):
        df = samples.readings(
            spark, [make_reading(60 * hour, 9.0) for hour in range(50)]
        )
        for row in forecasts.level_forecasts(df, at(60 * 48)).collect():
            assert row.predicted == pytest.approx(row.actual)
        assert forecasts.alert_risks(df, at(60 * 48)).first().risk < 0.1


class TestFaults:
    def test_scores_separate_faulty_and_healthy_held_out_sensors(self, spark, large):
        inspections_df = read_table(spark, large, "sensor_inspections")
        scores_df = faults.compute_fault_scores(
            read_readings(spark, large), inspections_df, INSPECTIONS_HELD_OUT_FROM
        )
        expected_sql = """
            SELECT sensor_id, CASE WHEN min(inspected_at) < '2025-02-18' THEN 'train'
                WHEN count(faulty) > 0 THEN 'test' ELSE 'unlabelled' END,
                first(faulty ORDER BY inspected_at, inspection_id)
            FROM (FROM sensor_readings WHERE metric = 'P2' AND isfinite(value))
            LEFT JOIN (FROM sensor_inspections WHERE faulty IS NOT NULL) USING (sensor_id)
            WHERE sensor_id IS NOT NULL GROUP BY sensor_id
        """
        assert_same_rows(scores_df.drop("score"), query_duckdb(large, expected_sql))
        held_out_pdf = scores_df.where(col("role") == "test").toPandas()
        assert roc_auc(held_out_pdf.label, held_out_pdf.score) > 0.85

    def test_held_out_labels_do_not_leak(self, spark, small):
        readings_df = read_readings(spark, small)
        inspections_df = read_table(spark, small, "sensor_inspections")
        is_held_out = col("inspected_at") >= INSPECTIONS_HELD_OUT_FROM
        faulty = col("faulty")
        flipped_df = inspections_df.withColumn(
            "faulty", when(is_held_out, 1 - faulty).otherwise(faulty)
        )
        before, after = (
            faults.compute_fault_scores(
                readings_df, labels_df, INSPECTIONS_HELD_OUT_FROM
            ).drop("label")
            for labels_df in (inspections_df, flipped_df)
        )
        assert_same_rows(before, after)


class TestProfiles:
    @pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
    def test_clustering_converges_to_compact_clusters(self, spark, data_root, size):
        pdf = profiles.cluster_profiles(
            read_readings(spark, data_root / size)
        ).toPandas()
        points = np.stack(pdf.profile)
        centroids = np.array(
            [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert np.allclose(points.mean(axis=1), 1)
        assert np.allclose(distances[pdf.index, pdf.cluster], pdf.distance)
        assert np.mean(distances.argmin(axis=1) == pdf.cluster) >= 0.98
        assert (
            np.square(pdf.distance).sum()
            <= 0.7 * np.square(points - points.mean(axis=0)).sum()
        )

    def test_only_complete_positive_profiles_are_kept(self, spark):
        rows = [
            *[make_reading(180 * slot, math.expm1(slot + 1)) for slot in range(8)],
            *[make_reading(180 * slot, 5.0, sensor_id=2) for slot in range(7)],
            *[make_reading(180 * slot, 0.0, sensor_id=3) for slot in range(8)],
        ]
        profiles_df = profiles.cluster_profiles(samples.readings(spark, rows))
        assert_same_rows(
            profiles_df, [(1, [(slot + 1) / 4.5 for slot in range(8)], 0, 0.0)]
        )


class TestCalibration:
    def test_recovers_known_gains(self, spark):
        gains = {1: 2.0, 2: 1.0, 3: 0.5}
        rows = [
            make_reading(60 * hour, gain * (10 + hour) - 1, sensor_id=sensor)
            for sensor, gain in gains.items()
            for hour in range(5)
        ]
        isolated_reading = make_reading(0, 5.0, sensor_id=4, latitude=10.0)
        gains_df = calibration.estimate_relative_gains(
            samples.readings(spark, [*rows, isolated_reading]), iterations=2
        )
        assert_same_rows(
            gains_df, [(sensor, 5, gain) for sensor, gain in gains.items()]
        )

    def test_gains_match_reference_above_broadcast_limit(
        self, spark, small, monkeypatch
    ):
        monkeypatch.setattr("motewatch.operators.sizing.MAX_BROADCAST_ROWS", 0)
        gains_df = calibration.estimate_relative_gains(read_readings(spark, small))
        assert_matches_reference_sql(gains_df, "sensor_gain", small)

    def test_recovers_weather_coefficients_unless_rank_deficient(self, spark):
        rng, rows = random.Random(2), []
        temperature_fns = {
            "free": lambda h: rng.uniform(0, 30),
            "tied": lambda h: h / 3,
            "flat": lambda h: 0.1,
        }
        for latitude, (sensor_type, temperature_fn) in enumerate(
            temperature_fns.items(), start=1
        ):
            for hour in range(20):
                humidity = rng.uniform(20, 90)
                temperature = temperature_fn(humidity)
                pm25 = math.expm1(2 + 0.02 * humidity - 0.03 * temperature)
                values = {"humidity": humidity, "temperature": temperature, "P2": pm25}
                rows += [
                    make_reading(
                        60 * hour,
                        value,
                        metric=metric,
                        sensor_type=sensor_type,
                        latitude=latitude,
                    )
                    for metric, value in values.items()
                ]
        fits_df = calibration.fit_weather_response(
            samples.readings(spark, rows), min_observations=20
        )
        fits = {row[0]: row[2:] for row in collect_rows(fits_df)}
        assert fits["free"] == pytest.approx((2, 0.02, -0.03, 0), abs=1e-6)
        assert fits["tied"] == fits["flat"] == (None,) * 4


class TestField:
    def test_held_out_accuracy_and_prediction_interval_coverage(self, spark, large):
        observations_df = field.aggregate_observations(
            read_readings(spark, large)
        ).cache()
        is_held_out = pmod(xxhash64("cell_y", "cell_x"), lit(8)) == 0
        train_df = observations_df.where(~is_held_out)
        prior = field.estimate_prior(train_df)
        held_out_df = observations_df.where(is_held_out).select(
            *CELL_COLUMNS,
            time_bucket_start(col("slot"), field.SLOT_DURATION).alias("slot_start"),
            "level",
            (prior.noise / col("sensors")).alias("noise"),
        )
        predictions_df = field.predict(train_df, prior).where("cell_span = 1")
        pdf = predictions_df.join(held_out_df, [*CELL_COLUMNS, "slot_start"]).toPandas()
        observations_df.unpersist()

        errors = pdf.level - np.log1p(pdf.estimate)
        assert len(pdf) > 300 and (pdf.sensors == 0).all()
        assert root_mean_square(errors) < 0.85 * root_mean_square(
            pdf.level - prior.mean
        )
        assert (
            np.mean(errors.abs() <= 1.96 * np.sqrt(pdf.uncertainty**2 + pdf.noise))
            > 0.9
        )

    def test_sensor_influence_decays_with_distance_across_date_line(self, spark):
        rows = [
            make_reading(0, 30.0, sensor_id=n, latitude=0.53, longitude=179.99)
            for n in range(9)
        ]
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=15.0, range_slots=2.0
        )
        predictions_df = field.predict(
            field.aggregate_observations(samples.readings(spark, rows)), prior
        )
        predictions_df = predictions_df.where("cell_span = 1")
        assert (
            predictions_df.count()
            == predictions_df.select("slot_start", *CELL_COLUMNS).distinct().count()
            == 100
        )

        cells = predictions_df.where(
            (col("slot_start") == at(0)) & (col("cell_y") == 8)
        ).collect()
        cells_by_x = {cell.cell_x: cell for cell in cells}
        observed, west, east, far = (cells_by_x[x] for x in (2879, 2878, -2880, -2879))
        assert (observed.sensors, east.sensors) == (
            9,
            0,
        ) and observed.low < 30 < observed.high
        assert east.estimate == pytest.approx(west.estimate, rel=1e-4)
        assert observed.estimate > east.estimate > far.estimate
        assert observed.uncertainty < east.uncertainty < far.uncertainty
        assert observed.new_sensor_gain < west.new_sensor_gain

    def test_avoids_tile_boundary_artifacts_and_scores_coverage_gaps(self, spark):
        """Shift a polluted cell, a clean cell and a distant cell one row north per sampled day."""
        rows = [
            make_reading(day * 14_400, value, latitude=(day + y_offset + 0.5) / 16)
            for day in range(8)
            for y_offset, value in ((0, 200.0), (5, 10.0), (45, 10.0))
        ]
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=70.0, range_slots=2.7
        )
        pdf = field.predict(
            field.aggregate_observations(samples.readings(spark, rows)), prior
        ).toPandas()
        pdf["day"] = (
            pdf.slot_start - at(0).replace(tzinfo=None)
        ).dt.total_seconds() / 864_000
        transect = pdf[pdf.cell_x == 176]

        interpolated = transect[
            (transect.cell_span == 1) & (transect.cell_y == transect.day + 2)
        ]
        assert (
            len(interpolated) == 8
            and interpolated.estimate.max() < 1.01 * interpolated.estimate.min()
        )
        first_day_cells = transect[(transect.day == 0) & transect.cell_y.between(0, 45)]
        assert (
            20 <= first_day_cells.cell_y[first_day_cells.new_sensor_gain.idxmax()] <= 28
        )

    @staticmethod
    def observations(spark, rows):
        schema = "cell_y int, cell_x int, slot long, level double, sensors long"
        return spark.createDataFrame(rows, schema)

    def test_observations_are_not_shuffled_per_tile(self, spark):
        cells = [(8 * y + 3, 8 * x + 3) for y in range(8) for x in range(8)]
        rows = [(y, x, slot, 2.0 + y % 3, 1) for y, x in cells for slot in range(12)]
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=140.0, range_slots=3.0
        )
        predictions_df = field.predict(self.observations(spark, rows), prior)
        assert sum(row.cell_span == 1 for row in predictions_df.collect()) == 25 * len(
            rows
        )
        assert (
            0
            < count_shuffled_rows(predictions_df._jdf.queryExecution().executedPlan())
            < 2 * len(rows)
        )

    @pytest.mark.parametrize("unsteady", [0, 0.15, 1])
    def test_tile_matches_exact_solution_for_any_reporting_pattern(
        self, spark, unsteady
    ):
        rng = random.Random(3)
        rows = [
            (y, x, slot, rng.gauss(2, 1), sensors)
            for y in range(0, 8, 2)
            for x in range(0, 8, 3)
            for slot in range(-1, 5)
            if (sensors := rng.randrange(4) if rng.random() < unsteady else 2)
        ]
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=40.0, range_slots=3.0
        )
        predictions = field.predict(self.observations(spark, rows), prior)
        predictions = predictions.withColumn(
            "slot", time_bucket_index("slot_start", field.SLOT_DURATION)
        )
        tile_filter = (
            "cell_y BETWEEN 0 AND 7 AND cell_x BETWEEN 0 AND 7 AND slot BETWEEN 0 AND 3"
        )
        predictions = predictions.where(f"cell_span = 1 AND {tile_filter}").toPandas()

        observed, (levels, sensors) = np.array(rows)[:, :3], np.array(rows)[:, 3:].T
        points = np.concatenate([observed, predictions[[*CELL_COLUMNS, "slot"]]])
        lat, lon = np.radians((points[:, :2] + 0.5) / 16).T
        axes = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        distance_km = 6371 * np.sqrt(
            sum(np.subtract.outer(axis, axis[: len(observed)]) ** 2 for axis in axes)
        )
        time_corr = np.exp(-np.abs(np.subtract.outer(points[:, 2], observed[:, 2])) / 3)
        observed_cov, cross_cov = np.split(
            0.5 * np.exp(-distance_km / 40) * time_corr, [len(observed)]
        )
        noise_cov = (
            0.1
            * ((distance_km == 0) * time_corr)[: len(observed)]
            / np.sqrt(np.outer(sensors, sensors))
        )
        weights = np.linalg.solve(observed_cov + noise_cov, cross_cov.T).T
        expected = np.maximum(2 + weights @ (levels - 2), 0)

        assert len(predictions) == 256
        assert np.allclose(np.log1p(predictions.estimate), expected, rtol=1e-4)
        assert np.allclose(
            predictions.uncertainty**2,
            0.5 - (weights * cross_cov).sum(axis=1),
            rtol=1e-4,
        )

    def test_predictions_are_independent_of_batch_size(self, spark, monkeypatch):
        rng = random.Random(4)
        cells = {(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(12)}
        rows = [
            (*cell, slot, rng.gauss(2, 1), rng.randint(1, 3))
            for cell in cells
            for slot in rng.sample(range(-12, 12), 15)
        ]
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=90.0, range_slots=3.0
        )

        def collect_predictions():
            df = field.predict(self.observations(spark, rows), prior)
            return df.orderBy(*df.columns[:4]).toPandas().set_index("slot_start")

        expected = collect_predictions()
        monkeypatch.setattr(field, "_BATCH_TILES", 1)
        monkeypatch.setattr(field, "_ZONE_SLOTS", 4)
        actual = collect_predictions()
        assert expected.index.equals(actual.index) and np.allclose(
            expected, actual, rtol=1e-9
        )

    @pytest.mark.parametrize("cell_x", [-2880, 2879])
    def test_long_correlation_range_keeps_sensors_at_date_line(self, spark, cell_x):
        prior = field.FieldPrior(
            mean=2.0, variance=0.5, noise=0.1, range_km=200.0, range_slots=2.0
        )
        predictions_df = field.predict(
            self.observations(spark, [(8, cell_x, 0, 5.0, 1)]), prior
        )
        (observed,) = predictions_df.where("cell_span = 1 AND sensors = 1").collect()
        assert observed.cell_x == cell_x and math.log1p(
            observed.estimate
        ) == pytest.approx(4.5)


class TestPlumes:
    @staticmethod
    def network(spark, concentration_fn):
        """Build ten-minute readings for a grid of sites 4 km apart spanning the date line."""
        rows = [
            make_reading(
                minute,
                concentration_fn(east, north, minute / 60),
                latitude=1 + north / KM_PER_DEGREE,
                longitude=(359.85 + east / KM_PER_DEGREE) % 360 - 180,
            )
            for east in range(0, 36, 4)
            for north in range(0, 36, 4)
            for minute in range(0, 900, 10)
        ]
        return samples.readings(
            spark, [*rows, make_reading(None, 500.0), make_reading(0, math.nan)]
        )

    def test_traces_synthetic_plume_to_origin(self, spark):
        heading, speed = math.radians(60), 8

        def simulate_concentration(east, north, hour):
            arrival = 3 + (east * math.sin(heading) + north * math.cos(heading)) / speed
            return 10 + 400 * math.exp(-((hour - arrival) ** 2) / 2)

        (plume,) = plumes.track_plumes(
            self.network(spark, simulate_concentration)
        ).collect()
        assert (plume.origin_latitude, plume.origin_longitude) == pytest.approx(
            (1, 179.85)
        )
        assert plume.heading_degrees == pytest.approx(60, abs=2)
        assert plume.speed_kmh == pytest.approx(speed, rel=0.05)
        assert plume.sites == 81

    def test_stationary_smog_has_no_heading_and_isolated_spike_is_ignored(self, spark):
        rng = random.Random(5)

        def simulate_concentration(east, north, hour):
            spike = 900 if (east, north) == (8, 8) and hour > 12 else 0
            return 10 + spike + rng.uniform(300, 400) * math.exp(-((hour - 4) ** 2) / 2)

        (smog,) = plumes.track_plumes(
            self.network(spark, simulate_concentration)
        ).collect()
        assert (smog.heading_degrees, smog.speed_kmh) == (None, None)


class TestSketches:
    def test_active_sensor_estimates_are_within_tolerance_at_all_grouping_levels(
        self, spark, large
    ):
        expected_sql = """
            SELECT ['country_day', 'country', 'day', 'all'][grouping(country, day) + 1],
                country, day, count(DISTINCT sensor_id)
            FROM (SELECT *, event_time::DATE AS day FROM sensor_readings)
            WHERE sensor_id IS NOT NULL AND day IS NOT NULL GROUP BY CUBE (country, day)
        """
        exact_counts = {
            row[:3]: row[3] for row in collect_rows(query_duckdb(large, expected_sql))
        }
        estimates = {
            row[:3]: row[3]
            for row in collect_rows(sensor_health.approx_active_sensors(spark, large))
        }
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)

    def test_sketch_size_is_bounded_at_high_cardinality(self, spark):
        readings_df = spark.range(500_000).select(
            col("id").alias("sensor_id"),
            lit("DE").alias("country"),
            lit(at(0)).alias("event_time"),
        )
        sketches_df = build_sensor_sketches(readings_df)
        assert len(sketches_df.first().sketch) < 17_000
        assert estimate_active_sensors(sketches_df).first().sensors == pytest.approx(
            500_000, rel=0.05
        )

    def test_approx_quantiles_are_input_values_within_rank_error(self, spark, large):
        values_sql = """
            SELECT region, metric, list(value) FROM sensor_readings
            LEFT JOIN countries ON country = country_code
            WHERE isfinite(value) AND metric IS NOT NULL GROUP BY ALL
        """
        groups = {
            row[:2]: np.array(row[2])
            for row in collect_rows(query_duckdb(large, values_sql))
        }
        estimates = air_quality.approx_value_quantiles(spark, large).collect()
        assert {row[:2]: row.sample_count for row in estimates} == {
            k: len(v) for k, v in groups.items()
        }
        for row in estimates:
            values = groups[row[:2]]
            for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
                assert estimate in values
                assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
                assert (values <= estimate).sum() >= (quantile - 0.005) * len(
                    values
                ) - 1
