"""Test spatial jobs against all-pairs SQL, covering dense clusters, poles and the antimeridian."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from motewatch import schemas
from motewatch.analytics.traceability import SITES_PER_BLOCK, compute_hops_from_verified
from motewatch.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE
from motewatch.operators.proximity import RadiusIndex
from motewatch.operators.sizing import join_salted
from motewatch.plans import geography, get_group_jobs
from motewatch.session import overridden
from tests import archives, samples
from tests.comparing import assert_matches_reference_sql
from tests.samples import make_reading

VERIFIED_AT = samples.START.replace(year=2026)


def world(rng):
    def make_cluster(latitude, longitude, stddev, num_sites):
        return [
            (
                rng.gauss(latitude, stddev),
                (rng.gauss(longitude, stddev) + 180) % 360 - 180,
            )
            for _ in range(num_sites)
        ]

    return [
        *make_cluster(48.0, 11.0, 0.02, 160),
        *make_cluster(48.03, 11.04, 0.002, 80),
        *make_cluster(48.055, 11.05, 0.0002, 60),
        *make_cluster(48.055, 11.05, 0.000002, 30),
        *make_cluster(-16.5, 180.0, 0.02, 40),
        *make_cluster(0.0, 0.0, 0.02, 20),
        *[(rng.uniform(89.95, 90), rng.uniform(-180, 180)) for _ in range(5)],
        *[(-30 + 0.025 * step, 20.0) for step in range(40)],
        *[
            (10 + 0.001 * row, 10 + 0.001 * column)
            for row in range(3)
            for column in range(3)
        ],
        *[
            (-60.0, -60.0),
            (0.0, 0.0),
            (999.0, 5.0),
            (None, 5.0),
            (float("nan"), 5.0),
            (5.0, 180.0),
        ],
    ]


@pytest.fixture(scope="module")
def world_dir(data_root, tmp_path_factory):
    rng = random.Random(3)
    data_dir = archives.write_empty_archive(
        data_root / "sf0.001", tmp_path_factory.mktemp("world")
    )
    readings = [
        make_reading(
            60 * hour, rng.choice([20.0, 150.0, 400.0]), sensor_id=sensor_id, **position
        )
        for sensor_id, site in enumerate(world(rng))
        for position in [dict(zip(("latitude", "longitude"), site))]
        for hour in rng.sample(range(6), 2)
    ]
    inspections = [
        (sensor_id, sensor_id, VERIFIED_AT, 0) for sensor_id in (3, 335, 395)
    ]
    for name, rows, schema in (
        ("sensor_readings", readings, schemas.ARCHIVED_READING),
        ("sensor_inspections", inspections, schemas.INSPECTION),
    ):
        pq.write_table(
            samples.make_arrow_table(rows, schema), data_dir / f"{name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize("job", get_group_jobs("geography"))
def test_job_matches_reference_sql_on_spatial_edge_cases(spark, world_dir, job):
    assert_matches_reference_sql(
        getattr(geography, job)(spark, str(world_dir)), job, world_dir
    )


def test_radius_search_avoids_enumerating_all_pairs_in_dense_cluster(spark):
    num_sites = 4000
    sites_df = spark.range(num_sites, numPartitions=2).select(
        (48 + rand(1) * 0.02).alias("latitude"),
        (11 + rand(2) * 0.03).alias("longitude"),
    )
    num_rows, num_pairs = (
        RadiusIndex(sites_df, 3.0, {})
        .search(sites_df)
        .agg(F.count("*"), F.sum("size"))
        .first()
    )
    assert num_pairs > 0.99 * num_sites**2
    assert num_rows < 0.01 * num_pairs


def test_radius_search_matches_with_and_without_broadcast(spark):
    sites_df = spark.range(600, numPartitions=2).select(
        "id",
        (48 + rand(1) * 0.04).alias("latitude"),
        (11 + rand(2) * 0.06).alias("longitude"),
    )

    def count_neighbours(**index_options) -> list:
        matches_df = RadiusIndex(sites_df, 3.0, {}, **index_options).search(sites_df)
        return sorted(matches_df.groupBy("id").sum("size").collect())

    assert count_neighbours(max_broadcast_rows=0) == count_neighbours()


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_key = when(col("id") < 3000, 0).otherwise(col("id")).alias("cube")
    left_df = spark.range(9000).select("id", skewed_key)
    right_df = spark.range(18_000).select(
        (col("id") % 9000).alias("cube"), col("id").alias("n")
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, shuffle_conf):
        joined_df = join_salted(left_df, right_df, ["cube"], rows_per_salt=50)
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    expected = [
        (i, (i >= 3000) * i + offset) for i in range(9000) for offset in (0, 9000)
    ]
    assert sorted(zip(joined_pdf.id, joined_pdf.n)) == expected
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 6


def brute_force_hops(sites: np.ndarray, source_ids: list[int]) -> list[int | None]:
    latitude, longitude = np.radians(sites.T)
    cos_lat = np.cos(latitude)
    hops = np.full(len(sites), -1)
    queue = list(source_ids)
    hops[source_ids] = 0
    for node in queue:
        unvisited = np.flatnonzero(hops < 0)
        hav_lat, hav_lon = (
            np.sin((axis[unvisited] - axis[node]) / 2) ** 2
            for axis in (latitude, longitude)
        )
        dist_km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.sqrt(hav_lat + cos_lat[node] * cos_lat[unvisited] * hav_lon))
        )
        hops[unvisited[dist_km <= 3]] = hops[node] + 1
        queue.extend(unvisited[dist_km <= 3])
    return [None if count < 0 else count for count in hops]


def assert_hops_are_exact(
    spark, sites: np.ndarray, source_ids: list[int], per_block: int
) -> list:
    sites_pdf = pd.DataFrame(sites, columns=["latitude", "longitude"])
    readings_df = spark.createDataFrame(
        sites_pdf.assign(sensor_id=sites_pdf.index, metric="P2", value=1.0)
    )
    verified_df = spark.createDataFrame(
        [(sensor_id,) for sensor_id in source_ids], "sensor_id long"
    )
    actual = compute_hops_from_verified(
        readings_df, verified_df, sites_per_block=per_block
    ).collect()
    expected = brute_force_hops(sites, source_ids)
    assert sorted(map(tuple, actual)) == sorted(zip(*sites.T, expected))
    return expected


@pytest.mark.parametrize("per_block", [SITES_PER_BLOCK, 7_500])
def test_counts_hops_along_dense_100_km_strip(spark, per_block):
    offsets_km = np.random.default_rng(0).random((15_000, 2)) * [100, 1]
    sites = [10.05, 20.5] + offsets_km / KM_PER_DEGREE
    assert (
        max(
            assert_hops_are_exact(
                spark, sites, [int(offsets_km[:, 0].argmin())], per_block
            )
        )
        == 34
    )


def test_finds_shortest_path_through_another_block(spark):
    angles = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    ring = [0.5, 20.5] + 40 / KM_PER_DEGREE * np.column_stack(
        [np.sin(angles), np.cos(angles)]
    )
    sites = np.vstack([ring, [[50.0, 50.0]]])
    assert assert_hops_are_exact(spark, sites, [10, 105], per_block=101)[-1] is None
