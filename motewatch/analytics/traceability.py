"""Hop distance from each site to a verified sensor in the graph of neighbouring sites."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, spark_partition_id

from motewatch.defaults import PM25
from motewatch.folders import materialise
from motewatch.functions.geo import SITE_COLUMNS, to_cartesian, arc_to_chord_km
from motewatch.operators.proximity import (
    RadiusIndex,
    prefilter_sites_near_other_groups,
    prefilter_nearby_sites,
)
from motewatch.operators.readings import filter_valid_positions
from motewatch.operators.sizing import spread

SITES_PER_BLOCK = 20_000

_UNREACHED = np.iinfo(np.int32).max
_FRONTIER_STEP = 64


def compute_hops_from_verified(
    readings: DataFrame,
    verified: DataFrame,
    radius_km: float = 3.0,
    sites_per_block: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Compute the fewest hops of at most ``radius_km`` from each PM2.5 site to a verified sensor.

    ``verified`` contains the ``sensor_id`` of each sensor known to be reliable.

    The graph is nearly complete in urban areas, so its edges are never materialised. Sites are
    partitioned into spatial blocks of about ``sites_per_block`` regardless of density, and each
    task runs a full breadth-first search within its block. Boundary sites whose hop count improved
    then propagate it to neighbouring blocks. This takes one iteration per boundary crossed rather
    than per hop, and each iteration processes only the affected blocks.
    """
    sites = _build_dust_sites(readings, verified, sites_per_block)
    seeds = sites.filter("is_verified").select(
        *SITE_COLUMNS, "block", lit(0).alias("distance")
    )
    sites = sites.drop("is_verified")
    boundary_sites = materialise(
        prefilter_sites_near_other_groups(sites, "block", radius_km)
    )

    best_hops = seeds.limit(0).withColumnRenamed("distance", "hops")
    while True:
        active_sites = sites.join(
            seeds.select("block").distinct(), "block", "left_semi"
        )
        seeded = active_sites.join(best_hops, sites.columns, "left").join(
            seeds, sites.columns, "left"
        )
        improved = materialise(_search_blocks(seeded, radius_km))
        best_hops = best_hops.join(improved, sites.columns, "left_anti").unionByName(
            improved
        )
        frontier = improved.join(boundary_sites, sites.columns, "left_semi")
        if frontier.isEmpty():
            break
        best_hops = materialise(best_hops)
        nearby_sites = prefilter_nearby_sites(boundary_sites, frontier, radius_km).join(
            best_hops, sites.columns, "left"
        )
        seeds = materialise(_relax_frontier_edges(frontier, nearby_sites, radius_km))
        if seeds.isEmpty():
            break
    return sites.join(best_hops, sites.columns, "left").select(*SITE_COLUMNS, "hops")


def _build_dust_sites(
    readings: DataFrame, verified: DataFrame, sites_per_block: int
) -> DataFrame:
    """Return distinct PM2.5 sites with an ``is_verified`` flag and a spatial ``block`` id."""
    pm25_sensors = (
        filter_valid_positions(readings)
        .filter(col("metric") == PM25)
        .select(*SITE_COLUMNS, "sensor_id")
        .distinct()
    )
    verified_ids = verified.select(
        "sensor_id", lit(True).alias("is_trusted")
    ).distinct()
    sites = materialise(
        pm25_sensors.join(verified_ids, "sensor_id", "left")
        .groupBy(*SITE_COLUMNS)
        .agg((count("is_trusted") > 0).alias("is_verified"))
    )
    num_blocks = max(1, math.ceil(sites.count() / sites_per_block))
    partitioned = sites.repartitionByRange(
        num_blocks, *map(floor, SITE_COLUMNS), *SITE_COLUMNS
    )
    return materialise(partitioned.withColumn("block", spark_partition_id()))


def _search_blocks(sites: DataFrame, radius_km: float) -> DataFrame:
    """Run BFS in each block from sites with a ``distance``; return sites whose ``hops`` improve."""
    coordinates = to_cartesian()
    chord_km = arc_to_chord_km(radius_km)
    coordinate_columns = list(coordinates)

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("latitude")
        previous_hops, seed_hops = (
            block[name].fill_null(_UNREACHED).to_numpy()
            for name in ("hops", "distance")
        )
        points = np.stack([block[name].to_numpy() for name in coordinate_columns])
        hops = _breadth_first_search(
            points,
            chord_km,
            np.minimum(previous_hops, seed_hops),
            seed_hops < previous_hops,
        )
        return (
            block.select([*SITE_COLUMNS, "block"])
            .append_column("hops", [hops])
            .filter(hops < previous_hops)
        )

    blocks = spread(sites.withColumns(coordinates), "block").groupBy("block")
    return blocks.applyInArrow(
        search_block, "latitude double, longitude double, block int, hops int"
    )


def _breadth_first_search(
    points: np.ndarray, chord_km: float, hops: np.ndarray, is_pending: np.ndarray
) -> np.ndarray:
    """Propagate ``hops`` from pending points in level order, so each point is expanded once."""
    while is_pending.any():
        level = hops[is_pending].min()
        frontier = np.flatnonzero(is_pending & (hops == level))
        is_pending[frontier] = False
        for start in range(0, len(frontier), _FRONTIER_STEP):
            sources = points[:, frontier[start : start + _FRONTIER_STEP]]
            bbox_min = sources.min(axis=1, keepdims=True)
            bbox_max = sources.max(axis=1, keepdims=True)
            in_bbox = (
                (bbox_min - points <= chord_km) & (points - bbox_max <= chord_km)
            ).all(axis=0)
            candidates = np.flatnonzero(in_bbox & (hops > level + 1))
            squared_distances = np.square(
                points[:, candidates, None] - sources[:, None]
            ).sum(axis=0)
            reached = candidates[(squared_distances <= chord_km**2).any(axis=1)]
            hops[reached], is_pending[reached] = level + 1, True
    return hops


def _relax_frontier_edges(
    frontier: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return sites with a shorter path via one hop from the frontier, and their new ``distance``."""
    candidates = frontier.withColumn("distance", col("hops") + 1)
    improved = RadiusIndex(candidates, radius_km, {"distance": F.min}).search(
        sites.select(*SITE_COLUMNS, "block", "hops"),
        where=coalesce(col("distance") < col("hops"), lit(True)),
        any_per=[*SITE_COLUMNS, "distance"],
    )
    return improved.groupBy(*SITE_COLUMNS, "block").agg(
        F.min("distance").alias("distance")
    )
