"""Gridded PM2.5 analytics: hourly aggregation, spatial interpolation and smog event detection."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from motewatch.defaults import ALERT_THRESHOLD
from motewatch.folders import cut_lineage
from motewatch.functions import geo
from motewatch.functions.geo import CELL_COLUMNS, SITE_COLUMNS
from motewatch.functions.times import utc_day
from motewatch.operators.graphs import connected_components
from motewatch.operators.readings import (
    hour_start,
    filter_valid_positions,
    aggregate_by_hour,
    filter_pm25,
)

# Half of the 26 neighbour offsets, as (hour, row, column); the other half are their negations.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]
_HOUR_BITS = 32


def compute_hourly_grid(readings: DataFrame) -> DataFrame:
    """Aggregate PM2.5 per cell and hour, weighting sensors equally regardless of reporting rate."""
    per_sensor = aggregate_by_hour(
        filter_valid_positions(filter_pm25(readings, "sensor_id")),
        [*geo.grid_cell(), "sensor_id"],
        mean=avg("value"),
        peak=F.max("value"),
    )
    return per_sensor.groupBy(*CELL_COLUMNS, hour_start()).agg(
        count("*").alias("sensors"),
        avg("mean").alias("avg_val"),
        F.max("peak").alias("max_val"),
    )


def interpolate(
    readings: DataFrame, radius_km: float = 10.0, min_distance_km: float = 0.1
) -> DataFrame:
    """Estimate daily PM2.5 at cell centres using inverse squared distance weighting.

    Each site contributes only to the few cells within the radius, so no self-join is needed.
    """
    daily_means = (
        filter_valid_positions(filter_pm25(readings))
        .groupBy(*SITE_COLUMNS, utc_day("event_time").alias("day"))
        .agg(avg("value").alias("mean"))
    )
    weight = F.pow(greatest("distance_km", lit(min_distance_km)), -2)
    contributions = explode_nearby_cells(daily_means, radius_km)
    return contributions.groupBy("day", *CELL_COLUMNS).agg(
        count("*").alias("sites"),
        (F.sum(weight * col("mean")) / F.sum(weight)).alias("estimate"),
    )


def explode_nearby_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per site and grid cell centred within the radius, with its ``distance_km``."""

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees * geo.CELLS_PER_DEGREE).cast("int")

    latitude, longitude = map(col, SITE_COLUMNS)
    lat_delta = radius_km / geo.KM_PER_DEGREE
    grid_rows = sequence(
        greatest(to_cell_index(latitude - lat_delta), lit(-geo.GRID_ROWS // 2)),
        least(to_cell_index(latitude + lat_delta), lit(geo.GRID_ROWS // 2 - 1)),
    )
    # A circle spans more degrees of longitude near a pole, and all of them if it contains the pole.
    sin_lon_delta = math.sin(math.radians(lat_delta)) / cos(radians(latitude))
    lon_delta = when(sin_lon_delta < 1, F.degrees(asin(sin_lon_delta))).otherwise(180.0)
    west_index = to_cell_index(longitude - lon_delta)
    grid_columns = sequence(
        west_index,
        least(to_cell_index(longitude + lon_delta), west_index + geo.GRID_COLUMNS - 1),
    )

    centre = [geo.cell_centre(col(name)) for name in CELL_COLUMNS]
    return (
        sites.withColumn("cell_y", explode(grid_rows))
        .withColumn("cell_x", explode(grid_columns))
        .withColumn("cell_x", geo.wrap_column(col("cell_x")))
        .withColumn("distance_km", geo.distance_km(latitude, longitude, *centre))
        .filter(col("distance_km") <= radius_km)
    )


def detect_smog_events(
    readings: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Cluster above-threshold readings that are adjacent in space and time into events.

    Returns one row per event, identified by its first cell-hour.
    """
    alerts = filter_valid_positions(filter_pm25(readings)).filter(
        col("value") > threshold
    )
    cell_hours = assign_event_ids(
        aggregate_by_hour(alerts, geo.grid_cell(), peak=F.max("value"))
    )
    cells = cell_hours.groupBy("event", *CELL_COLUMNS).agg(
        F.min("hour").alias("hour"),
        F.max("hour").alias("last"),
        count("*").alias("spots"),
        F.max("peak").alias("peak"),
    )
    events = cells.groupBy("event").agg(
        F.min(struct("hour", *CELL_COLUMNS)).alias("first"),
        F.max("last").alias("last"),
        F.sum("spots").alias("spots"),
        count("*").alias("cells"),
        F.max("peak").alias("peak"),
    )
    return events.select(
        hour_start("first_hour", "first.hour"),
        "first.cell_y",
        "first.cell_x",
        hour_start("last_hour", "last"),
        "spots",
        "cells",
        "peak",
    )


def assign_event_ids(cell_hours: DataFrame) -> DataFrame:
    """Assign one ``event`` ID per connected component. Rows must be unique by ``hour`` and cell."""
    coords = [col(name) for name in ("hour", *CELL_COLUMNS)]
    cell_hours = cut_lineage(cell_hours.withColumn("node", _encode_cell_hour(*coords)))
    with_offsets = cell_hours.withColumn(
        "step", explode(lit([list(offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS]))
    )
    neighbour = _encode_cell_hour(
        *[coord + col("step")[axis] for axis, coord in enumerate(coords)]
    )
    candidate_edges = with_offsets.select(
        col("node").alias("source"), neighbour.alias("target")
    )
    edges = candidate_edges.join(
        cell_hours.select(col("node").alias("target")), "target", "left_semi"
    )
    with_components = cell_hours.join(connected_components(edges), "node", "left")
    return with_components.withColumn("event", coalesce("component", "node")).drop(
        "node", "component"
    )


def event_position(event_id: Column) -> tuple[Column, Column]:
    """Decode an event ID into the latitude and longitude of the event's representative cell."""
    cell_id = shiftright(event_id, _HOUR_BITS)
    row = floor(cell_id / geo.GRID_COLUMNS)
    column = geo.wrap_column(cell_id)
    return geo.cell_centre(row), geo.cell_centre(column)


def _encode_cell_hour(hour: Column, row: Column, column: Column) -> Column:
    cell_id = geo.encode_cell_id(row, column)
    return shiftleft(cell_id, _HOUR_BITS) + pmod(hour, lit(1 << _HOUR_BITS))
