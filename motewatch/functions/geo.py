"""Geospatial helpers for spherical Earth coordinates and the map grid."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# The map grid has 16 cells per degree, each about 7 km from south to north.
CELLS_PER_DEGREE = 16
GRID_ROWS = 180 * CELLS_PER_DEGREE
GRID_COLUMNS = 360 * CELLS_PER_DEGREE

# A site is an exact position; a cell is a square of the map grid.
SITE_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_y", "cell_x")


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which unconfigured sensors report."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = (
        (latitude > -90) & (latitude < 90) & (longitude > -180) & (longitude < 180)
    )
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell() -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices of a row's position."""
    return [
        floor(col(coordinate_column) * CELLS_PER_DEGREE).cast("int").alias(cell_column)
        for coordinate_column, cell_column in zip(SITE_COLUMNS, CELL_COLUMNS)
    ]


def encode_cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Encode a grid cell as a row-major id, wrapping columns at the antimeridian."""
    return cell_y.cast("long") * GRID_COLUMNS + pmod(cell_x, lit(GRID_COLUMNS))


def cell_centre(index: Column) -> Column:
    """Return the centre latitude of a grid row or the centre longitude of a grid column."""
    return (index + 0.5) / CELLS_PER_DEGREE


def wrap_column(cell_x: Column) -> Column:
    """Wrap a grid column index across the antimeridian into the valid range."""
    return pmod(cell_x + GRID_COLUMNS // 2, lit(GRID_COLUMNS)) - GRID_COLUMNS // 2


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(other_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(other_longitude - longitude) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    haversine = least(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon,
        lit(1.0),
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))


def to_cartesian() -> dict[str, Column]:
    """Return Earth-centred coordinates in km, avoiding edge cases at the poles and antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    axis_distance = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": axis_distance * cos(longitude),
        "y": axis_distance * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc / (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in km."""
    return 2 * EARTH_RADIUS_KM * asin(chord / (2 * EARTH_RADIUS_KM))
