"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Sites are indexed in a hierarchical grid of cubes in Earth-centred coordinates, and every search is
an equi-join on the cube key. Dense areas use smaller cubes, so the work per site stays low even if
one town holds a third of the network. The joins distribute such a town's cubes across many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from motewatch.folders import cut_lineage
from motewatch.functions.geo import (
    EARTH_RADIUS_KM,
    SITE_COLUMNS,
    chord_to_arc_km,
    to_cartesian,
    arc_to_chord_km,
)
from motewatch.operators.sizing import MAX_BROADCAST_ROWS, join_salted, spread

MAX_TARGETS_PER_CUBE = 24

_NEIGHBOUR_COLUMNS = ("neighbour_latitude", "neighbour_longitude")
_AXES = ("x", "y", "z")
_KM_PER_METRE = 0.001
_SPLIT_FACTOR = 4
_MAX_DEPTH = 12


def find_nearest_neighbours(sites: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Return each distinct site's ``k`` nearest neighbours within ``max_distance_m``.

    ``place`` is the rank by ``distance_m`` (whole metres), with ties broken by lower latitude,
    then longitude.

    A site's search radius is bounded by the diagonal of the smallest cube it shares with ``k``
    other sites. Few sites can have the same such cube, so the candidate count grows linearly with
    the site count. Cubes are subdivided down to one metre, the precision of a reported position.
    """
    max_radius_km = max_distance_m * _KM_PER_METRE + _KM_PER_METRE
    max_level = math.ceil(math.log2(max_radius_km / _KM_PER_METRE))
    side_km = max_radius_km / F.pow(2, "level")
    points = cut_lineage(sites.select(*SITE_COLUMNS).withColumns(to_cartesian()))
    levels = explode(sequence(lit(0), lit(max_level)))
    indexed = points.withColumn("level", levels).withColumn("cube", _cube_key(side_km))

    # The rank limit trims each cube before the shuffle, so no task receives an entire dense cube.
    cube_window = Window.partitionBy("level", "cube")
    sparse_levels = (
        indexed.withColumn(
            "member", row_number().over(cube_window.orderBy(*SITE_COLUMNS))
        )
        .filter(col("member") <= k + 1)
        .withColumn("members", count("*").over(cube_window))
        .filter(col("members") <= k)
        .select(*points.columns, "level")
        .unionByName(points.withColumn("level", lit(max_level + 1)))
    )
    queries = (
        sparse_levels.groupBy(*points.columns)
        .agg((F.min("level") - 1).alias("level"))
        .withColumn(
            "reach", least(lit(max_radius_km), math.sqrt(3) * side_km + _KM_PER_METRE)
        )
        .withColumn("level", greatest(col("level") - 1, lit(0)))
    )

    neighbours = indexed.withColumnsRenamed(
        {name: f"neighbour_{name}" for name in points.columns}
    )
    chord = sqrt(
        _sum_of_squares([col(axis) - col(f"neighbour_{axis}") for axis in _AXES])
    )
    distance_m = chord_to_arc_km(chord) / _KM_PER_METRE
    query_cubes = _explode_nearby_cubes(queries, "cube", col("reach"), side_km)
    candidates = (
        join_salted(neighbours, query_cubes, ["level", "cube"])
        .filter(
            (chord <= col("reach"))
            & (array(*SITE_COLUMNS) != array(*_NEIGHBOUR_COLUMNS))
        )
        .withColumn("distance_m", floor(distance_m + 0.5).cast("int"))
        .filter(col("distance_m") <= max_distance_m)
    )
    rank = row_number().over(
        Window.partitionBy(*SITE_COLUMNS).orderBy("distance_m", *_NEIGHBOUR_COLUMNS)
    )
    ranked = candidates.select(
        *SITE_COLUMNS, rank.alias("place"), *_NEIGHBOUR_COLUMNS, "distance_m"
    )
    return ranked.filter(col("place") <= k)


def clique(radius_km: float) -> Column:
    """Return a row's cube ID, with cubes sized so all their sites are mutually within the radius."""
    side_km = _cube_side_length(radius_km, depth=1)
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / side_km) + 1
    if cubes_per_axis**3 >= 2**63:
        raise ValueError(f"a radius of {radius_km} km is too small to number its cubes")
    grid_indices = [
        floor(coordinate / side_km) for coordinate in to_cartesian().values()
    ]
    return reduce(lambda acc, index: acc * cubes_per_axis + index, grid_indices)


def prefilter_nearby_sites(
    sites: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Return the ``sites`` whose cube may be within the radius of any of the ``targets``."""
    side_km = _cube_side_length(radius_km, depth=0)
    points = targets.select(*SITE_COLUMNS).withColumns(to_cartesian())
    cubes = _explode_nearby_cubes(
        points, "cube", arc_to_chord_km(radius_km), side_km
    ).select("cube")
    indexed = sites.withColumns(to_cartesian()).withColumn("cube", _cube_key(side_km))
    return indexed.join(cubes.distinct(), "cube", "left_semi").select(*sites.columns)


def prefilter_sites_near_other_groups(
    sites: DataFrame, group_col: str, radius_km: float
) -> DataFrame:
    """Return the ``sites`` in cubes where their group may be within the radius of another group."""
    side_km = _cube_side_length(radius_km, depth=0)
    indexed = sites.withColumns(to_cartesian()).withColumn("home", _cube_key(side_km))
    group_bounds = indexed.groupBy(col("home").alias("cube")).agg(
        F.min(group_col).alias("least"), F.max(group_col).alias("greatest")
    )
    nearby_cubes = _explode_nearby_cubes(
        indexed, "cube", arc_to_chord_km(radius_km), side_km
    )
    candidates = (
        nearby_cubes.select("home", group_col, "cube")
        .distinct()
        .join(group_bounds, "cube")
    )
    cross_group = candidates.filter(
        (col("least") != col(group_col)) | (col("greatest") != col(group_col))
    )
    return indexed.join(cross_group, ["home", group_col], "left_semi").select(
        *sites.columns
    )


class RadiusIndex:
    """Spatial index for fixed-radius searches that pre-aggregates targets in dense areas.

    A cube with more than ``MAX_TARGETS_PER_CUBE`` targets is *dense*: it is aggregated and
    subdivided. A search uses the aggregate if its bounding box is fully inside the radius, prunes
    it if fully outside, and descends into the smaller cubes only on partial overlap.

    ``aggregations`` maps each column of ``targets`` to return to its aggregate function for dense
    cubes. Searches only match targets with equal ``keys``. An index level is broadcast if it has
    at most ``max_broadcast_rows`` rows; otherwise the join is salted on hot keys.
    """

    def __init__(
        self,
        targets: DataFrame,
        radius_km: float,
        aggregations: Mapping[str, Callable[[str], Column]],
        keys: Sequence[str] = (),
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self._radius_km = radius_km
        self._totals = dict(aggregations)
        self._keys = list(keys)
        self._layers: list[_IndexLevel] = []

        remaining = targets.select(*keys, *aggregations, *SITE_COLUMNS).withColumns(
            to_cartesian()
        )
        for depth in range(1, _MAX_DEPTH + 1):
            indexed = remaining.withColumns(
                {
                    "parent": _cube_key(_cube_side_length(radius_km, depth - 1)),
                    "cube": _cube_key(_cube_side_length(radius_km, depth)),
                }
            )
            dense_cubes = cut_lineage(
                self._summarise(indexed).filter(col("size") > MAX_TARGETS_PER_CUBE)
            )
            if depth == _MAX_DEPTH or dense_cubes.isEmpty():
                self._layers.append(
                    _IndexLevel(self._singly(indexed), max_broadcast_rows)
                )
                break
            join_keys = [*keys, "cube"]
            sparse_targets = indexed.join(dense_cubes, join_keys, "left_anti")
            remaining = cut_lineage(indexed.join(dense_cubes, join_keys, "left_semi"))
            entries = self._singly(sparse_targets).unionByName(dense_cubes)
            self._layers.append(_IndexLevel(entries, max_broadcast_rows))

    def search(
        self, sites: DataFrame, where: Column | None = None, any_per: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per site and target or dense cube in its radius, without double counting.

        Each row has the site's columns, the aggregated columns and ``size``, the number of targets
        it represents. A dense cube that fails ``where`` is pruned with all its targets. If any
        match per combination of the ``any_per`` columns is sufficient, pass them to stop searching
        for a combination once it has a match.
        """
        max_chord = arc_to_chord_km(self._radius_km)
        lower_gaps = [col(f"low_{axis}") - col(axis) for axis in _AXES]
        upper_gaps = [col(axis) - col(f"high_{axis}") for axis in _AXES]
        min_dist_sq = _sum_of_squares(
            [greatest(*gaps, lit(0.0)) for gaps in zip(lower_gaps, upper_gaps)]
        )
        max_dist_sq = _sum_of_squares(
            [least(*gaps) for gaps in zip(lower_gaps, upper_gaps)]
        )

        points = sites.withColumns(to_cartesian())
        pending = _explode_nearby_cubes(
            points, "parent", max_chord, _cube_side_length(self._radius_km, depth=0)
        )
        results = []
        for level in self._layers:
            candidates = level.meet(pending, [*self._keys, "parent"])
            if where is not None:
                candidates = candidates.filter(where)
            contained = candidates.filter(max_dist_sq <= max_chord**2)
            results.append(contained.select(*sites.columns, *self._totals, "size"))
            if level is self._layers[-1]:
                break
            overlapping = candidates.filter(
                (col("size") > 1)
                & (min_dist_sq <= max_chord**2)
                & (max_dist_sq > max_chord**2)
            )
            if any_per:
                overlapping = overlapping.join(
                    contained.select(*any_per).distinct(), list(any_per), "left_anti"
                )
            pending = overlapping.select(*points.columns, col("cube").alias("parent"))
            pending = cut_lineage(spread(pending))
        return reduce(DataFrame.unionByName, results)

    def _summarise(self, indexed: DataFrame) -> DataFrame:
        return indexed.groupBy(*self._keys, "parent", "cube").agg(
            *[aggregate(name).alias(name) for name, aggregate in self._totals.items()],
            count("*").alias("size"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )

    def _singly(self, indexed: DataFrame) -> DataFrame:
        return indexed.select(
            *self._keys,
            "parent",
            "cube",
            *self._totals,
            lit(1).cast("long").alias("size"),
            *[
                col(axis).alias(f"{bound}_{axis}")
                for bound in ("low", "high")
                for axis in _AXES
            ],
        )


class _IndexLevel:
    """Stored index entries for one depth. A cube has few entries but any number of queries."""

    def __init__(self, entries: DataFrame, max_broadcast_rows: int) -> None:
        self._entries = cut_lineage(entries)
        self._is_small = self._entries.count() <= max_broadcast_rows

    def meet(self, queries: DataFrame, keys: list[str]) -> DataFrame:
        if self._is_small:
            return queries.join(broadcast(self._entries), keys)
        return join_salted(queries, self._entries, keys)


def _cube_side_length(radius_km: float, depth: int) -> float:
    """Return the cube side length in km at ``depth``.

    A search circle touches at most two cubes per axis at depth 0, and is wider than one at depth 1.
    """
    return 2 * arc_to_chord_km(radius_km) / _SPLIT_FACTOR**depth


def _cube_key(side_km: Column | float) -> Column:
    return struct(*[floor(col(axis) / side_km).alias(f"cube_{axis}") for axis in _AXES])


def _explode_nearby_cubes(
    points: DataFrame,
    output_col: str,
    radius_km: Column | float,
    side_km: Column | float,
) -> DataFrame:
    """Return one row per point and cube within ``radius_km`` of that point along every axis."""
    exploded = points
    for axis in _AXES:
        first = floor((col(axis) - radius_km) / side_km)
        last = floor((col(axis) + radius_km) / side_km)
        exploded = exploded.withColumn(f"cube_{axis}", explode(sequence(first, last)))
    cube = struct(*[f"cube_{axis}" for axis in _AXES])
    return exploded.select(*points.columns, cube.alias(output_col))


def _sum_of_squares(terms: Sequence[Column]) -> Column:
    return reduce(lambda total, square: total + square, [term * term for term in terms])
