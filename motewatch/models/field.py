"""Spatiotemporal Gaussian process regression for a continuous PM2.5 field with uncertainty.

The covariance is estimated once from the whole network. The posterior is then computed separately
for each map tile and day, using all observations with non-negligible correlation. More distant
observations are averaged into larger blocks, so each tile's linear system stays small regardless
of the sensor count and correlation range.

Neighbouring tiles and days need nearly the same observations, so they are solved in batches. Each
observation is shuffled once per batch in range rather than once per tile.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    cos,
    count,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    radians,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    var_pop,
    var_samp,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from motewatch.folders import cut_lineage
from motewatch.functions import geo
from motewatch.functions.geo import CELL_COLUMNS
from motewatch.functions.times import time_bucket_index, time_bucket_start
from motewatch.operators.readings import (
    filter_valid_positions,
    filter_non_negative,
    filter_pm25,
)
from motewatch.operators.sizing import spread

SLOT_DURATION = timedelta(hours=6)

# Search radius in correlation ranges. At this distance the correlation has decayed to 5%.
_SEARCH_RADIUS_IN_RANGES = 3
# Cells within this distance of an observed cell are predicted at full resolution.
_DETAIL_CELLS = 2
# Tile width in grid squares and duration in slots. The width in cells must divide the grid width.
_TILE_SQUARES, _TILE_SLOTS = 8, 4
_OVERVIEW_SPANS = (2, 4, 8, 16)
# Zone duration in slots. A zone has the same width as an overview tile.
_ZONE_SLOTS = 8 * _TILE_SLOTS
# Approximate maximum batch size when hash-partitioning a zone's tiles.
_BATCH_TILES = 256
# Maximum rows per step of the blocked Cholesky factorisation, to stay within the CPU cache.
_STRIP_ROWS = 48

_AXES = (*CELL_COLUMNS, "slot")
_TILE_KEY = [f"tile_{axis}" for axis in _AXES]
_BATCH_KEY = [f"batch_{name}" for name in (*_AXES, "part")]
_ZONE_KEY = [f"zone_{axis}" for axis in _AXES]
_POSTERIOR_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_AXES, "cell_span", "sensors")]
    + [(name, pa.float64()) for name in ("mean", "sd")]
)
_SQUARE_OFFSETS = np.argwhere(np.ones((_TILE_SQUARES, _TILE_SQUARES)))

_MIN_VARIANCE = 1e-4
_JITTER = 1e-9
_ROW_KM = geo.KM_PER_DEGREE / geo.CELLS_PER_DEGREE
_Z_95 = 1.96


@dataclass(frozen=True)
class FieldPrior:
    """Gaussian process prior for log PM2.5.

    ``mean`` and ``variance`` describe the field. Its correlation decays by a factor of e over
    ``range_km`` in space and ``range_slots`` in time. ``noise`` is one sensor's error variance.
    """

    mean: float
    variance: float
    noise: float
    range_km: float
    range_slots: float


@dataclass(frozen=True)
class _ObservationBlocks:
    """One tile's block-averaged observations, ordered by spatial bin, single-slot blocks first."""

    places: np.ndarray
    cells: np.ndarray
    slots: np.ndarray
    levels: np.ndarray
    sensors: np.ndarray


def estimate_pollution_field(readings: DataFrame) -> DataFrame:
    """Estimate the PM2.5 field wherever observations are in range; see ``predict``."""
    observations = cut_lineage(aggregate_observations(readings))
    return predict(observations, estimate_prior(observations))


def aggregate_observations(readings: DataFrame) -> DataFrame:
    """Compute mean log ``level``, sensor count and between-sensor variance per cell and slot."""
    sensor_levels = (
        filter_non_negative(filter_valid_positions(filter_pm25(readings, "sensor_id")))
        .groupBy(
            *geo.grid_cell(),
            time_bucket_index("event_time", SLOT_DURATION).alias("slot"),
            "sensor_id",
        )
        .agg(avg(log1p("value")).alias("level"))
    )
    return sensor_levels.groupBy(*CELL_COLUMNS, "slot").agg(
        avg("level").alias("level"),
        count("*").alias("sensors"),
        var_samp("level").alias("disagreement"),
    )


def estimate_prior(observations: DataFrame) -> FieldPrior:
    """Estimate the prior by the method of moments, from total variance and lag-1 semivariances."""
    moments = observations.agg(
        avg("level"), var_pop("level"), avg("disagreement"), avg(1 / col("sensors"))
    )
    mean, total_variance, noise, noise_scale = (
        value or 0.0 for value in moments.first()
    )
    noise = max(noise, _MIN_VARIANCE)
    variance = max(total_variance - noise * noise_scale, _MIN_VARIANCE)

    # Sensor error persists over time, so it adds to spatial differences but not temporal ones.
    spatial_semivar = _estimate_semivariance(observations, "cell_y", noise, variance)
    temporal_semivar = _estimate_semivariance(observations, "slot", 0.0, variance)
    range_km = _ROW_KM * _estimate_correlation_range(spatial_semivar, variance)
    return FieldPrior(
        mean,
        variance,
        noise,
        range_km,
        _estimate_correlation_range(temporal_semivar, max(total_variance, variance)),
    )


def predict(observations: DataFrame, prior: FieldPrior) -> DataFrame:
    """Predict the field per slot at the centres of grid squares ``cell_span`` cells wide.

    Cells near a cell observed that day have a span of 1. Coarser squares cover everything within
    three correlation ranges, including gaps between towns. Beyond that the field equals the prior.

    ``estimate`` is the median PM2.5, ``low`` and ``high`` bound its 95% interval, and
    ``uncertainty`` is the standard deviation on the log scale. ``new_sensor_gain`` is the mutual
    information, in nats, between the whole field and one additional sensor at that location.
    """
    radius_rows = _SEARCH_RADIUS_IN_RANGES * prior.range_km / _ROW_KM
    candidate_spans = (
        span for span in _OVERVIEW_SPANS if span * _TILE_SQUARES >= radius_rows
    )
    overview_span = next(candidate_spans, _OVERVIEW_SPANS[-1])

    cell_days = observations.select(
        *CELL_COLUMNS, _round_down("slot", _TILE_SLOTS).alias("slot")
    ).distinct()
    detail_tiles = _find_nearby_tiles(cell_days, 1, _DETAIL_CELLS, _DETAIL_CELLS)
    overview_tiles = _find_nearby_tiles(
        cell_days,
        overview_span,
        radius_rows,
        _grid_rows_to_columns(radius_rows, col("cell_y")),
    )
    zone_shape = (
        overview_span * _TILE_SQUARES,
        overview_span * _TILE_SQUARES,
        _ZONE_SLOTS,
    )
    tiles = cut_lineage(
        _assign_tile_batches(detail_tiles.union(overview_tiles), prior, zone_shape)
    )
    cogroup_inputs = (
        tiles,
        _route_observations_to_batches(tiles, observations, zone_shape),
    )
    grouped_tiles, grouped_chunks = (
        spread(df, *_BATCH_KEY).groupBy(*_BATCH_KEY) for df in cogroup_inputs
    )
    posterior = grouped_tiles.cogroup(grouped_chunks).applyInArrow(
        lambda batch, chunks: _solve_batch(batch, chunks, prior),
        from_arrow_schema(_POSTERIOR_SCHEMA),
    )

    def concentration_at(z_score: float) -> Column:
        return greatest(expm1(col("mean") + z_score * col("sd")), lit(0.0))

    return posterior.where(F.abs(col("cell_y") + 0.5) < geo.GRID_ROWS / 2).select(
        time_bucket_start(col("slot"), SLOT_DURATION).alias("slot_start"),
        *[col(name).cast("int") for name in (*CELL_COLUMNS, "cell_span")],
        "sensors",
        concentration_at(0).alias("estimate"),
        concentration_at(-_Z_95).alias("low"),
        concentration_at(_Z_95).alias("high"),
        col("sd").alias("uncertainty"),
        (log1p(F.pow("sd", 2) / prior.noise) / 2).alias("new_sensor_gain"),
    )


def _find_nearby_tiles(
    days: DataFrame, span: int, rows: float, columns: Column | float
) -> DataFrame:
    """Return the origins of tiles within ``rows`` and ``columns`` of an observed cell."""
    tile_width = span * _TILE_SQUARES
    y, x = col("cell_y"), col("cell_x")
    bounds = {
        "south": y - rows,
        "north": y + rows,
        "west": x - columns,
        "east": x + columns,
    }
    return (
        days.select(
            "slot",
            *[
                _round_down(bound, tile_width).alias(name)
                for name, bound in bounds.items()
            ],
        )
        .distinct()
        .withColumn("tile_cell_y", _explode_bucket_starts("south", "north", tile_width))
        .withColumn("tile_cell_x", _explode_bucket_starts("west", "east", tile_width))
        .withColumn("tile_cell_x", geo.wrap_column(col("tile_cell_x")))
        .where(
            F.abs(col("tile_cell_y") + tile_width / 2)
            < (geo.GRID_ROWS + tile_width) / 2
        )
        .select(
            *_TILE_KEY[:2], col("slot").alias("tile_slot"), lit(span).alias("cell_span")
        )
        .distinct()
    )


def _assign_tile_batches(
    tiles: DataFrame, prior: FieldPrior, zone_shape: tuple[int, ...]
) -> DataFrame:
    """Add each tile's batch key and its inclusive search bounds on each axis."""
    south = col("tile_cell_y")
    tile_width = col("cell_span") * _TILE_SQUARES
    radius_rows = _SEARCH_RADIUS_IN_RANGES * prior.range_km / _ROW_KM + _DETAIL_CELLS
    extents = {
        "cell_y": (tile_width, lit(radius_rows)),
        "cell_x": (
            tile_width,
            _grid_rows_to_columns(radius_rows, greatest(-south, south + tile_width)),
        ),
        "slot": (_TILE_SLOTS, lit(_SEARCH_RADIUS_IN_RANGES * prior.range_slots)),
    }
    columns = {}
    for (axis, (length, radius)), step in zip(extents.items(), zone_shape):
        tile_start = col(f"tile_{axis}")
        columns[f"batch_{axis}"] = _round_down(tile_start, step)
        columns[f"low_{axis}"] = tile_start - floor(radius)
        columns[f"high_{axis}"] = tile_start + length - 1 + floor(radius)
    num_batches = ceil(
        count("*").over(Window.partitionBy(*_BATCH_KEY[:-1])) / _BATCH_TILES
    )
    salt = pmod(xxhash64(*_TILE_KEY[:2]), num_batches)
    return tiles.withColumns(columns).withColumn("batch_part", salt)


def _route_observations_to_batches(
    tiles: DataFrame, observations: DataFrame, zone_shape: tuple[int, ...]
) -> DataFrame:
    """Join each batch to one chunk of observations per zone within its tiles' search bounds.

    Positions in a chunk are offsets from the zone origin. Across the antimeridian, the origin is
    shifted by 360 degrees, which places the whole chunk next to the batch.
    """
    zone_sizes = dict(zip(_AXES, zone_shape))
    south, west, start = map(col, _ZONE_KEY)
    join_key = array(south, geo.wrap_column(west), start).alias("address")

    zone_origins = {
        f"zone_{axis}": _round_down(axis, step) for axis, step in zone_sizes.items()
    }
    offsets = [
        pmod(axis, lit(step)).cast("short").alias(axis)
        for axis, step in zone_sizes.items()
    ]
    chunks = (
        observations.withColumns(zone_origins)
        .groupBy(join_key)
        .agg(
            sort_array(collect_list(struct(*offsets, "level", "sensors"))).alias("rows")
        )
        .select("address", *[f"rows.{name}" for name in (*_AXES, "level", "sensors")])
    )

    batch_zones = tiles.groupBy(*_BATCH_KEY).agg(
        *[F.min(f"low_{axis}").alias(f"low_{axis}") for axis in _AXES],
        *[F.max(f"high_{axis}").alias(f"high_{axis}") for axis in _AXES],
    )
    for axis, step in zone_sizes.items():
        batch_zones = batch_zones.withColumn(
            f"zone_{axis}", _explode_bucket_starts(f"low_{axis}", f"high_{axis}", step)
        )
    # Alias the keys: Spark can only cogroup this with the tiles if the key attributes are distinct.
    batch_keys = [col(name).alias(name) for name in _BATCH_KEY]
    return (
        batch_zones.select(*batch_keys, *_ZONE_KEY, join_key)
        .join(chunks, "address")
        .drop("address")
    )


def _explode_bucket_starts(low: Column | str, high: Column | str, step: int) -> Column:
    """Emit a row with the start of each bucket of size ``step`` overlapping ``low`` to ``high``."""
    return explode(sequence(_round_down(low, step), _round_down(high, step), lit(step)))


def _round_down(value: Column | str, step: Column | int) -> Column:
    return floor((col(value) if isinstance(value, str) else value) / step) * step


def _grid_rows_to_columns(rows: float, cell_y: Column) -> Column:
    """Convert a distance in rows to columns at ``cell_y``, capped at a third of the grid width."""
    cos_latitude = cos(radians(geo.cell_centre(cell_y)))
    return rows / greatest(cos_latitude, lit(3 * rows / geo.GRID_COLUMNS))


def _estimate_semivariance(
    observations: DataFrame, axis: str, noise: float, variance: float
) -> float:
    """Estimate the lag-1 semivariance along ``axis``, corrected for sensor noise.

    One uncorrelated pseudo-pair is added so that a small sample cannot imply a long range.
    """
    current = observations.select(
        *_AXES, "level", (noise / col("sensors")).alias("error")
    )
    shifted = current.withColumn(axis, col(axis) - 1).toDF(
        *_AXES, "next_level", "next_error"
    )
    corrected_sq_diff = (
        F.pow(col("level") - col("next_level"), 2) - col("error") - col("next_error")
    )
    moments = current.join(shifted, list(_AXES)).agg(
        count("*"), avg(corrected_sq_diff), stddev_pop(corrected_sq_diff)
    )
    num_pairs, mean, stddev = (value or 0 for value in moments.first())
    # Floor the mean at its standard error, since smaller values cannot be resolved.
    total = max(num_pairs * mean, math.sqrt(num_pairs) * stddev) / 2
    return (total + variance) / (num_pairs + 1)


def _estimate_correlation_range(semivariance: float, variance: float) -> float:
    """Return the lag at which correlation decays to 1/e, or 1 if no correlation was observed."""
    return (
        -1 / math.log(1 - semivariance / variance) if semivariance < variance else 1.0
    )


def _solve_batch(tiles: pa.Table, chunks: pa.Table, prior: FieldPrior) -> pa.Table:
    """Compute the posterior for each tile in a batch, skipping those with no data in range."""
    if not len(chunks):
        return _POSTERIOR_SCHEMA.empty_table()
    list_arrays = [
        chunks[name].combine_chunks() for name in (*_AXES, "level", "sensors")
    ]
    *offsets, levels, sensor_counts = (
        values.flatten().to_numpy() for values in list_arrays
    )
    chunk_sizes = list_arrays[0].value_lengths().to_numpy()
    y, x, slots = (
        np.repeat([chunks[name].to_numpy() for name in _ZONE_KEY], chunk_sizes, axis=1)
        + offsets
    )

    tiles_by_area, results = {}, []
    for tile in tiles.to_pylist():
        area = (tile["tile_cell_y"], tile["tile_cell_x"], tile["cell_span"])
        tiles_by_area.setdefault(area, []).append(tile)
    for (*origin, span), daily_tiles in tiles_by_area.items():
        is_in_rows = (y >= daily_tiles[0]["low_cell_y"]) & (
            y <= daily_tiles[0]["high_cell_y"]
        )
        is_in_columns = (x >= daily_tiles[0]["low_cell_x"]) & (
            x <= daily_tiles[0]["high_cell_x"]
        )
        nearby_idx = np.flatnonzero(is_in_rows & is_in_columns)
        if not len(nearby_idx):
            continue
        nearby_observations = (
            values[nearby_idx] for values in (y, x, slots, levels, sensor_counts)
        )
        observed_slots, sums = _sum_by_spatial_bin(*nearby_observations, origin, span)
        for tile in daily_tiles:
            time_slice = slice(
                *np.searchsorted(
                    observed_slots, (tile["low_slot"], tile["high_slot"] + 1)
                )
            )
            if time_slice.start < time_slice.stop:
                blocks = _average_in_blocks(
                    observed_slots[time_slice], sums[time_slice], tile["tile_slot"]
                )
                results.append(
                    _solve_tile(blocks, origin, tile["tile_slot"], span, prior)
                )
    if not results:
        return _POSTERIOR_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)], schema=_POSTERIOR_SCHEMA
    )


def _sum_by_spatial_bin(
    y: np.ndarray,
    x: np.ndarray,
    slots: np.ndarray,
    levels: np.ndarray,
    sensor_counts: np.ndarray,
    origin: list[int],
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum observations into square spatial bins that grow with distance from the tile.

    Returns the distinct slots and an array of sums indexed by slot, resolution, quantity and bin.
    The first resolution is for slots close to the tile's day; the second, coarser one is for the
    rest. The quantities are the sensor count and the count-weighted row, column and level.
    """
    is_new_cell = np.r_[True, (y[1:] != y[:-1]) | (x[1:] != x[:-1])]
    cells = np.array([y[is_new_cell], x[is_new_cell]])
    offsets = cells - np.array(origin)[:, None]
    distance = np.maximum(-offsets, offsets - (span * _TILE_SQUARES - 1)).max(axis=0)
    # Cells next to the tile stay separate at both resolutions, as each has persistent sensor error.
    scaled_distances = np.array([distance, 8 * (distance - _DETAIL_CELLS)])
    log2_widths = _floor_log2(np.maximum(scaled_distances // 2, span))
    bin_keys = (
        (log2_widths << 40)
        + (cells[0] >> log2_widths << 20)
        + (cells[1] >> log2_widths)
    )
    unique_keys, bin_idx = np.unique(bin_keys.ravel(), return_inverse=True)
    bin_idx = bin_idx.reshape(bin_keys.shape) + [[0], [len(unique_keys)]]

    first_slot = slots.min()
    is_observed = np.bincount(slots - first_slot) > 0
    shape = (is_observed.sum(), len(scaled_distances), len(unique_keys))
    slot_offsets = (np.cumsum(is_observed) - 1) * math.prod(shape[1:])
    flat_idx = slot_offsets[slots - first_slot] + bin_idx.take(
        np.cumsum(is_new_cell) - 1, axis=1
    )
    sums = [
        np.bincount(
            flat_idx.ravel(), np.concatenate([values, values]), math.prod(shape)
        ).reshape(shape)
        for values in (
            sensor_counts,
            sensor_counts * y,
            sensor_counts * x,
            sensor_counts * levels,
        )
    ]
    return first_slot + np.flatnonzero(is_observed), np.stack(sums, axis=2)


def _average_in_blocks(
    slots: np.ndarray, sums: np.ndarray, first_slot: int
) -> _ObservationBlocks:
    """Average each spatial bin over time buckets that grow with the lag from the tile's day."""
    lags = np.maximum(first_slot - slots, slots - (first_slot + _TILE_SLOTS - 1))
    log2_widths = _floor_log2(np.maximum(lags, 1))
    sums = sums[np.arange(len(slots)), (lags > 1).astype(int)]
    bucket_keys = (log2_widths << 40) + (slots >> log2_widths)
    is_in_bucket = np.unique(bucket_keys)[:, None] == bucket_keys
    totals = (is_in_bucket @ sums.reshape(len(slots), -1)).reshape(-1, *sums.shape[1:])

    bin_idx, bucket_idx = np.nonzero(totals[:, 0].T)
    totals = totals[bucket_idx, :, bin_idx]
    sensor_counts = totals[:, 0]
    means = totals[:, 1:] / totals[:, :1]
    counts_by_slot = sums[:, 0].T[bin_idx] * is_in_bucket[bucket_idx]
    is_observed = counts_by_slot > 0
    duration = (
        slots[::-1][is_observed[:, ::-1].argmax(axis=1)]
        - slots[is_observed.argmax(axis=1)]
        + 1
    )
    return _ObservationBlocks(
        bin_idx,
        means[:, :2],
        counts_by_slot @ slots / sensor_counts,
        means[:, 2],
        sensor_counts / duration,
    )


def _floor_log2(values: np.ndarray) -> np.ndarray:
    """Return the element-wise floor of the base-2 logarithm as integers."""
    return np.frexp(values)[1].astype(np.int64) - 1


def _solve_tile(
    blocks: _ObservationBlocks,
    origin: list[int],
    first_slot: int,
    span: int,
    prior: FieldPrior,
) -> list[np.ndarray]:
    """Condition the prior on a tile's blocks and return posterior columns by slot and square."""
    slots = first_slot + np.arange(_TILE_SLOTS)
    half_width = span * _TILE_SQUARES / 2
    is_near_tile = (
        np.abs(blocks.cells - origin - half_width) <= half_width + _DETAIL_CELLS
    )
    is_in_slot = slots[:, None] == blocks.slots
    nearby_idx = np.flatnonzero(
        is_near_tile[:, 0] & is_near_tile[:, 1] & is_in_slot.any(axis=0)
    )

    squares = origin + span * _SQUARE_OFFSETS
    offsets = blocks.cells[nearby_idx].T[:, :, None] - squares.T[:, None]
    is_near_square = np.maximum(*np.abs(offsets)) <= _DETAIL_CELLS
    is_target = is_near_square.any(axis=0) | (span > 1)
    is_in_square = (np.minimum(*offsets) >= 0) & (np.maximum(*offsets) < span)
    sensor_counts = (
        is_in_slot[:, nearby_idx] * blocks.sensors[nearby_idx]
    ) @ is_in_square[:, is_target]
    squares = squares[is_target]

    whitened = _whiten_blocks(blocks, squares + (span - 1) / 2, slots, prior)
    residuals = whitened[:, 0]
    weights = whitened[:, 1:]
    variance = np.maximum(prior.variance - np.einsum("ij,ij->j", weights, weights), 0)
    return [
        *np.tile(squares.T, _TILE_SLOTS),
        slots.repeat(len(squares)),
        np.full(sensor_counts.size, span),
        np.rint(sensor_counts).astype(np.int64).ravel(),
        prior.mean + residuals @ weights,
        np.sqrt(variance),
    ]


def _whiten_blocks(
    blocks: _ObservationBlocks, cells: np.ndarray, slots: np.ndarray, prior: FieldPrior
) -> np.ndarray:
    """Whiten the blocks into independent, unit-variance observations, one row per block.

    Each row holds a residual followed by its covariance with each of ``cells`` in each of
    ``slots``. The covariance of steady bins is a Kronecker product of a spatial and a temporal
    matrix, so they are whitened with two small eigendecompositions. Only the Schur complement for
    the other blocks needs a full factorisation. This is equivalent to solving the full system.
    """
    window, steady_idx = _find_steady_blocks(blocks, slots)
    is_other = np.ones(len(blocks.slots), dtype=bool)
    is_other[steady_idx] = False
    first_steady_idx = steady_idx[:1].ravel()
    other_idx = np.flatnonzero(is_other)
    selected_idx = np.concatenate([first_steady_idx, other_idx])
    num_steady_bins = len(first_steady_idx)
    num_other = len(other_idx)
    unit_vectors = _cells_to_unit_vectors(blocks.cells[selected_idx])
    bin_ids = blocks.places[selected_idx].astype(np.int32)
    noise_std = np.sqrt(prior.noise / blocks.sensors[selected_idx])
    cell_cov = _spatial_covariance(unit_vectors, _cells_to_unit_vectors(cells), prior)
    residuals = blocks.levels - prior.mean
    other_slots = blocks.slots[other_idx]

    def compute_covariance_rows(start: int, stop: int) -> np.ndarray:
        """Return the covariance at zero time lag of selected blocks ``start:stop`` and ``start:``."""
        cov = _spatial_covariance(unit_vectors[start:stop], unit_vectors[start:], prior)
        is_same_bin = bin_ids[start:stop, None] == bin_ids[start:]
        row_idx, col_idx = np.divmod(np.flatnonzero(is_same_bin), cov.shape[1])
        cov[row_idx, col_idx] += noise_std[start + row_idx] * noise_std[start + col_idx]
        return cov

    # The first ``num_other`` columns hold each row's covariance with the non-steady blocks.
    num_targets = len(slots) * len(cells)
    whitened = np.empty((len(blocks.slots), num_other + 1 + num_targets))
    steady_rows = whitened[: steady_idx.size]
    steady_cov = compute_covariance_rows(0, num_steady_bins)
    space_eigvals, space_eigvecs = np.linalg.eigh(steady_cov[:, :num_steady_bins])
    time_eigvals, time_eigvecs = np.linalg.eigh(
        _temporal_correlation(window, window, prior)
    )
    time_projection = time_eigvecs.T @ _temporal_correlation(
        window, np.concatenate([other_slots, slots]), prior
    )
    other_cov = time_projection[:, None, :num_other] * (
        space_eigvecs.T @ steady_cov[:, num_steady_bins:]
    )
    target_cov = np.einsum(
        "tu,pc->tpuc",
        time_projection[:, num_other:],
        space_eigvecs.T @ cell_cov[:num_steady_bins],
    )
    steady_rows[:, :num_other] = other_cov.reshape(steady_idx.size, num_other)
    steady_rows[:, num_other] = (
        time_eigvecs.T @ residuals[steady_idx] @ space_eigvecs
    ).ravel()
    steady_rows[:, num_other + 1 :] = target_cov.reshape(steady_idx.size, num_targets)
    steady_rows *= (time_eigvals[:, None] * space_eigvals + _JITTER).reshape(
        -1, 1
    ) ** -0.5

    target_cov = np.einsum(
        "bu,bc->buc",
        _temporal_correlation(other_slots, slots, prior),
        cell_cov[num_steady_bins:],
    )
    rhs = np.column_stack(
        [residuals[other_idx], target_cov.reshape(num_other, num_targets)]
    )
    for start, stop in pairwise(
        np.linspace(0, num_other, math.ceil(num_other / _STRIP_ROWS) + 1, dtype=int)
    ):
        covariance = compute_covariance_rows(
            num_steady_bins + start, num_steady_bins + stop
        )
        num_rows = stop - start
        covariance *= _temporal_correlation(
            other_slots[start:stop], other_slots[start:], prior
        )
        covariance.flat[:: num_other - start + 1] += _JITTER
        solved_rows = whitened[: steady_idx.size + start]
        remaining_rows = whitened[steady_idx.size + start :]
        strip = np.concatenate([covariance, rhs[start:stop]], axis=1)
        strip -= solved_rows[:, start:stop].T @ solved_rows[:, start:]
        np.matmul(
            _inverse_cholesky(strip[:, :num_rows]),
            strip[:, num_rows:],
            out=remaining_rows[:num_rows, stop:],
        )
    return whitened[:, num_other:]


def _find_steady_blocks(
    blocks: _ObservationBlocks, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed slots in or adjacent to ``slots``, and steady bins' block indices in each.

    A spatial bin is steady if it has the same centroid and sensor count in all of those slots.
    A single steady bin is treated as non-steady, since handling it separately saves no work.
    """
    window_idx = np.flatnonzero(
        (blocks.slots >= slots[0] - 1) & (blocks.slots <= slots[-1] + 1)
    )
    window = np.unique(blocks.slots[window_idx])
    run_keys = np.array([blocks.places, blocks.sensors, *blocks.cells.T])[:, window_idx]
    is_boundary = np.ones(len(window_idx) + 1, dtype=bool)
    is_boundary[1:-1] = (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0)
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1][boundaries[1:] - boundaries[:-1] == len(window)]
    run_starts = run_starts if len(run_starts) > 1 else run_starts[:0]
    return window, window_idx[run_starts + np.arange(len(window))[:, None]]


def _inverse_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Return the inverse of the Cholesky factor of ``covariance``.

    NumPy has no triangular solver, so the covariance is augmented with off-diagonal identity
    blocks. The augmented factor then contains the inverse in its off-diagonal block, provided the
    lower-right diagonal is large enough to keep the matrix positive definite.
    """
    size = len(covariance)
    augmented = np.eye(2 * size, k=size)
    np.fill_diagonal(augmented, 1e30)
    augmented[:size, :size] = covariance
    return np.linalg.cholesky(augmented.T)[size:, :size].T


def _spatial_covariance(
    vectors_a: np.ndarray, vectors_b: np.ndarray, prior: FieldPrior
) -> np.ndarray:
    """Return the pairwise field covariance between two sets of unit vectors at zero time lag."""
    values = -2 * vectors_a @ vectors_b.T
    values += 2
    np.sqrt(np.maximum(values, np.zeros(len(vectors_b)), out=values), out=values)
    values *= -geo.EARTH_RADIUS_KM / prior.range_km
    return np.multiply(np.exp(values, out=values), prior.variance, out=values)


def _temporal_correlation(
    slots_a: np.ndarray, slots_b: np.ndarray, prior: FieldPrior
) -> np.ndarray:
    """Return the pairwise correlation between two sets of slots."""
    values = slots_a[:, None] - slots_b
    np.abs(values, out=values)
    values *= -1 / prior.range_slots
    return np.exp(values, out=values)


def _cells_to_unit_vectors(cells: np.ndarray) -> np.ndarray:
    """Convert cell centres to Earth-centred unit vectors."""
    latitude, longitude = np.radians((cells + 0.5) / geo.CELLS_PER_DEGREE).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )
