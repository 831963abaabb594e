"""Track smoke plumes across the sensor network to estimate their origin, heading and speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    degrees,
    expm1,
    greatest,
    hypot,
    lit,
    log1p,
    pmod,
    radians,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from motewatch.analytics.maps import event_position, assign_event_ids
from motewatch.folders import cut_lineage
from motewatch.functions import geo
from motewatch.functions.geo import CELL_COLUMNS, SITE_COLUMNS
from motewatch.functions.times import HOUR, to_seconds
from motewatch.models.linear import fit_planes
from motewatch.operators.readings import (
    hour_start,
    filter_valid_positions,
    filter_non_negative,
    aggregate_by_hour,
    filter_pm25,
)


def track_plumes(
    readings: DataFrame,
    smoke_level: float = 100.0,
    min_sites: int = 4,
    significance: float = 0.01,
) -> DataFrame:
    """Return one row per plume that reached at least ``min_sites`` sites.

    A plume is a connected component of cell-hours in which at least half the sites exceed
    ``smoke_level``, so one spiking sensor among healthy ones cannot start one. A site's passage
    time is its smoke-weighted mean time, and ``origin`` is the site with the earliest passage.

    Regressing passage time on position gives ``heading_degrees``, clockwise from north, and
    ``speed_kmh``. Both are null unless the slope is significant, since smog that builds up over a
    whole town at once has no direction.
    """
    passages = _compute_passage_times(readings, smoke_level)
    centre_latitude, centre_longitude = event_position(col("event"))
    degrees_east = pmod(col("longitude") - centre_longitude + 180, lit(360)) - 180
    projected = passages.withColumns(
        {
            "east": degrees_east * geo.KM_PER_DEGREE * cos(radians(centre_latitude)),
            "north": (col("latitude") - centre_latitude) * geo.KM_PER_DEGREE,
        }
    )
    plumes = fit_planes(
        projected,
        ["event"],
        "passed",
        "east",
        "north",
        F.min(struct(F.round("passed", 6), *SITE_COLUMNS)).alias("origin"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("peak").alias("peak"),
    ).filter(col("observations") >= min_sites)

    # The p-value of the F-test for a regression on two predictors.
    p_value = F.pow(1 - col("fit.explained"), (col("observations") - 3) / 2)
    is_moving = p_value < significance
    hours_per_km = (col("fit.east_slope"), col("fit.north_slope"))
    heading = pmod(degrees(atan2(*hours_per_km)), lit(360))
    return plumes.select(
        hour_start("first_hour", "first"),
        hour_start("last_hour", "last"),
        *[col("origin")[name].alias(f"origin_{name}") for name in SITE_COLUMNS],
        col("observations").alias("sites"),
        "peak",
        when(is_moving, heading).alias("heading_degrees"),
        when(is_moving, 1 / hypot(*hours_per_km)).alias("speed_kmh"),
        col("fit.explained").alias("fit_quality"),
    )


def _compute_passage_times(readings: DataFrame, smoke_level: float) -> DataFrame:
    """Compute passage time (``passed``) per ``event`` and site, in hours since the Unix epoch."""
    excess_pm25 = greatest(col("value") - smoke_level, lit(0.0))
    hour_fraction = pmod(
        unix_seconds("event_time"), lit(to_seconds(HOUR))
    ) / to_seconds(HOUR)
    site_hours = aggregate_by_hour(
        filter_non_negative(filter_valid_positions(filter_pm25(readings))),
        SITE_COLUMNS,
        is_smoky=expm1(avg(log1p("value"))) > smoke_level,
        smoke=avg(excess_pm25),
        into_hour=try_divide(F.sum(excess_pm25 * hour_fraction), F.sum(excess_pm25)),
        peak=F.max("value"),
    )
    site_hours = cut_lineage(site_hours.select("*", *geo.grid_cell()))
    cell_hour_key = [*CELL_COLUMNS, "hour"]
    smoky_fractions = site_hours.groupBy(*cell_hour_key).agg(
        avg(col("is_smoky").cast("int")).alias("share")
    )
    event_cells = assign_event_ids(
        smoky_fractions.filter(col("share") >= 0.5).drop("share")
    )

    weighted_time = col("smoke") * (col("hour") + col("into_hour"))
    plume_site_hours = site_hours.filter("is_smoky").join(event_cells, cell_hour_key)
    return plume_site_hours.groupBy("event", *SITE_COLUMNS).agg(
        try_divide(F.sum(weighted_time), F.sum("smoke")).alias("passed"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.max("peak").alias("peak"),
    )
