"""Site proximity analytics: nearest neighbours, alert corroboration and density clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from motewatch.defaults import ALERT_THRESHOLD
from motewatch.folders import cut_lineage
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.operators.graphs import connected_components
from motewatch.operators.proximity import RadiusIndex, clique, find_nearest_neighbours
from motewatch.operators.readings import (
    get_distinct_sites,
    hour_start,
    filter_valid_positions,
    aggregate_by_hour,
    filter_pm25,
)
from motewatch.operators.sizing import join_summaries


def nearest_sites(
    readings: DataFrame, k: int = 3, max_distance_m: int = 10_000
) -> DataFrame:
    """Return each site's ``k`` nearest neighbours, ranked by distance in whole metres."""
    return find_nearest_neighbours(get_distinct_sites(readings), k, max_distance_m)


def corroborate_alerts(
    readings: DataFrame, radius_km: float = 5.0, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each site's alert hours and whether neighbouring sites alerted in the same hour."""
    peaks = cut_lineage(
        aggregate_by_hour(
            filter_valid_positions(filter_pm25(readings)),
            SITE_COLUMNS,
            peak=F.max("value"),
        )
    )
    is_alert = col("peak") > threshold
    index = RadiusIndex(
        peaks.withColumn("alerting", is_alert.cast("long")),
        radius_km,
        {"alerting": F.sum},
        ["hour"],
    )
    # Every alert matches itself, which keeps it in the result. Subtract that match from the counts.
    matches = index.search(peaks.filter(is_alert))
    neighbour_counts = matches.groupBy(*SITE_COLUMNS, hour_start(), "peak").agg(
        (F.sum("size") - 1).alias("neighbours"),
        (F.sum("alerting") - 1).alias("neighbours_alerting"),
    )
    verdict = (
        when(col("neighbours") == 0, "unchecked")
        .when(col("neighbours_alerting") > 0, "confirmed")
        .otherwise("doubtful")
    )
    return neighbour_counts.withColumn("verdict", verdict)


def cluster_sites(
    readings: DataFrame, radius_km: float = 3.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster sites with DBSCAN and label each cluster with its minimum core site.

    All core sites in a clique are within the radius of each other. Clusters are therefore built
    from cliques rather than sites, and one edge between two cliques is enough.
    """
    sites = cut_lineage(
        _with_core_flag(get_distinct_sites(readings), radius_km, min_neighbours)
    )
    core_sites = sites.filter("is_core")
    non_core_sites = sites.filter(~col("is_core"))
    index = RadiusIndex(
        core_sites.withColumnRenamed("clique", "target"), radius_km, {"target": F.min}
    )

    edge_columns = ["source", "target"]
    edges = index.search(
        core_sites.withColumnRenamed("clique", "source"), any_per=edge_columns
    )
    labels = cut_lineage(
        _label_cliques(core_sites, edges.select(*edge_columns).distinct())
    )

    border_matches = (
        index.search(non_core_sites)
        .withColumn("clique", col("target"))
        .select(*sites.columns)
    )
    labelled = join_summaries(
        core_sites.unionByName(border_matches), labels, ["clique"], "cores"
    )
    label = F.min("label")
    role = (
        when(col("is_core"), "core")
        .when(label.isNotNull(), "border")
        .otherwise("alone")
    )
    by_site = labelled.unionByName(non_core_sites, allowMissingColumns=True).groupBy(
        *SITE_COLUMNS, "is_core"
    )
    assignments = by_site.agg(
        role.alias("role"),
        *[label[name].alias(f"cluster_{name}") for name in SITE_COLUMNS],
    )
    return assignments.drop("is_core")


def _with_core_flag(
    sites: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Add ``clique`` and ``is_core`` columns. Only sites in small cliques need a radius search."""
    sites = cut_lineage(sites.withColumn("clique", clique(radius_km)))
    dense_cliques = cut_lineage(
        sites.groupBy("clique").count().filter(col("count") > min_neighbours)
    )
    known_cores, candidates = (
        sites.join(dense_cliques, "clique", how) for how in ("left_semi", "left_anti")
    )
    matches = RadiusIndex(sites, radius_km, {}).search(candidates)
    classified = matches.groupBy(*candidates.columns).agg(
        (F.sum("size") > min_neighbours).alias("is_core")
    )
    return classified.unionByName(known_cores.withColumn("is_core", lit(True)))


def _label_cliques(core_sites: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each clique's ``cores`` count and ``label``, the minimum core site of its cluster."""
    cliques = (
        core_sites.groupBy("clique")
        .agg(F.min(struct(*SITE_COLUMNS)).alias("least"), count("*").alias("cores"))
        .join(connected_components(edges).toDF("clique", "cluster"), "clique")
    )
    clusters = cliques.groupBy("cluster").agg(
        F.min("least").alias("label"), count("*").alias("cliques")
    )
    labelled = join_summaries(cliques, cut_lineage(clusters), ["cluster"], "cliques")
    return labelled.select("clique", "cores", "label")
