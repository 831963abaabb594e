"""Finding and repairing disagreements between tables that should tell the same story."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from motewatch.defaults import WINDOW
from motewatch.folders import Folder, cut_lineage
from motewatch.functions.times import slot_start
from motewatch.functions.values import exceeds
from motewatch.maintenance.checks import require_equal
from motewatch.operators.alerts import HIGH_PM25, AlertRule
from motewatch.operators.enrich import restate_countries
from motewatch.operators.sizing import broadcast_if_few
from motewatch.schemas import ResultTable
from motewatch.sinks.parquet import rewrite
from motewatch.sinks.serving import Mirror, servable
from motewatch.sinks.warehouse import Warehouse


def sink_counts(
    warehouse: Warehouse,
    mirror: Mirror,
    table: ResultTable,
    keys: Sequence[Column | str],
    **stored_sums: Column,
) -> DataFrame:
    """Per key, a table's rows in the warehouse and in the mirror, and sums over the former."""
    both = _side_by_side(warehouse.table(table).read(), mirror.read(table))
    is_stored = col("is_stored")
    return both.groupBy(lit(table.name).alias("table_name"), *keys).agg(
        count_if(is_stored).alias("stored_rows"),
        count_if(~is_stored).alias("served_rows"),
        *[
            F.sum(when(is_stored, value)).alias(name)
            for name, value in stored_sums.items()
        ],
    )


def differences(stored: DataFrame, served: DataFrame) -> DataFrame:
    """The distinct rows that two tables hold a different number of times, and what to do."""
    both = _side_by_side(stored, served)
    copies = both.groupBy(*stored.columns).agg(
        count_if("is_stored").alias("stored_copies"),
        count_if(~col("is_stored")).alias("served_copies"),
    )
    lacking = col("stored_copies") - col("served_copies")
    action = when(lacking > 0, "insert").otherwise("delete")
    return copies.filter(lacking != 0).withColumn("action", action)


def repair_mirror(mirror: Mirror, table: ResultTable, stored: DataFrame) -> DataFrame:
    """Make the mirror equal to the stored table, check that it is, and return what differed."""
    stored = servable(stored, table)
    served = mirror.read(table)
    found = cut_lineage(differences(stored, served))
    if count := found.count():
        disputed = broadcast_if_few(
            found.select(struct(*table.columns).alias("disputed")), count
        )
        is_disputed = struct(*table.columns) == col("disputed")
        agreed = served.join(disputed, is_disputed, "left_anti")
        mirror.replace(
            table, agreed.unionByName(stored.join(disputed, is_disputed, "left_semi"))
        )
        require_equal(
            "rows that still differ", 0, differences(stored, mirror.read(table)).count()
        )
    return found


def write_restated(rows: DataFrame, countries: DataFrame, folder: Folder) -> DataFrame:
    """Write a table with today's country names and read it back.

    It only appears if it has as many rows as before, which a repeated code in the lookup breaks.
    """

    def check(written: DataFrame) -> None:
        require_equal("rows", rows.count(), written.count())

    return rewrite(restate_countries(rows, countries), folder, check=check)


def peak_disagreements(
    statistics: DataFrame,
    anomalies: DataFrame,
    rule: AlertRule = HIGH_PM25,
    window: timedelta = WINDOW,
) -> DataFrame:
    """The windows and countries where statistics and alerts do not show the same high peak."""
    is_high = (col("metric") == rule.metric) & exceeds(col("max_val"), rule.threshold)
    from_statistics = statistics.filter(is_high).select(
        "window_start", "country", col("max_val").alias("stats_peak")
    )
    from_alerts = anomalies.select(
        slot_start("event_time", window).alias("window_start"),
        "country",
        col("value").alias("alert_peak"),
    )
    peaks = (
        from_statistics.unionByName(from_alerts, allowMissingColumns=True)
        .groupBy("window_start", "country")
        .agg(*[F.max(peak).alias(peak) for peak in ("stats_peak", "alert_peak")])
    )
    finding = (
        when(col("alert_peak").isNull(), "no_alert")
        .when(col("stats_peak").isNull(), "no_stats")
        .otherwise("peak_differs")
    )
    agree = col("stats_peak").eqNullSafe(col("alert_peak"))
    return peaks.filter(~agree).withColumn("finding", finding)


def _side_by_side(stored: DataFrame, served: DataFrame) -> DataFrame:
    tagged = stored.withColumn("is_stored", lit(True))
    return tagged.unionByName(served.withColumn("is_stored", lit(False)))
