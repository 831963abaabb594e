"""Jobs that load results into the warehouse, the catalog and the serving mirror.

Jobs that accept ``serving_url`` mirror to that JDBC database, or to a folder if it is not set.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, when, xxhash64

from motewatch.analytics.records import compute_lookup_coverage
from motewatch.folders import Folder, get_output_folder
from motewatch.functions.times import Period, utc_day
from motewatch.functions.values import all_not_null
from motewatch.maintenance.checks import profile_columns, count_rows_by_source
from motewatch.maintenance.installation import get_job_warehouse
from motewatch.maintenance.retention import RETENTION_TIME_COLUMNS, RetentionManager
from motewatch.plans import timeline
from motewatch.schemas import ANOMALIES, RESULT_TABLES, WINDOW_STATS
from motewatch.sinks.jdbc import JdbcMirror
from motewatch.sinks.serving import FolderMirror, Mirror, reload_mirror
from motewatch.sinks.warehouse import WarehouseGeneration, Warehouse
from motewatch.sources.archive import compute_batch_label, read_table, stream_table
from motewatch.sources.lookup import install_lookup, read_lookup
from motewatch.streaming.application import make_dual_write_handler
from motewatch.streaming.runner import await_all, start_batches

_SOURCE_TABLES = (
    (WINDOW_STATS, "stored_window_stats"),
    (ANOMALIES, "stored_anomalies"),
)


def country_lookup_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Install the country lookup as CSV and report its coverage of the country codes in use."""
    folder = get_output_folder(spark, output_dir) / "countries"
    lookup_df = read_lookup(
        spark, install_lookup(read_table(spark, data_dir, "countries"), folder)
    )
    return compute_lookup_coverage(
        read_table(spark, data_dir, "sensor_records"), lookup_df
    )


def parquet_append_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the archived statistics to the day-partitioned warehouse table and read it back."""
    stats_table = Warehouse(get_output_folder(spark, output_dir) / "warehouse").table(
        WINDOW_STATS
    )
    stats_table.append(*_read_with_batch_label(spark, data_dir, "stored_window_stats"))
    return stats_table.read()


def jdbc_append_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serving_url: str | None = None,
) -> DataFrame:
    """Append the archived anomalies to their serving table and read it back."""
    mirror = _create_mirror(get_output_folder(spark, output_dir), serving_url)
    mirror.append(
        ANOMALIES, *_read_with_batch_label(spark, data_dir, "stored_anomalies")
    )
    return mirror.read(ANOMALIES)


def serving_table_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serving_url: str | None = None,
    period: Period = timeline.DASHBOARD_PERIOD,
) -> DataFrame:
    """Mirror the archived statistics, then read back one period as a dashboard would."""
    mirror = _create_mirror(get_output_folder(spark, output_dir), serving_url)
    mirror.append(
        WINDOW_STATS, *_read_with_batch_label(spark, data_dir, "stored_window_stats")
    )
    return mirror.read(WINDOW_STATS, period)


def dual_sink_fanout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serving_url: str | None = None,
) -> DataFrame:
    """Stream the archived statistics to the warehouse and mirror, and return both sinks' rows."""
    output = get_output_folder(spark, output_dir)
    warehouse = Warehouse(output / "warehouse")
    mirror = _create_mirror(output, serving_url)
    stats_stream = stream_table(spark, data_dir, "stored_window_stats")
    batch_handler = make_dual_write_handler(WINDOW_STATS, warehouse, mirror)
    await_all(
        start_batches(stats_stream, batch_handler, warehouse.checkpoint("archive"))
    )

    stored_df = (
        warehouse.table(WINDOW_STATS).read().select(lit("stored").alias("sink"), "*")
    )
    return stored_df.unionByName(
        mirror.read(WINDOW_STATS).withColumn("sink", lit("served"))
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which archived statistics satisfy the mirror's NOT NULL constraints."""
    stats_df = read_table(spark, data_dir, "stored_window_stats")
    return stats_df.withColumn("accepted", all_not_null(*WINDOW_STATS.required))


def serving_mirror_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serving_url: str | None = None,
) -> DataFrame:
    """Reload the serving statistics, quarantine rejected rows and summarise both outputs."""
    output = get_output_folder(spark, output_dir)
    mirror = _create_mirror(output, serving_url)
    stats_df = read_table(spark, data_dir, "stored_window_stats")
    rejected_df = reload_mirror(mirror, WINDOW_STATS, stats_df, output / "rejected")

    served_df = mirror.read(WINDOW_STATS).withColumn("outcome", lit("served"))
    combined_df = served_df.unionByName(
        rejected_df.withColumn("outcome", lit("rejected"))
    )
    return combined_df.groupBy(
        "outcome", utc_day("window_end").alias("day"), "metric"
    ).agg(
        count("*").alias("row_count"),
        F.sum("sample_count").alias("samples"),
        count_distinct("country").alias("countries"),
    )


def catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redeclared_at: datetime = timeline.REDECLARED_AT,
) -> DataFrame:
    """Load and profile the warehouse tables, re-registering them in the catalog mid-load."""
    warehouse = get_job_warehouse(get_output_folder(spark, output_dir), output_dir)
    sources = (
        (
            WINDOW_STATS,
            *_read_with_batch_label(spark, data_dir, "stored_window_stats"),
            col("window_start"),
        ),
        (
            ANOMALIES,
            *_read_with_batch_label(spark, data_dir, "stored_anomalies"),
            col("event_time"),
        ),
    )
    warehouse.declare()
    for table, df, batch_label, time_col in sources:
        warehouse.table(table).append(
            df.filter(time_col < redeclared_at), f"{batch_label}-earlier"
        )
    warehouse.declare()
    for table, df, batch_label, time_col in sources:
        warehouse.table(table).append(
            df.filter(time_col >= redeclared_at), f"{batch_label}-later"
        )

    profiles = [
        profile_columns(warehouse.by_name(table), table.name) for table in RESULT_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def anomaly_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived anomalies into the warehouse and count them via the catalog table."""
    warehouse = get_job_warehouse(get_output_folder(spark, output_dir), output_dir)
    warehouse.table(ANOMALIES).append(
        *_read_with_batch_label(spark, data_dir, "stored_anomalies")
    )
    warehouse.declare()
    return warehouse.by_name(ANOMALIES).agg(count("*").alias("anomalies"))


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serving_url: str | None = None,
    cut_off: datetime = timeline.RETENTION_CUTOFF,
    upkeep_at: datetime = timeline.MAINTENANCE_AT,
) -> DataFrame:
    """Archive expired rows and compact the rest between two loads, then count rows per day."""
    output = get_output_folder(spark, output_dir)
    warehouse = get_job_warehouse(output, output_dir)
    mirror = _create_mirror(output, serving_url)
    archive = WarehouseGeneration(output / "archive")

    def load_batches(*batch_ids: int) -> None:
        for table, source in _SOURCE_TABLES:
            df, batch_label = _read_with_batch_label(spark, data_dir, source)
            time_col = col(RETENTION_TIME_COLUMNS[table.name])
            batch_col = when(
                time_col < upkeep_at, pmod(xxhash64(time_col), lit(2))
            ).otherwise(2)
            for batch_id in batch_ids:
                warehouse.table(table).append(
                    df.filter(batch_col == batch_id), f"{batch_label}-{batch_id}"
                )
                mirror.append(
                    table, df.filter(batch_col == batch_id), f"{batch_label}-{batch_id}"
                )

    warehouse.declare()
    load_batches(0, 1)
    RetentionManager(warehouse, mirror, archive).apply(cut_off)
    # Replay the last batch to simulate a restart.
    load_batches(1, 2)

    counts = []
    for table in RESULT_TABLES:
        sources = {
            "live_rows": warehouse.by_name(table),
            "archived_rows": archive.table(table).read(),
            "served_rows": mirror.read(table),
        }
        group_keys = [
            lit(table.name).alias("table_name"),
            utc_day(RETENTION_TIME_COLUMNS[table.name]).alias("day"),
        ]
        counts.append(count_rows_by_source(sources, group_keys))
    return reduce(DataFrame.unionByName, counts)


def _read_with_batch_label(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str]:
    df = read_table(spark, data_dir, name)
    return df, compute_batch_label(df)


def _create_mirror(output: Folder, serving_url: str | None) -> Mirror:
    if serving_url:
        return JdbcMirror(output.spark, serving_url)
    return FolderMirror(output / "serving")
