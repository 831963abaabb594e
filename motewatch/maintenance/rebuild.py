"""Rebuild the warehouse and the mirror from the retained topic, e.g. after a schema change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, struct, when

from motewatch.folders import materialise
from motewatch.operators.alerts import HIGH_PM25, AlertRule, anomalies
from motewatch.operators.records import parse_message_readings
from motewatch.operators.statistics import (
    SERIES_KEY,
    stat_aggregates,
    merge_windows,
    enrich_statistics,
    aggregate_by_window,
)
from motewatch.schemas import ANOMALIES, RESULT_TABLES, WINDOW_STATS
from motewatch.sinks.serving import Mirror
from motewatch.sinks.warehouse import WarehouseGeneration, RebuildMetadata, Warehouse
from motewatch.sources.lookup import read_lookup
from motewatch.sources.topics import Topic


def rebuild(
    topic: Topic,
    lookup_path: str,
    warehouse: Warehouse,
    mirror: Mirror,
    rule: AlertRule = HIGH_PM25,
) -> None:
    """Replace both result tables in the warehouse and mirror, and reset the stream checkpoints.

    A topic snapshot is read as one batch, so no message is late and every window is stored. The
    old tables stay in use until both new ones are complete. The streams then resume after the
    snapshot, so producers need not pause. They add to the rows of the latest windows and treat
    readings for older windows as late data.
    """
    messages, snapshot_position = topic.snapshot()
    countries = read_lookup(messages.sparkSession, lookup_path)
    partial_stats = materialise(
        _preaggregate_readings(
            parse_message_readings(messages, keep=["broker_time"]), rule
        )
    )
    sample_index = explode(sequence(lit(1), "sample_count"))
    violations = partial_stats.filter("offence is not null").select(
        *SERIES_KEY, "offence.*", sample_index
    )

    def populate_generation(generation: WarehouseGeneration) -> None:
        statistics = enrich_statistics(merge_windows(partial_stats), countries)
        generation.table(WINDOW_STATS).append(statistics, "rebuild")
        generation.table(ANOMALIES).append(
            anomalies(violations, countries, rule), "rebuild"
        )
        windows = partial_stats.groupBy("window_start", "window_end")
        generation.record(
            RebuildMetadata(
                snapshot_position,
                windows.agg(F.max("last_arrival").alias("last_arrival")),
            )
        )

    warehouse.replace(populate_generation)
    for table in RESULT_TABLES:
        mirror.replace(table, warehouse.table(table).read())


def _preaggregate_readings(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Aggregate by window in one pass for both tables, grouping rule violations separately."""
    details = struct("sensor_id", "event_time", "sensor_type", "value")
    flagged = readings.withColumn("offence", when(rule.is_broken(), details))
    aggregates = [*stat_aggregates(), F.max("broker_time").alias("last_arrival")]
    return aggregate_by_window(flagged, [*SERIES_KEY, "offence"], aggregates)
