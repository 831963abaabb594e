"""Streaming upserts into keyed tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from motewatch.folders import Folder
from motewatch.functions.values import all_not_null
from motewatch.operators.readings import filter_finite
from motewatch.operators.records import with_event_time
from motewatch.operators.statistics import merge_windows, aggregate_by_window
from motewatch.sinks.parquet import UpsertTable, make_upsert_resolver
from motewatch.streaming.runner import BatchHandler, fan_out, start_batches

_PROFILE_COLUMNS = ("country", "latitude", "longitude", "sensor_type")


@dataclass(frozen=True)
class UpsertStream:
    """A stream, its target table, and the handler that upserts each micro-batch."""

    stream: DataFrame
    table: UpsertTable
    handle: BatchHandler

    def start(
        self, checkpoint: Folder, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_batches(self.stream, self.handle, checkpoint, every, mode="update")


def upsert_window_aggregates(
    windows: DataFrame, keys: Sequence[str], folder: Folder
) -> UpsertStream:
    """Upsert windowed aggregates as soon as they change, including those of open windows."""
    table = UpsertTable(
        folder, windows.schema, make_upsert_resolver("window_start", *keys)
    )
    return UpsertStream(windows, table, fan_out(table.merge))


def upsert_live_statistics(readings: DataFrame, folder: Folder) -> UpsertStream:
    """Maintain window statistics that accept arbitrarily late readings.

    Without a watermark, a state store would grow unbounded, so the table itself holds the state:
    each batch is aggregated independently, and the partial aggregates are merged on read.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_by_window(filter_finite(batch_df, "event_time")).drop(
            "window_end"
        )

    table = UpsertTable(folder, aggregate_batch(readings).schema, merge_windows)
    merge = fan_out(table.merge)
    return UpsertStream(
        readings,
        table,
        lambda batch_df, batch_label: merge(aggregate_batch(batch_df), batch_label),
    )


def upsert_sensor_registry(records: DataFrame, folder: Folder) -> UpsertStream:
    """Maintain each sensor's latest location and type, first and last seen times, and record count.

    The table stores the ID of the latest record, so that ties are broken deterministically
    regardless of how the records are batched.
    """
    sightings = with_event_time(records).select(
        col("sensor.id").alias("sensor_id"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        lit(1).cast("long").alias("records"),
        col("id").alias("record_id"),
        "location.*",
        col("sensor.sensor_type.name").alias("sensor_type"),
    )
    table = UpsertTable(folder, sightings.schema, _build_registry_entries)
    valid_sightings = sightings.filter(all_not_null("sensor_id", "last_seen"))
    return UpsertStream(valid_sightings, table, table.merge)


def _build_registry_entries(sightings: DataFrame) -> DataFrame:
    entries = sightings.groupBy("sensor_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("records").alias("records"),
        F.max(struct("last_seen", "record_id", *_PROFILE_COLUMNS)).alias("latest"),
    )
    return entries.select("sensor_id", "first_seen", "records", "latest.*")
