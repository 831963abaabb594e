"""Capture late readings that a watermark would silently drop."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from motewatch.defaults import WATERMARK_DELAY, WINDOW
from motewatch.folders import Folder
from motewatch.functions.times import to_seconds, slot_start
from motewatch.sinks.parquet import AppendTable
from motewatch.streaming.runner import cached, start_batches

_DROPPED_SCHEMA = (
    "window_start timestamp, sensor_id bigint, event_time timestamp, country string,"
    " sensor_type string, metric string, value double"
)
_COUNTS_SCHEMA = (
    "window_start timestamp, country string, counted bigint, newest timestamp"
)


@dataclass(frozen=True)
class LateDataSplitter:
    """Routes late readings to a separate table, using the statistics stream's watermark rule.

    A reading is late if its window ends at least ``delay`` before the maximum event time of all
    earlier batches. That event time is persisted with the counts, so it survives a restart.
    """

    folder: Folder
    window: timedelta = WINDOW
    delay: timedelta = WATERMARK_DELAY

    @property
    def dropped(self) -> AppendTable:
        """The table of late readings, stored as full rows."""
        return AppendTable(
            self.folder / "dropped", StructType.fromDDL(_DROPPED_SCHEMA), "window_start"
        )

    @property
    def counted(self) -> AppendTable:
        """The table of on-time reading counts per batch, window and country."""
        return AppendTable(
            self.folder / "counted", StructType.fromDDL(_COUNTS_SCHEMA), "window_start"
        )

    def start(
        self, readings: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        windowed = readings.withColumn(
            "window_start", slot_start("event_time", self.window)
        )
        return start_batches(windowed, self._split, self.folder / "checkpoint", every)

    def report(self) -> DataFrame:
        """Return the counts of on-time and dropped readings per window and country."""
        group_keys = ["window_start", "country"]
        on_time = self.counted.read().select(
            *group_keys, "counted", lit(0).alias("dropped")
        )
        late = self.dropped.read().select(
            *group_keys, lit(0).alias("counted"), lit(1).alias("dropped")
        )
        totals = [F.sum(name).alias(name) for name in ("counted", "dropped")]
        return on_time.unionByName(late).groupBy(*group_keys).agg(*totals)

    def _split(self, readings: DataFrame, batch_label: str) -> None:
        max_event_time = (
            self.counted.read_last_day().agg(F.max(unix_seconds("newest"))).first()[0]
        )
        # A retry of a counted batch must not be filtered by the watermark that it advanced.
        if max_event_time is None or self.counted.has_batch(batch_label):
            self._count(readings, batch_label)
            return
        is_late = unix_seconds("window_start") <= max_event_time - to_seconds(
            self.delay + self.window
        )
        with cached(readings):
            self.dropped.append(readings.filter(is_late), batch_label)
            self._count(readings.filter(~is_late), batch_label)

    def _count(self, readings: DataFrame, batch_label: str) -> None:
        counts = readings.groupBy("window_start", "country").agg(
            count("*").alias("counted"), F.max("event_time").alias("newest")
        )
        self.counted.append(counts, batch_label)
