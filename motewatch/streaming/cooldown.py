"""Rate-limit notifications for high readings to one per sensor per cooldown period."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    lag,
    sequence,
    unix_seconds,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from motewatch.defaults import ALERT_THRESHOLD
from motewatch.folders import Folder
from motewatch.functions.times import DAY, HOUR, to_seconds, time_bucket_index, utc_day
from motewatch.operators.readings import aggregate_max_per_timestamp, filter_pm25
from motewatch.sinks.parquet import AppendTable
from motewatch.streaming.runner import cached, start_batches

_NOTIFICATION_SCHEMA = "sensor_id bigint, notified_at timestamp, value double"


@dataclass(frozen=True)
class Notifier:
    """Emits notifications for high PM2.5 readings, at least ``cooldown`` apart per sensor.

    The notifications table serves as state across batches and restarts. A notification only
    suppresses readings close to it in event time, so one reading timestamped years in the future
    cannot suppress all of its sensor's alerts.
    """

    folder: Folder
    cooldown: timedelta = HOUR
    threshold: float = ALERT_THRESHOLD

    @property
    def notifications(self) -> AppendTable:
        schema = StructType.fromDDL(_NOTIFICATION_SCHEMA)
        return AppendTable(self.folder / "notifications", schema, "notified_at")

    def start(
        self, readings: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        high_pm25 = filter_pm25(readings, "sensor_id").filter(
            col("value") > self.threshold
        )
        alerts = high_pm25.select("sensor_id", "event_time", "value")
        return start_batches(alerts, self._notify, self.folder / "checkpoint", every)

    def _notify(self, alerts: DataFrame, batch_label: str) -> None:
        with cached(aggregate_max_per_timestamp(alerts, ["sensor_id"])) as candidates:
            days = candidates.agg(collect_set(utc_day("event_time"))).first()[0]
            due_alerts = apply_cooldown(
                self._not_suppressed(candidates, days), self.cooldown
            )
            self.notifications.append(
                due_alerts.withColumnRenamed("event_time", "notified_at"), batch_label
            )

    def _not_suppressed(self, alerts: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return alerts at least one cooldown away from all of their sensor's notifications."""
        sent = self.notifications.read_days(days, margin=self.cooldown // DAY + 1)
        bucket = time_bucket_index("notified_at", self.cooldown)
        sent_by_bucket = sent.select(
            col("sensor_id").alias("notified_sensor"),
            unix_seconds("notified_at").alias("second"),
            explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        )
        join_conditions = [
            col("sensor_id") == col("notified_sensor"),
            time_bucket_index("event_time", self.cooldown) == col("slot"),
            F.abs(unix_seconds("event_time") - col("second"))
            < to_seconds(self.cooldown),
        ]
        return alerts.join(sent_by_bucket, join_conditions, "left_anti")


def apply_cooldown(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Keep each sensor's first alert, then each one at least ``cooldown`` after the last kept.

    Selection is sequential, but resets after a gap of at least one cooldown. Alerts are therefore
    sessionized at those gaps (the ``bout`` column) and the sessions are distributed across tasks.
    Each session is streamed rather than held in memory, and has at most one row per second
    regardless of how many readings were sent.
    """
    cooldown_seconds = to_seconds(cooldown)

    def select_due_alerts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_selected = []
        for batch in batches:
            rows = pa.concat_batches([*last_selected, batch])
            selected = rows.filter(
                _compute_due_mask(rows["sensor_id"], rows["second"], cooldown_seconds)
            )
            yield selected[len(last_selected) :]
            last_selected = [selected[-1:]]

    bucketed = alerts.withColumns(
        {
            "second": unix_seconds("event_time"),
            "slot": time_bucket_index("event_time", cooldown),
        }
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    sessions = (
        bucketed.groupBy("sensor_id", "slot")
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn(
            "opens", col("first") - lag("last").over(sensor_window) >= cooldown_seconds
        )
        .select(
            "sensor_id", "slot", count_if("opens").over(sensor_window).alias("bout")
        )
    )
    partitioned = bucketed.join(sessions, ["sensor_id", "slot"]).repartition(
        "sensor_id", "bout"
    )
    ordered = partitioned.sortWithinPartitions("sensor_id", "second")
    return ordered.mapInArrow(select_due_alerts, ordered.schema).select(*alerts.columns)


def _compute_due_mask(
    sensor_ids: pa.Array, timestamps: pa.Array, cooldown_seconds: int
) -> np.ndarray:
    """Return a mask of due alerts, advancing all sessions to their next due alert per iteration."""
    gaps = np.where(np.diff(sensor_ids) != 0, cooldown_seconds, np.diff(timestamps))
    elapsed = np.append(0, np.cumsum(gaps))
    next_due_index = np.searchsorted(elapsed, elapsed + cooldown_seconds)
    is_due = np.concatenate([[True], gaps >= cooldown_seconds, [True]])
    frontier = np.flatnonzero(is_due[:-1])
    while len(frontier):
        frontier = next_due_index[frontier]
        frontier = frontier[~is_due[frontier]]
        is_due[frontier] = True
    return is_due[:-1]
