"""Detect inactive sensors without waiting for them to resume sending."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, unix_micros, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from motewatch.folders import Folder, cut_lineage
from motewatch.functions.times import MICROSECOND, time_bucket_index
from motewatch.operators.records import extract_sensor_activity
from motewatch.sinks.parquet import AppendTable, UpsertTable
from motewatch.streaming.runner import start_batches

_NOTICE_SCHEMA = "sensor_id bigint, last_heard timestamp, heard_again timestamp"
_LAST_HEARD_SCHEMA = "sensor_id bigint, last_heard timestamp"


@dataclass(frozen=True)
class InactivityMonitor:
    """Logs a notice when a sensor has been inactive for longer than ``limit``, and when it resumes.

    Stream time is the latest broker time across all sensors. State between batches is a table with
    one last-heard timestamp per sensor, which can also be queried while the stream runs.
    """

    folder: Folder
    limit: timedelta = timedelta(minutes=30)

    @property
    def notices(self) -> AppendTable:
        """The inactivity log. A gap logged while still open is logged again when it closes."""
        return AppendTable(
            self.folder / "notices", StructType.fromDDL(_NOTICE_SCHEMA), "last_heard"
        )

    @property
    def last_heard(self) -> UpsertTable:
        schema = StructType.fromDDL(_LAST_HEARD_SCHEMA)
        return UpsertTable(
            self.folder / "last_heard", schema, _get_last_heard_per_sensor
        )

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        activity = extract_sensor_activity(messages)
        return start_batches(activity, self._watch, self.folder / "checkpoint", every)

    def silences(self) -> DataFrame:
        """Return one row per inactivity gap; ``heard_again`` is null while the gap is open."""
        heard_again = F.max("heard_again").alias("heard_again")
        return self.notices.read().groupBy("sensor_id", "last_heard").agg(heard_again)

    def _watch(self, activity: DataFrame, batch_label: str) -> None:
        # A gap longer than the limit cannot fit in a bucket of that size, so only each bucket's
        # first and last timestamps matter. This also avoids skew from high-volume sensors.
        buckets = activity.groupBy(
            "sensor_id", time_bucket_index("broker_time", self.limit).alias("slot")
        )
        bounds = [
            F.min("broker_time").alias("first_heard"),
            F.max("broker_time").alias("last_heard"),
        ]
        spans = cut_lineage(buckets.agg(*bounds).drop("slot"))
        # Update the state last, so that a retry computes its notices from the same state.
        self.notices.append(
            self._due(spans, self.last_heard.read_unresolved()), batch_label
        )
        self.last_heard.merge(spans.drop("first_heard"), batch_label)

    def _due(self, spans: DataFrame, state: DataFrame) -> DataFrame:
        """Return the gaps that closed in this batch or exceeded the limit since the last batch."""
        last_heard = unix_micros("last_heard")
        is_from_state = col("first_heard").isNull()
        deadline = last_heard + self.limit // MICROSECOND
        combined = spans.unionByName(state, allowMissingColumns=True)
        stream_time, prev_stream_time = combined.agg(
            F.max(last_heard), F.max(when(is_from_state, last_heard))
        ).first()

        # Sort only the sensors that are in this batch or have just timed out, not all sensors.
        timed_out = state.filter(
            (deadline >= prev_stream_time) & (deadline < stream_time)
        )
        affected_ids = (
            spans.select("sensor_id").union(timed_out.select("sensor_id")).distinct()
        )
        prev_state = _get_last_heard_per_sensor(
            state.join(affected_ids, "sensor_id", "left_semi")
        )
        timeline = spans.unionByName(prev_state, allowMissingColumns=True)

        sensor_window = Window.partitionBy("sensor_id").orderBy(
            "last_heard", "first_heard"
        )
        heard_again = lead(coalesce("first_heard", "last_heard")).over(sensor_window)
        has_ended = unix_micros("heard_again") > deadline
        is_open = col("heard_again").isNull() & (deadline < stream_time)
        was_reported = is_from_state & (deadline < prev_stream_time)
        gaps = timeline.withColumn("heard_again", heard_again)
        return gaps.filter(has_ended | (is_open & ~was_reported))


def _get_last_heard_per_sensor(times: DataFrame) -> DataFrame:
    return times.groupBy("sensor_id").agg(F.max("last_heard").alias("last_heard"))
