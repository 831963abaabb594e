"""Detect heavy-hitter sensors that flood the topic, using fixed-size state."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from motewatch.folders import Folder
from motewatch.operators.records import extract_sensor_activity
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.parquet import read_folders, rewrite_table
from motewatch.streaming.runner import start_batches

_REPORT_SCHEMA = "sensor_id bigint, messages bigint, total bigint"


@dataclass(frozen=True)
class HeavyHitterMonitor:
    """Reports the sensors whose estimated share of all messages is at least ``share``.

    The only state is a frequent-items sketch of ``counters`` entries and a total message count.
    Estimates never undercount, and overcount by less than ``3 / counters`` of the total.
    """

    folder: Folder
    share: float = 0.0075
    counters: int = 3000

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        sketch = expr(f"approx_top_k(sensor_id, {self.counters:d}, {self.counters:d})")
        summary = extract_sensor_activity(messages).agg(
            sketch.alias("top"), count("*").alias("total")
        )
        estimates = summary.select(
            inline("top").alias("sensor_id", "messages"), "total"
        )
        heavy_hitters = estimates.filter(col("messages") >= self.share * col("total"))
        checkpoint = self.folder / "checkpoint"
        return start_batches(
            heavy_hitters, self._publish, checkpoint, every, mode="complete"
        )

    def report(self) -> DataFrame:
        """Return the report as of the latest batch."""
        latest = GenerationStore(self.folder / "report").all()[-1:]
        return read_folders(
            self.folder.spark, latest, StructType.fromDDL(_REPORT_SCHEMA)
        )

    def _publish(self, heavy_hitters: DataFrame, batch_label: str) -> None:
        rewrite_table(heavy_hitters, self.folder / "report")
