"""The main application: streams window statistics and alerts to the warehouse and the mirror."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from motewatch import defaults
from motewatch.functions.times import Period, to_seconds, time_bucket_index
from motewatch.operators.alerts import HIGH_PM25, AlertRule, anomalies
from motewatch.operators.records import parse_message_readings
from motewatch.operators.sizing import broadcast_if_small
from motewatch.operators.statistics import (
    compute_country_statistics,
    merge_windows,
    enrich_statistics,
    with_watermark,
)
from motewatch.schemas import ANOMALIES, WINDOW_STATS, ResultTable
from motewatch.sinks.serving import Mirror
from motewatch.sinks.warehouse import RebuildMetadata, Warehouse
from motewatch.sources.lookup import read_lookup
from motewatch.sources.topics import StartPosition, Topic
from motewatch.streaming.runner import (
    BatchHandler,
    await_all,
    await_any,
    fan_out,
    start_batches,
)

STATISTICS_STREAM = "windowed_stats"
ALERTS_STREAM = "anomalies"


def make_dual_write_handler(
    table: ResultTable, warehouse: Warehouse, mirror: Mirror
) -> BatchHandler:
    """Return a handler that writes each batch to the warehouse table, then to the mirror.

    The writes do not share a transaction, but both are idempotent per batch label. After a failure
    between them, the retry skips the first write and completes the second.
    """
    return fan_out(warehouse.table(table).append, partial(mirror.append, table))


@dataclass(frozen=True)
class Application:
    """Runs two streams with separate checkpoints, so that statistics never block alerts.

    A ``live`` application uses processing-time triggers and runs until a stream terminates.
    Otherwise it processes the topic's available messages and returns.

    A single sensor with a fast clock advances the watermark for all sensors. If ``max_clock_lead``
    is set, statistics exclude readings whose event time leads their arrival time by more than that.
    """

    topic: Topic
    lookup_path: str
    warehouse: Warehouse
    mirror: Mirror
    start: StartPosition = StartPosition.LATEST
    live: bool = True
    rule: AlertRule = HIGH_PM25
    window: timedelta = defaults.WINDOW
    watermark_delay: timedelta = defaults.WATERMARK_DELAY
    max_clock_lead: timedelta | None = None
    statistics_every: timedelta = defaults.STATISTICS_TRIGGER
    alerts_every: timedelta = defaults.ALERTS_TRIGGER

    def run(self) -> None:
        """Run both streams concurrently, resuming from their checkpoints and propagating errors."""
        await_termination = await_any if self.live else await_all
        statistics_query = self.start_statistics()
        try:
            await_termination(statistics_query, self.start_alerts())
        finally:
            statistics_query.stop()

    def start_statistics(self) -> StreamingQuery:
        """Start the query that emits each window once, when the watermark reaches its end."""
        readings_df = self._readings(STATISTICS_STREAM)
        readings_df = readings_df.filter(self._is_credible("event_time", "broker_time"))
        handler = make_dual_write_handler(WINDOW_STATS, self.warehouse, self.mirror)
        if rebuild := self.warehouse.current().rebuild():
            readings_df = self._not_late_for(rebuild, readings_df)
            handler = fan_out(partial(self._carry_on, rebuild))
        readings_df = with_watermark(readings_df, self.watermark_delay)
        statistics_df = compute_country_statistics(
            readings_df, self._countries(), self.window
        )
        return self._start(
            STATISTICS_STREAM, statistics_df, handler, self.statistics_every
        )

    def start_alerts(self) -> StreamingQuery:
        alerts_df = anomalies(
            self._readings(ALERTS_STREAM), self._countries(), self.rule
        )
        handler = make_dual_write_handler(ANOMALIES, self.warehouse, self.mirror)
        return self._start(ALERTS_STREAM, alerts_df, handler, self.alerts_every)

    def _is_credible(self, time_column: str, arrival_column: str) -> Column:
        if self.max_clock_lead is None:
            return lit(True)
        return unix_seconds(time_column) - unix_seconds(arrival_column) <= to_seconds(
            self.max_clock_lead
        )

    def _not_late_for(
        self, rebuild: RebuildMetadata, readings_df: DataFrame
    ) -> DataFrame:
        """Keep readings whose windows are still open under the watermark implied by the rebuild."""
        valid_windows_df = rebuild.windows.filter(
            self._is_credible("window_start", "last_arrival")
        )
        max_window_start = valid_windows_df.agg(
            F.max(unix_seconds("window_start"))
        ).first()[0]
        if max_window_start is None:
            return readings_df
        window_end = (time_bucket_index("event_time", self.window) + 1) * to_seconds(
            self.window
        )
        return readings_df.filter(
            window_end > max_window_start - to_seconds(self.watermark_delay)
        )

    def _carry_on(
        self, rebuild: RebuildMetadata, statistics_df: DataFrame, batch_label: str
    ) -> None:
        """Merge windows that overlap the rebuild into their stored rows, and append the rest."""
        stats_table = self.warehouse.table(WINDOW_STATS)
        rebuilt_windows_df = broadcast_if_small(rebuild.windows)
        matched_df, unmatched_df = (
            statistics_df.join(rebuilt_windows_df, "window_end", how)
            for how in ("left_semi", "left_anti")
        )

        def merge_statistics(existing_df: DataFrame) -> DataFrame:
            return enrich_statistics(
                merge_windows(existing_df.unionByName(matched_df)), self._countries()
            )

        if period := Period.spanned_by(matched_df, "window_end"):
            stats_table.revise(period, merge_statistics, f"{batch_label}-merged")
            self.mirror.revise(
                WINDOW_STATS, period, stats_table.read(period), f"{batch_label}-merged"
            )
        stats_table.append(unmatched_df, batch_label)
        self.mirror.append(WINDOW_STATS, unmatched_df, batch_label)

    def _readings(self, stream_name: str) -> DataFrame:
        return parse_message_readings(self._messages(stream_name), keep=["broker_time"])

    def _messages(self, stream_name: str) -> DataFrame:
        """Subscribe to the topic at ``start``, or at the snapshot's end after a rebuild."""
        if rebuild := self.warehouse.current().rebuild():
            return self.topic.subscribe_after(rebuild.mark)
        return self.topic.subscribe(self.warehouse.checkpoint(stream_name), self.start)

    def _countries(self) -> DataFrame:
        return read_lookup(self.warehouse.root.spark, self.lookup_path)

    def _start(
        self,
        stream_name: str,
        df: DataFrame,
        handler: BatchHandler,
        trigger_interval: timedelta,
    ) -> StreamingQuery:
        checkpoint = self.warehouse.checkpoint(stream_name)
        return start_batches(
            df,
            handler,
            checkpoint,
            trigger_interval if self.live else None,
            name=stream_name,
        )
