"""Additional streaming jobs that monitor the sensor network, run on archived data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motewatch.folders import Folder, get_output_folder
from motewatch.functions.geo import SITE_COLUMNS
from motewatch.operators.records import POSITION_COLUMNS
from motewatch.plans import timeline
from motewatch.session import overridden
from motewatch.sources.archive import read_table, stream_table
from motewatch.sources.replay import Replay
from motewatch.streaming import upserts, windows
from motewatch.streaming.cooldown import Notifier
from motewatch.streaming.deduplication import Deduplicator
from motewatch.streaming.floods import HeavyHitterMonitor
from motewatch.streaming.quarantine import Quarantine
from motewatch.streaming.runner import await_all, drain_to_parquet
from motewatch.streaming.silence import InactivityMonitor


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that produce no readings and record the reason."""
    quarantine = Quarantine(get_output_folder(spark, output_dir))
    await_all(quarantine.start(stream_table(spark, data_dir, "topic_messages")))
    return quarantine.quarantined().select(*POSITION_COLUMNS, "reason")


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = timeline.TOPIC_MIDPOINT_CUTOFFS,
) -> DataFrame:
    """Deduplicate messages, keeping the first per key and restarting the stream at each cutoff."""
    output = get_output_folder(spark, output_dir)
    replay = _build_topic_replay(data_dir, cutoffs, output)
    deduplicator = Deduplicator(output)
    for _ in replay.deliveries():
        await_all(deduplicator.start(replay.stream()))
    return deduplicator.passed.read().select(*POSITION_COLUMNS, "broker_time")


def stream_silent_sensors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = timeline.TOPIC_MIDPOINT_CUTOFFS,
) -> DataFrame:
    """Detect sensors that are inactive for 30 minutes, restarting the stream at each cutoff."""
    output = get_output_folder(spark, output_dir)
    replay = _build_topic_replay(data_dir, cutoffs, output)
    monitor = InactivityMonitor(output)
    for _ in replay.deliveries():
        await_all(monitor.start(replay.stream_for_parsing()))
    return monitor.silences()


def approx_chatty_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect heavy hitters (sensors sending at least 1% of messages) using fixed-size state."""
    monitor = HeavyHitterMonitor(get_output_folder(spark, output_dir))
    await_all(monitor.start(stream_table(spark, data_dir, "topic_messages")))
    return monitor.report()


def stream_sensor_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sensor's latest location and model into a registry table."""
    output = get_output_folder(spark, output_dir)
    records = stream_table(spark, data_dir, "sensor_records")
    return _run_and_read_table(
        upserts.upsert_sensor_registry(records, output / "table"), output
    ).drop("record_id")


def stream_live_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = timeline.READING_LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert five-minute statistics after each batch, updating them as late readings arrive."""
    output = get_output_folder(spark, output_dir)
    readings = read_table(spark, data_dir, "sensor_readings")
    projected = readings.select(
        "received_at", "event_time", "country", "metric", "value"
    )
    replay = Replay(projected, "received_at", cutoffs, output / "replay")
    statistics = upserts.upsert_live_statistics(replay.stream(), output / "table")
    for _ in replay.deliveries():
        await_all(statistics.start(output / "checkpoint"))
    return statistics.table.read()


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream average PM2.5 per region over a one-hour window that slides every five minutes."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    means = windows.sliding_region_means(
        readings, read_table(spark, data_dir, "countries")
    )
    return _drain_closed_windows(means, get_output_folder(spark, output_dir))


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each country's alerts into incidents using a 15-minute inactivity gap."""
    incidents = windows.sessionize_incidents(
        stream_table(spark, data_dir, "stored_anomalies")
    )
    with overridden(spark, windows.LOCAL_SESSION_MERGE_CONF):
        return _drain_closed_windows(incidents, get_output_folder(spark, output_dir))


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Notify about high PM2.5 at most once an hour per sensor."""
    notifier = Notifier(get_output_folder(spark, output_dir))
    await_all(notifier.start(stream_table(spark, data_dir, "sensor_readings")))
    return notifier.notifications.read()


def stream_fog_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag alerts that may be caused by fog at the same site."""
    output = get_output_folder(spark, output_dir)
    alerts = windows.fog_alerts(stream_table(spark, data_dir, "sensor_readings"))
    return _run_and_read_table(
        upserts.upsert_window_aggregates(alerts, SITE_COLUMNS, output / "table"), output
    )


def stream_device_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream device requests into five-minute temperature and humidity statistics per device."""
    statistics = windows.device_statistics(
        stream_table(spark, data_dir, "device_requests")
    )
    return _drain_closed_windows(statistics, get_output_folder(spark, output_dir))


def stream_combined_climate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream feed messages and device requests into a single climate statistics table."""
    output = get_output_folder(spark, output_dir)
    climate_stats = windows.combined_climate(
        stream_table(spark, data_dir, "topic_messages"),
        stream_table(spark, data_dir, "device_requests"),
    )
    return _run_and_read_table(
        upserts.upsert_window_aggregates(climate_stats, ["metric"], output / "table"),
        output,
    )


def _build_topic_replay(
    data_dir: str, cutoffs: Sequence[datetime], output: Folder
) -> Replay:
    messages = read_table(output.spark, data_dir, "topic_messages")
    return Replay(messages, "broker_time", cutoffs, output / "replay")


def _drain_closed_windows(aggregation: DataFrame, output: Folder) -> DataFrame:
    return drain_to_parquet(aggregation, output / "table", output / "checkpoint")


def _run_and_read_table(stream: upserts.UpsertStream, output: Folder) -> DataFrame:
    await_all(stream.start(output / "checkpoint"))
    return stream.table.read()
