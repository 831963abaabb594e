"""Jobs that run the main application on the archived topic and simulate restarts."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motewatch.analytics.dashboard import panels
from motewatch.defaults import DASHBOARD_RANGE, FEED_TOPIC
from motewatch.folders import Folder, cut_lineage, get_output_folder
from motewatch.functions.times import Period, utc_day
from motewatch.maintenance.checks import require_equal
from motewatch.maintenance.consistency import sink_counts
from motewatch.maintenance.installation import (
    get_job_warehouse,
    count_rows_by_layer,
    initialize_warehouse,
)
from motewatch.maintenance.rebuild import rebuild
from motewatch.operators.records import parse_message_readings
from motewatch.operators.statistics import (
    WINDOW_KEY,
    aggregate_by_window,
    with_watermark,
)
from motewatch.plans import timeline
from motewatch.schemas import ANOMALIES, WINDOW_STATS
from motewatch.sinks.parquet import rewrite_table
from motewatch.sinks.serving import FolderMirror
from motewatch.sinks.warehouse import Warehouse
from motewatch.sources.archive import compute_batch_label, read_table
from motewatch.sources.lookup import install_lookup, read_lookup
from motewatch.sources.replay import Replay
from motewatch.sources.topics import FolderTopic, StartPosition, archived_topic
from motewatch.streaming.application import Application
from motewatch.streaming.late_data import LateDataSplitter
from motewatch.streaming.publishers import snapshot_publisher
from motewatch.streaming.runner import (
    await_all,
    drain_to_parquet,
    fan_out,
    start_batches,
)

_SIMULATED_OUTAGE_MESSAGE = "rehearsed outage between the stored table and the mirror"


def stream_window_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream five-minute statistics to the warehouse and mirror as each window closes."""
    application = _build_backfill_application(spark, data_dir, output_dir)
    await_all(application.start_statistics())
    return application.warehouse.table(WINDOW_STATS).read()


def stream_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream PM2.5 alerts to the warehouse and mirror as readings arrive."""
    application = _build_backfill_application(spark, data_dir, output_dir)
    await_all(application.start_alerts())
    return application.warehouse.table(ANOMALIES).read()


def stream_application(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and restart both streams, then return per-country counts for both sinks."""
    application = _build_backfill_application(spark, data_dir, output_dir)
    application.run()
    application.run()

    count_by_country = partial(
        sink_counts, application.warehouse, application.mirror, keys=["country"]
    )
    stats_counts = count_by_country(WINDOW_STATS, readings=col("sample_count"))
    return stats_counts.unionByName(count_by_country(ANOMALIES, readings=lit(1)))


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the output tables, backfill them from the full topic and return the statistics."""
    application = _build_backfill_application(spark, data_dir, output_dir)
    warehouse = application.warehouse
    rebuild(application.topic, application.lookup_path, warehouse, application.mirror)
    return warehouse.table(WINDOW_STATS).read()


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = timeline.SECOND_POLLS_FROM,
) -> DataFrame:
    """Run the full pipeline on a fresh installation and return row counts by country and layer."""
    output = get_output_folder(spark, output_dir)
    warehouse = get_job_warehouse(output, output_dir)
    mirror = FolderMirror(output / "serving")
    lookup_path = initialize_warehouse(
        warehouse, read_table(spark, data_dir, "countries")
    )

    polls = read_table(spark, data_dir, "feed_snapshots")
    topic = FolderTopic(output / FEED_TOPIC)
    publish = snapshot_publisher(topic, output / "problems")
    batch_label = compute_batch_label(polls)
    is_second_load = col("fetched_at") >= second_load_from
    publish(polls.filter(~is_second_load), f"{batch_label}-1")
    publish(polls.filter(is_second_load), f"{batch_label}-2")

    Application(
        topic, lookup_path, warehouse, mirror, StartPosition.EARLIEST, live=False
    ).run()
    statistics = mirror.read(WINDOW_STATS)
    anomalies = mirror.read(ANOMALIES)
    require_equal(
        "mirrored anomalies", warehouse.by_name(ANOMALIES).count(), anomalies.count()
    )
    second_load_period = Period.spanned_by(polls.filter(is_second_load), "fetched_at")
    if poll_period := second_load_period or Period.spanned_by(polls, "fetched_at"):
        _write_dashboard(
            mirror,
            Period.ending(poll_period.end, DASHBOARD_RANGE),
            output / "dashboard",
        )
    return count_rows_by_layer(
        topic.read(), statistics, anomalies, read_lookup(spark, lookup_path)
    )


def stream_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = timeline.TOPIC_MIDPOINT_CUTOFFS,
) -> DataFrame:
    """Stop and resume the statistics stream at each cutoff; record which run wrote each window."""
    output = get_output_folder(spark, output_dir)
    replay = _build_value_replay(data_dir, cuts, output)
    windows = aggregate_by_window(
        with_watermark(parse_message_readings(replay.stream_for_parsing()))
    )
    for run_number in replay.deliveries():
        tagged_windows = windows.select(
            *WINDOW_KEY,
            "avg_val",
            "sample_count",
            lit(run_number).alias("stored_by_run"),
        )
        stored_windows = drain_to_parquet(
            tagged_windows, output / "windows", output / "checkpoint"
        )
    return stored_windows


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = timeline.TOPIC_HOURLY_CUTOFFS,
) -> DataFrame:
    """Replay the topic in batches, routing late readings to a separate output."""
    output = get_output_folder(spark, output_dir)
    replay = _build_value_replay(data_dir, cuts, output)
    readings = parse_message_readings(replay.stream_for_parsing())
    splitter = LateDataSplitter(output)
    for _ in replay.deliveries():
        await_all(splitter.start(readings))
    return splitter.report()


def dual_sink_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = timeline.ANOMALY_BATCH_CUTOFFS,
    failing_batch: int = 2,
) -> DataFrame:
    """Simulate a failure between a batch's two writes, then recover and count rows in each sink."""
    output = get_output_folder(spark, output_dir)
    anomalies = read_table(spark, data_dir, "stored_anomalies")
    replay = Replay(anomalies, "event_time", cuts, output / "replay")
    warehouse = Warehouse(output / "warehouse")
    mirror = FolderMirror(output / "serving")
    write_warehouse = warehouse.table(ANOMALIES).append
    write_mirror = partial(mirror.append, ANOMALIES)
    start_query = partial(
        start_batches, replay.stream(), checkpoint=output / "checkpoint"
    )

    for batch in replay.deliveries():
        if batch == failing_batch:
            try:
                await_all(
                    start_query(
                        fan_out(write_warehouse, _simulate_outage, write_mirror)
                    )
                )
            except StreamingQueryException as error:
                if _SIMULATED_OUTAGE_MESSAGE not in str(error):
                    raise
        await_all(start_query(fan_out(write_warehouse, write_mirror)))

    keys = [utc_day("event_time").alias("day"), "country"]
    return sink_counts(warehouse, mirror, ANOMALIES, keys).drop("table_name")


def _write_dashboard(mirror: FolderMirror, period: Period, folder: Folder) -> None:
    """Write the dashboard panels, reading only the days covered by ``period``."""
    # Reused by three panels. There is one row per window, country and metric at any fleet size.
    statistics = cut_lineage(mirror.read(WINDOW_STATS, period))
    rewrite_table(panels(statistics, mirror.read(ANOMALIES, period), period), folder)


def _build_value_replay(
    data_dir: str, cuts: Sequence[datetime], output: Folder
) -> Replay:
    messages = read_table(output.spark, data_dir, "topic_messages")
    values = messages.select("broker_time", "msg_value")
    return Replay(values, "broker_time", cuts, output / "replay")


def _simulate_outage(batch: DataFrame, label: str) -> None:
    raise ConnectionError(f"{_SIMULATED_OUTAGE_MESSAGE}, in batch {label}")


def _build_backfill_application(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Application:
    output = get_output_folder(spark, output_dir)
    return Application(
        topic=archived_topic(spark, data_dir),
        lookup_path=install_lookup(
            read_table(spark, data_dir, "countries"), output / "countries"
        ),
        warehouse=Warehouse(output / "warehouse"),
        mirror=FolderMirror(output / "serving"),
        start=StartPosition.EARLIEST,
        live=False,
    )
