"""Ingestion jobs that publish to and consume from topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, from_json, length, zeroifnull

from motewatch.defaults import DEVICE_TOPIC, FEED_TOPIC
from motewatch.folders import get_output_folder
from motewatch.functions.messages import header
from motewatch.operators import devices, snapshots
from motewatch.operators.records import build_message_log
from motewatch.plans import timeline
from motewatch.sources.archive import compute_batch_label, read_table
from motewatch.sources.replay import Replay
from motewatch.sources.topics import FolderTopic, StartPosition, archived_topic
from motewatch.streaming.publishers import device_publisher, snapshot_publisher
from motewatch.streaming.runner import drain_to_parquet


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feed snapshots into one parsed row per record."""
    raw_records = snapshots.split_snapshots(
        read_table(spark, data_dir, "feed_snapshots")
    )
    return snapshots.parse_snapshot_records(raw_records)


def snapshot_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each polled record as a keyed message, and report failed polls under ``problems``."""
    output = get_output_folder(spark, output_dir)
    topic = FolderTopic(output / FEED_TOPIC)
    publish = snapshot_publisher(topic, output / "problems")
    polls = read_table(spark, data_dir, "feed_snapshots")
    publish(polls, compute_batch_label(polls))

    payload = col("msg_value").cast("string")
    measurements = from_json(payload, "sensordatavalues array<string>")[
        "sensordatavalues"
    ]
    return topic.read().select(
        header("snapshot_id", "bigint"),
        header("record_index", "int"),
        col("msg_key").cast("string"),
        payload.alias("payload"),
        array_size(measurements).alias("measurements"),
    )


def keyed_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a topic from the archive of decoded records, keyed by id and timestamp."""
    topic = FolderTopic(get_output_folder(spark, output_dir) / FEED_TOPIC)
    records = read_table(spark, data_dir, "sensor_records")
    topic.publish(snapshots.records_to_messages(records), compute_batch_label(records))
    return topic.read().select(
        col("msg_key").cast("string"), col("msg_value").cast("string").alias("payload")
    )


def device_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish device requests with their arrival time and write invalid ones to ``refused``."""
    output = get_output_folder(spark, output_dir)
    topic = FolderTopic(output / DEVICE_TOPIC, DEVICE_TOPIC)
    publish = device_publisher(topic, output / "refused")
    requests = read_table(spark, data_dir, "device_requests")
    publish(requests, compute_batch_label(requests))
    return devices.decode_payloads(topic.read())


def topic_stream_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic to Parquet from the earliest offset and summarize each partition."""
    output = get_output_folder(spark, output_dir)
    checkpoint = output / "checkpoint"
    messages = archived_topic(spark, data_dir).subscribe(
        checkpoint, StartPosition.EARLIEST
    )
    return _summarize_partitions(
        drain_to_parquet(messages, output / "messages", checkpoint)
    )


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "replay",
) -> DataFrame:
    """Log each message's position and text. Each consumer group resumes from its checkpoint."""
    output = get_output_folder(spark, output_dir) / group
    checkpoint = output / "position"
    messages = archived_topic(spark, data_dir).subscribe(
        checkpoint, StartPosition.EARLIEST
    )
    return drain_to_parquet(build_message_log(messages), output / "log", checkpoint)


def stream_latest_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: StartPosition = StartPosition.LATEST,
    subscribed_at: datetime = timeline.SUBSCRIBED_AT,
    stopped_at: datetime = timeline.SUBSCRIBER_STOPPED_AT,
) -> DataFrame:
    """Simulate a consumer that skips the initial backlog, then restarts without losing messages."""
    output = get_output_folder(spark, output_dir)
    messages = read_table(spark, data_dir, "topic_messages")
    replay = Replay(
        messages, "broker_time", (subscribed_at, stopped_at), output / "replay"
    )
    topic = FolderTopic(replay.inbox)
    checkpoint = output / "checkpoint"
    for _ in replay.deliveries():
        received = drain_to_parquet(
            topic.subscribe(checkpoint, start), output / "messages", checkpoint
        )
    return _summarize_partitions(received)


def _summarize_partitions(messages: DataFrame) -> DataFrame:
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("messages"),
        F.sum(zeroifnull(length("msg_value"))).alias("value_bytes"),
    )
