"""Publish polled snapshots and device posts to topics, as a full table or in micro-batches.

Invalid input never fails a publisher. It is logged to an error table and processing continues.
"""

from pyspark.sql import DataFrame

from motewatch.folders import Folder
from motewatch.operators import devices, snapshots
from motewatch.sinks.parquet import AppendTable
from motewatch.sources.topics import Topic
from motewatch.streaming.runner import BatchHandler, cached


def snapshot_publisher(topic: Topic, error_folder: Folder) -> BatchHandler:
    """Return a handler that publishes a message per record and logs failed or truncated polls."""

    def publish(polls: DataFrame, batch_label: str) -> None:
        with cached(snapshots.split_snapshots(polls)) as split_polls:
            topic.publish(snapshots.snapshots_to_messages(split_polls), batch_label)
            errors = snapshots.find_snapshot_errors(split_polls)
            AppendTable(error_folder, errors.schema, "fetched_at").append(
                errors, batch_label
            )

    return publish


def device_publisher(topic: Topic, rejected_folder: Folder) -> BatchHandler:
    """Return a handler that publishes a message per post and stores requests with no valid post."""

    def publish(requests: DataFrame, batch_label: str) -> None:
        with cached(devices.with_parsed_post(requests)) as posts:
            topic.publish(devices.posts_to_messages(posts), batch_label)
            rejected = devices.get_rejected_requests(posts)
            AppendTable(rejected_folder, rejected.schema, "received_at").append(
                rejected, batch_label
            )

    return publish
