"""Topics backed by Kafka or by a directory of captured messages.

Both return rows matching ``schemas.MESSAGE``. Messages to publish require ``msg_value``;
``msg_key`` and ``headers`` are optional.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    row_number,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from motewatch import schemas
from motewatch.defaults import FEED_TOPIC, MAX_MESSAGE_BYTES
from motewatch.folders import Folder, cut_lineage
from motewatch.operators.sizing import broadcast_if_small, repartition_if_small
from motewatch.sources.archive import list_input_files, stream_parquet, table_location

_SEGMENT_PREFIX = "segment-"
_CHUNKS_DIR = "_index/chunks"
_CHUNKS_SCHEMA = "msg_partition int, chunk long, messages long, next_offset long"

# Offsets are assigned in chunks of this size, so a hot key is spread across multiple tasks.
_MESSAGES_PER_CHUNK = 1 << 20

# A Kafka snapshot ends this far in the past, so in-flight messages have had time to arrive.
_GRACE_PERIOD_MS = 5 * 60 * 1000

_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "broker_time": "timestamp",
    "headers": "headers",
}
_PUBLISHED_COLUMNS = ("msg_key", "msg_value", "headers")


class StartPosition(StrEnum):
    """A subscriber's position on its first run. Restarts always resume from the checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def subscribe(
        self, checkpoint: Folder, start: StartPosition = StartPosition.LATEST
    ) -> DataFrame:
        """Stream messages for the query that tracks its position in ``checkpoint``."""

    def snapshot(self) -> tuple[DataFrame, str]:
        """Return the messages up to a fixed position, along with that position."""

    def subscribe_after(self, position: str) -> DataFrame:
        """Stream the messages after a snapshot's end position, without rereading the snapshot."""

    def publish(self, messages_df: DataFrame, batch_label: str) -> None:
        """Append messages. A retry with the same ``batch_label`` is ignored where possible."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger``, ``minPartitions`` or
    security settings.
    """

    spark: SparkSession
    servers: str
    name: str = FEED_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options(StartPosition.EARLIEST)
        )
        return from_kafka_columns(reader.load())

    def subscribe(
        self, checkpoint: Folder, start: StartPosition = StartPosition.LATEST
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return from_kafka_columns(reader.load())

    def snapshot(self) -> tuple[DataFrame, str]:
        end_timestamp = str(time.time_ns() // 1_000_000 - _GRACE_PERIOD_MS)
        reader = self.spark.read.format("kafka").options(
            **self.read_options(StartPosition.EARLIEST)
        )
        return (
            from_kafka_columns(reader.load(endingTimestamp=end_timestamp)),
            end_timestamp,
        )

    def subscribe_after(self, position: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(StartPosition.LATEST)
        )
        start_options = {
            "startingTimestamp": position,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return from_kafka_columns(reader.load(**start_options))

    def publish(self, messages_df: DataFrame, batch_label: str) -> None:
        """Publish with at-least-once semantics: the broker cannot detect a retried batch."""
        to_kafka_columns(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self, start: StartPosition) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": StartPosition(start).value,
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
            "topic": self.name,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for backfills and deployments without a broker.

    Each batch is published atomically as a numbered segment directory. Files added by other writers
    are dated by modification time. ``options`` are passed to the file source, e.g.
    ``maxBytesPerTrigger``.

    As in Kafka, messages with the same key go to the same partition, and each partition's offsets
    are contiguous from 0.
    """

    folder: Folder
    name: str = FEED_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(schemas.MESSAGE)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def subscribe(
        self, checkpoint: Folder, start: StartPosition = StartPosition.LATEST
    ) -> DataFrame:
        def get_first_segment() -> int:
            return (
                self._last_segment() + 1
                if StartPosition(start) is StartPosition.LATEST
                else 0
            )

        messages_df = stream_parquet(self.folder, schemas.MESSAGE, self.options)
        position_dir = checkpoint / "first-segment"
        if first_segment := int(position_dir.remember(get_first_segment)):
            messages_df = messages_df.filter(
                _is_in_new_file(first_segment, position_dir.modified_ms())
            )
        return repartition_if_small(messages_df, self.folder.size())

    def snapshot(self) -> tuple[DataFrame, str]:
        messages_df = self.read()
        max_exprs = F.max(_segment_number("path")), F.max(
            unix_millis("modificationTime")
        )
        segment, modified_ms = (
            list_input_files(messages_df).agg(*map(zeroifnull, max_exprs)).first()
        )
        return messages_df, f"{segment}-{modified_ms}"

    def subscribe_after(self, position: str) -> DataFrame:
        segment, modified_ms = map(int, position.split("-"))
        messages_df = stream_parquet(self.folder, schemas.MESSAGE, self.options)
        new_messages_df = messages_df.filter(
            _is_in_new_file(segment + 1, modified_ms + 1)
        )
        return repartition_if_small(new_messages_df, self.folder.size())

    def publish(self, messages_df: DataFrame, batch_label: str) -> None:
        if all(
            segment.name.split("-", 2)[2] != batch_label
            for segment in self.folder.children(_SEGMENT_PREFIX)
        ):
            self.next_segment(batch_label).create_once(
                partial(self._write_segment, messages_df)
            )

    def next_segment(self, batch_label: str) -> Folder:
        """Return the next segment directory, numbered from 1. Creating it publishes its files."""
        return (
            self.folder
            / f"{_SEGMENT_PREFIX}{self._last_segment() + 1:09d}-{batch_label}"
        )

    def _write_segment(self, messages_df: DataFrame, target_dir: Folder) -> None:
        payload_df = messages_df.select(
            *[name for name in _PUBLISHED_COLUMNS if name in messages_df.columns]
        )
        key = col("msg_key") if "msg_key" in messages_df.columns else lit(None)
        partition_key = when(key.isNull(), col("turn")).otherwise(xxhash64(key))
        partitioned_df = cut_lineage(
            payload_df.withColumn("turn", monotonically_increasing_id())
            .withColumn("chunk", floor(col("turn") / _MESSAGES_PER_CHUNK))
            .withColumn(
                "msg_partition", pmod(partition_key, lit(self.partitions)).cast("int")
            )
        )

        chunk_keys = ["msg_partition", "chunk"]
        counts_df = partitioned_df.groupBy(*chunk_keys).agg(
            count("*").alias("messages")
        )
        for last_segment in self.folder.children(_SEGMENT_PREFIX)[-1:]:
            counts_df = counts_df.unionByName(
                self._next_offsets(last_segment), allowMissingColumns=True
            )
        running_total = F.sum("messages").over(
            Window.partitionBy("msg_partition").orderBy("chunk")
        )
        end_offsets_df = counts_df.select(
            *chunk_keys, "messages", running_total.alias("next_offset")
        )
        end_offsets_df.write.parquet((target_dir / _CHUNKS_DIR).path)

        index_in_chunk = (
            row_number().over(Window.partitionBy(*chunk_keys).orderBy("turn")) - 1
        )
        partitioned_df.join(
            broadcast_if_small(_read_chunks(target_dir)), chunk_keys
        ).select(
            (col("next_offset") - col("messages") + index_in_chunk).alias("msg_offset"),
            "msg_partition",
            lit(self.name).alias("topic"),
            current_timestamp().alias("broker_time"),
            *payload_df.columns,
        ).write.mode(
            "append"
        ).parquet(
            target_dir.path
        )

    def _next_offsets(self, last_segment: Folder) -> DataFrame:
        """Return each partition's next offset as ``messages``.

        The topic is scanned only if another writer added the last segment without a chunk index.
        """
        if (last_segment / _CHUNKS_DIR).exists():
            end_offsets_df = _read_chunks(last_segment)
        else:
            end_offsets_df = self.read().withColumn(
                "next_offset", col("msg_offset") + 1
            )
        return end_offsets_df.groupBy("msg_partition").agg(
            F.max("next_offset").alias("messages")
        )

    def _last_segment(self) -> int:
        segments = self.folder.children(_SEGMENT_PREFIX)
        return int(segments[-1].name.split("-")[1]) if segments else 0


def archived_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic backed by the feed messages captured in the archive."""
    return FolderTopic(table_location(spark, data_dir, "topic_messages"))


def from_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[col(kafka_name).alias(name) for name, kafka_name in _KAFKA_COLUMNS.items()]
    )


def to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    present_columns = [
        name for name in _PUBLISHED_COLUMNS if name in messages_df.columns
    ]
    return messages_df.select(
        *[col(name).alias(_KAFKA_COLUMNS[name]) for name in present_columns]
    )


def _read_chunks(segment: Folder) -> DataFrame:
    return segment.spark.read.schema(_CHUNKS_SCHEMA).parquet(
        (segment / _CHUNKS_DIR).path
    )


def _segment_number(path_column: str) -> Column:
    return regexp_extract(
        path_column, rf"/{_SEGMENT_PREFIX}(\d+)-[^/]+/[^/]+$", 1
    ).try_cast("int")


def _is_in_new_file(first_segment: int, since_ms: int) -> Column:
    """Match new files. Spark pushes this down to the listing, so skipped files are never opened."""
    is_recent = unix_millis("_metadata.file_modification_time") >= since_ms
    return coalesce(_segment_number("_metadata.file_path") >= first_segment, is_recent)
