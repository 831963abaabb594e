"""Tests for publishing snapshots and device posts to topics. Malformed payloads are synthetic."""

import json
from pathlib import Path

from pyspark.sql.functions import lit

from motewatch import schemas
from motewatch.functions.messages import header
from motewatch.operators.devices import decode_payloads
from motewatch.operators.records import decode
from motewatch.operators.snapshots import records_to_messages
from motewatch.sources.archive import read_table
from motewatch.sources.landed import read_landed_snapshots
from motewatch.sources.lookup import install_lookup, read_lookup
from motewatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    StartPosition,
    from_kafka_columns,
    to_kafka_columns,
)
from motewatch.streaming.publishers import device_publisher, snapshot_publisher
from motewatch.streaming.runner import await_all, drain_to_parquet, start_batches
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import at

KEY_FIELDS = {"id": 1, "timestamp": "t"}


def publish_snapshots(spark, folder, responses):
    topic = FolderTopic(folder / "topic")
    rows = [(index, at(index), *response) for index, response in enumerate(responses)]
    snapshot_publisher(topic, folder / "problems")(
        samples.table(spark, rows, schemas.SNAPSHOT), "b"
    )
    return topic.read()


def test_snapshot_is_truncated_at_first_element_missing_key_fields(spark, folder):
    published_df = publish_snapshots(
        spark,
        folder,
        [
            (
                200,
                json.dumps(
                    [KEY_FIELDS, {"id": None, "timestamp": None}, {"id": 3}, KEY_FIELDS]
                ),
            ),
            (200, json.dumps([KEY_FIELDS, json.dumps(KEY_FIELDS), KEY_FIELDS])),
            (302, json.dumps([None, KEY_FIELDS])),
            (200, "[]"),
            (503, json.dumps([KEY_FIELDS])),
            (None, json.dumps([KEY_FIELDS])),
            (200, json.dumps(KEY_FIELDS)),
            (200, json.dumps([KEY_FIELDS, KEY_FIELDS])[:-1]),
        ],
    )
    assert_same_rows(
        published_df.select(
            header("snapshot_id", "long"), header("record_index", "int"), "msg_key"
        ),
        [(0, 0, b"1|t"), (0, 1, b"None|None"), (1, 0, b"1|t")],
    )
    problems = spark.read.parquet((folder / "problems").path)
    assert_same_rows(
        problems.select("snapshot_id", "problem", "published"),
        [
            (0, "cut_short", 2),
            (1, "cut_short", 1),
            (2, "cut_short", 0),
            (4, "error_status", 0),
            (5, "no_response", 0),
            (6, "not_an_array", 0),
            (7, "not_an_array", 0),
        ],
    )


def test_payload_preserves_unknown_and_null_fields(spark, folder):
    record = KEY_FIELDS | {
        "note": 'ä "{x}"\n',
        "gap": None,
        "deep": [{"n": 1.25}, 10**30],
    }
    published_df = publish_snapshots(
        spark, folder, [(200, json.dumps([record], indent=2))]
    )
    assert json.loads(published_df.first().msg_value) == record


def test_landed_files_are_published_exactly_once(spark, folder):
    landing_dir = (folder / "landed").make()
    topic = FolderTopic(folder / "topic")
    snapshots = read_landed_snapshots(spark, landing_dir.path, streaming=True)
    for record_id in (1, 2):
        Path(landing_dir.path, f"{record_id}.json").write_text(
            json.dumps([KEY_FIELDS | {"id": record_id}], indent=1)
        )
        await_all(
            start_batches(
                snapshots, snapshot_publisher(topic, folder / "bad"), folder / "state"
            )
        )
    assert_same_rows(topic.read().select("msg_key"), [(b"1|t",), (b"2|t",)])


def test_records_round_trip_through_topic(spark, folder, data_root):
    archived_df = read_table(spark, data_root / "sf0.001", "sensor_records")
    topic = FolderTopic(folder / "topic")
    topic.publish(records_to_messages(archived_df), "refill")
    assert_same_rows(decode(topic.read(), keep=[]), archived_df)


def test_device_posts_preserve_null_fields_and_use_ingestion_time(spark, folder):
    bodies = [
        '{"device_id": 7, "temperature": "21.5", "Humidity": 1, "timestamp": 3}',
        "{}",
        "[{}]",
        None,
    ]
    requests = [(request_id, at(0.5), body) for request_id, body in enumerate(bodies)]
    topic = FolderTopic(folder / "topic")
    publish = device_publisher(topic, folder / "refused")
    publish(samples.table(spark, requests, schemas.DEVICE_REQUEST), "b")

    received_at = at(0.5).timestamp()
    assert_same_rows(
        decode_payloads(topic.read()),
        [
            (0, "7", 21.5, None, received_at),
            (1, None, None, None, received_at),
        ],
    )
    for message in topic.read().collect():
        assert list(json.loads(message.msg_value)) == [
            *schemas.DEVICE_POST.names,
            "timestamp",
        ]
    rejected_df = spark.read.parquet((folder / "refused").path)
    assert_same_rows(
        rejected_df.select("request_id", "reason"), [(2, "not_an_object"), (3, "empty")]
    )


def test_folder_topic_assigns_unique_offsets_and_ignores_retried_batch(spark, folder):
    topic = FolderTopic(folder / "topic")
    messages = spark.range(10, numPartitions=3).select(lit(b"x").alias("msg_value"))
    for batch_id in ("a-1", "a-2", "a-1"):
        topic.publish(messages, batch_id)
    assert topic.read().count() == 20
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 20


def test_start_position_applies_only_on_first_start(spark, folder):
    topic = FolderTopic(folder / "topic")

    def publish_and_consume(value, group, start):
        topic.publish(samples.messages(spark, [value]), value)
        checkpoint = folder / group / "checkpoint"
        consumed_df = drain_to_parquet(
            topic.subscribe(checkpoint, start), folder / group / "log", checkpoint
        )
        return sorted(row.msg_value.decode() for row in consumed_df.collect())

    assert publish_and_consume("a", "late", StartPosition.LATEST) == []
    assert publish_and_consume("b", "late", StartPosition.EARLIEST) == ["b"]
    assert publish_and_consume("c", "early", StartPosition.EARLIEST) == ["a", "b", "c"]
    assert publish_and_consume("d", "early", StartPosition.LATEST) == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert publish_and_consume("e", "late", StartPosition.LATEST) == [
        "b",
        "c",
        "d",
        "e",
    ]


def test_latest_position_reads_only_external_files_added_after_first_start(folder):
    source = samples.FileStreamSource(folder, schemas.MESSAGE)
    checkpoint = folder / "checkpoint"
    # Deliberately not Parquet: a skipped file must not even be opened.
    Path(source.folder.path, "unreadable.parquet").write_text("not Parquet")
    for value in ("before", "after"):
        source.add([samples.message(value)])
        messages = FolderTopic(source.folder).subscribe(
            checkpoint, StartPosition.LATEST
        )
        consumed_df = drain_to_parquet(messages, folder / "log", checkpoint)
    assert_same_rows(consumed_df.select("msg_value"), [(b"after",)])


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(spark, "broker.example:9092", options={"minPartitions": "64"})
    read_options = topic.read_options(StartPosition.LATEST)
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "iot-data",
        "latest",
    )
    assert read_options["minPartitions"] == "64"
    assert topic.write_options()["topic"] == "iot-data"

    kafka_df = samples.table(
        spark,
        [(b"k", b"v", "air", 2, 9, at(0), 0, [{"key": "h", "value": b"1"}])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp,"
        " timestampType int, headers array<struct<key string, value binary>>",
    )
    messages = from_kafka_columns(kafka_df)
    assert messages.schema == schemas.MESSAGE
    assert to_kafka_columns(messages).columns == ["key", "value", "headers"]
    assert_same_rows(to_kafka_columns(messages), [(b"k", b"v", [("h", b"1")])])


def test_lookup_round_trips_special_characters_and_null_like_strings(spark, folder):
    rows = [
        ("NA", 'Île "Nord", Süd', "Africa"),
        ("XB", "Back\\slash\\", "Asia"),
        ("XC", "#1", "null"),
    ]
    path = install_lookup(
        samples.table(spark, rows, schemas.COUNTRY), folder / "lookup"
    )
    assert_same_rows(read_lookup(spark, path), rows)


def test_lookup_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text("region,remark,country_code,country_name\nEurope,x,DE,Germany\n")
    assert_same_rows(read_lookup(spark, str(path)), samples.COUNTRIES[:1])
