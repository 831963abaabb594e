"""Parse raw messages into typed readings. Every step supports batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, inline, length, lit, size, when
from pyspark.sql.types import StructType

from motewatch import schemas
from motewatch.functions.values import (
    all_not_null,
    parse_number,
    parse_time,
    try_decode_utf8,
)
from motewatch.operators.strict_json import with_pushdown_barrier, with_json_object

POSITION_COLUMNS = ("msg_partition", "msg_offset")


def with_parsed_record(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add ``record``, null unless the message is a well-formed UTF-8 JSON object.

    Pass the required top-level ``fields`` to let the parser skip the others.
    """
    schema = StructType(
        [schemas.RECORD[name] for name in fields or schemas.RECORD.names]
    )
    return with_json_object(
        messages, "record", try_decode_utf8(col("msg_value")), schema
    )


def decode(messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Return each message's ``keep`` columns, then its record fields (all null if malformed)."""
    return with_parsed_record(messages).select(*keep, "record.*")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``, null where the record's timestamp is invalid."""
    return with_pushdown_barrier(records, "event_time", parse_time(col("timestamp")))


def measurements(records: DataFrame) -> DataFrame:
    """Explode the measurement array into rows with ``value`` and ``value_type`` columns."""
    return records.select("*", inline("sensordatavalues")).drop("sensordatavalues")


def flatten(
    records: DataFrame, keep: Sequence[str] = (), id_field: str = "id"
) -> DataFrame:
    """Return one typed row per measurement, with nulls for unparseable timestamps or values.

    The stored alerts have always used the *record's* ID as ``sensor_id``, so that is the
    default. Pass ``id_field="sensor.id"`` for the physical sensor.
    """
    exploded = measurements(with_event_time(records))
    return with_pushdown_barrier(exploded, "number", parse_number(col("value"))).select(
        *keep,
        col(id_field).alias("sensor_id"),
        "event_time",
        "location.country",
        col("sensor.sensor_type.name").alias("sensor_type"),
        col("value_type").alias("metric"),
        col("number").alias("value"),
    )


def to_readings(
    records: DataFrame, keep: Sequence[str] = (), id_field: str = "id"
) -> DataFrame:
    """Return measurements with a non-null timestamp and value. NaN and infinities are kept."""
    return flatten(records, keep, id_field).filter(all_not_null("event_time", "value"))


def parse_message_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse topic messages into readings, retaining the message columns in ``keep``."""
    return to_readings(decode(messages, keep), keep)


def extract_sensor_activity(messages: DataFrame) -> DataFrame:
    """Return ``sensor_id`` and ``broker_time`` for each message with a physical sensor ID."""
    activity = with_parsed_record(messages, ["sensor"]).select(
        col("record.sensor.id").alias("sensor_id"), "broker_time"
    )
    return activity.filter(all_not_null("sensor_id"))


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why the message yields no readings, or null if it yields at least one."""

    def is_numeric(measurement: Column) -> Column:
        return parse_number(measurement["value"]).isNotNull()

    values = col("record.sensordatavalues")
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(col("record").isNull(), "malformed")
        .when(parse_time(col("record.timestamp")).isNull(), "bad_time")
        .when(values.isNull() | (size(values) == 0), "no_measurements")
        .when(~exists(values, is_numeric), "no_numeric_value")
    )
    decoded = with_parsed_record(messages, ["timestamp", "sensordatavalues"])
    return decoded.withColumn("reason", reason).drop("record")


def build_message_log(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset, payload and record ID for topic inspection."""
    return with_parsed_record(messages, ["id"]).select(
        *POSITION_COLUMNS,
        try_decode_utf8(col("msg_value")).alias("payload"),
        col("record.id").alias("record_id"),
    )
