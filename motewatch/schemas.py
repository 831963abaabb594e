"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BINARY = BinaryType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The feed's wire format. Timestamps, coordinates and values are all encoded as strings.
MEASUREMENT = struct_of(value=_STRING, value_type=_STRING)
RECORD = struct_of(
    id=_LONG,
    timestamp=_STRING,
    location=struct_of(country=_STRING, latitude=_STRING, longitude=_STRING),
    sensor=struct_of(id=_LONG, sensor_type=struct_of(name=_STRING)),
    sensordatavalues=ArrayType(MEASUREMENT),
)

# Payload posted by standalone devices. Numbers are read as strings as devices may quote them.
DEVICE_POST = struct_of(device_id=_STRING, temperature=_STRING, humidity=_STRING)

MESSAGE = struct_of(
    msg_offset=_LONG,
    msg_partition=_INT,
    topic=_STRING,
    msg_key=_BINARY,
    msg_value=_BINARY,
    broker_time=_TIMESTAMP,
    headers=ArrayType(struct_of(key=_STRING, value=_BINARY)),
)
SNAPSHOT = struct_of(
    snapshot_id=_LONG, fetched_at=_TIMESTAMP, http_status=_INT, body=_STRING
)
DEVICE_REQUEST = struct_of(request_id=_LONG, received_at=_TIMESTAMP, body=_STRING)
COUNTRY = struct_of(country_code=_STRING, country_name=_STRING, region=_STRING)
INSPECTION = struct_of(
    inspection_id=_LONG, sensor_id=_LONG, inspected_at=_TIMESTAMP, faulty=_INT
)
ARCHIVED_READING = struct_of(
    record_id=_LONG,
    sensor_id=_LONG,
    event_time=_TIMESTAMP,
    received_at=_TIMESTAMP,
    country=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    sensor_type=_STRING,
    metric=_STRING,
    value=_DOUBLE,
)


@dataclass(frozen=True)
class ResultTable:
    """A result table stored in both the warehouse (the source of truth) and the serving mirror.

    Reports filter rows on ``time_column``. The mirror rejects nulls in the ``required`` columns.
    """

    name: str
    schema: StructType
    time_column: str
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


WINDOW_STATS = ResultTable(
    name="iot_window_stats",
    schema=struct_of(
        window_start=_TIMESTAMP,
        window_end=_TIMESTAMP,
        country=_STRING,
        country_name=_STRING,
        region=_STRING,
        metric=_STRING,
        avg_val=_DOUBLE,
        min_val=_DOUBLE,
        max_val=_DOUBLE,
        sample_count=_LONG,
    ),
    time_column="window_end",
    required=("window_start", "window_end", "metric"),
)
ANOMALIES = ResultTable(
    name="iot_anomalies",
    schema=struct_of(
        sensor_id=_LONG,
        event_time=_TIMESTAMP,
        country=_STRING,
        country_name=_STRING,
        region=_STRING,
        sensor_type=_STRING,
        metric=_STRING,
        value=_DOUBLE,
        alert=_STRING,
    ),
    time_column="event_time",
    required=("event_time",),
)
RESULT_TABLES = (WINDOW_STATS, ANOMALIES)
