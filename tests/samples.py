"""Builders for small test inputs. All sensors, locations and messages in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from motewatch import schemas
from motewatch.folders import Folder
from motewatch.functions.times import utc
from motewatch.sinks.jdbc import JdbcMirror
from motewatch.sources.archive import stream_parquet

START = utc("2024-01-01")
COUNTRIES = [
    ("DE", "Germany", "Europe"),
    ("FR", "France", "Europe"),
    ("US", "United States", "Americas"),
]


def at(minutes: float) -> datetime:
    return START + timedelta(seconds=round(minutes * 60))


def make_arrow_table(rows: Iterable[tuple | Mapping], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_reading(minutes: float | None, value: float | None, **changed) -> dict:
    """Build an archived PM2.5 reading for sensor 1, with field overrides from ``changed``."""
    return {
        "sensor_id": 1,
        "event_time": None if minutes is None else at(minutes),
        "received_at": at(minutes or 0),
        "country": "DE",
        "latitude": 48.0,
        "longitude": 11.0,
        "sensor_type": "DUST-1",
        "metric": "P2",
        "value": value,
    } | changed


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, rows, schemas.ARCHIVED_READING)


def record(
    record_id: int, minutes: float, value: object, sensor: int = 1, metric="P2"
) -> str:
    """Build a JSON record with a single measurement from a sensor in Germany."""
    return json.dumps(
        {
            "id": record_id,
            "timestamp": f"{at(minutes):%Y-%m-%d %H:%M:%S}",
            "location": {"country": "DE"},
            "sensor": {"id": sensor},
            "sensordatavalues": [{"value": str(value), "value_type": metric}],
        }
    )


def message(
    value: str | bytes | None, offset: int = 0, minutes: float = 0, **changed
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "air",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "broker_time": at(minutes),
    } | changed


def messages(spark: SparkSession, values: Iterable[str | bytes | None]) -> DataFrame:
    return table(
        spark, [message(value, n) for n, value in enumerate(values)], schemas.MESSAGE
    )


def create_embedded_database(spark: SparkSession) -> JdbcMirror:
    """Create an in-memory Derby database that runs in the test JVM and opens no port."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcMirror(spark, url, connections=2, text_type="CLOB")


class FileStreamSource:
    """A streaming source backed by a directory that tests add Parquet files to."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = (folder / f"inbox-{uuid.uuid4().hex}").make()
        self.schema = schema
        self.stream = stream_parquet(self.folder, schema)

    def add(self, rows: Iterable[tuple | Mapping]) -> None:
        staging_path = Path(self.folder.path) / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(staging_path.with_name(staging_path.name[1:]))
