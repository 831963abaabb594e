"""The sensor network's archived tables, each a Parquet file or directory named ``NAME.parquet``."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lower, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from motewatch import schemas
from motewatch.folders import Folder
from motewatch.operators.sizing import repartition_if_small

TABLE_SCHEMAS = {
    "countries": schemas.COUNTRY,
    "device_requests": schemas.DEVICE_REQUEST,
    "feed_snapshots": schemas.SNAPSHOT,
    "sensor_inspections": schemas.INSPECTION,
    "sensor_readings": schemas.ARCHIVED_READING,
    "sensor_records": schemas.RECORD,
    "served_anomalies": schemas.ANOMALIES.schema,
    "stored_anomalies": schemas.ANOMALIES.schema,
    "stored_window_stats": schemas.WINDOW_STATS.schema,
    "topic_messages": schemas.MESSAGE,
}
_JSON_TABLES = {"device_requests", "feed_snapshots", "topic_messages"}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path``, ``modificationTime`` and ``length`` of each input file of ``df``."""
    paths = [unquote(uri) for uri in df.inputFiles()]
    return df.sparkSession.read.format("binaryFile").load(paths).drop("content")


def compute_batch_label(df: DataFrame) -> str:
    """Compute a deterministic batch label by hashing the input file metadata of ``df``.

    Tables skip labels they have already applied, so reloading the same input is a no-op. Any
    change to the files produces a new label, and the entire input is treated as a new batch.
    """
    digest = zeroifnull(bit_xor(xxhash64("path", "modificationTime", "length")))
    return "files-" + list_input_files(df).agg(lower(F.hex(digest))).first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place. All data present at startup arrives as a single backlog."""
    location = table_location(spark, data_dir, name)
    stream_df = stream_parquet(location, TABLE_SCHEMAS[name])
    return (
        repartition_if_small(stream_df, location.size())
        if name in _JSON_TABLES
        else stream_df
    )


def stream_parquet(
    location: Folder, schema: StructType, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the Parquet files at ``location``, including those in subdirectories."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    pattern = location.parent / f"{{{location.name}}}"
    reader = location.spark.readStream.schema(schema).options(**(options or {}))
    return reader.option("recursiveFileLookup", True).parquet(pattern.path)
