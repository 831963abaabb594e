"""Polled feed responses landed as files, one response per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

_DEFAULT_HTTP_STATUS = 200


def read_landed_snapshots(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read responses as snapshots, with the path hash as ID and modification time as fetch time."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(_DEFAULT_HTTP_STATUS).alias("http_status"),
        col("value").alias("body"),
    )
