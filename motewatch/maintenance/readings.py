"""An incrementally loaded table of valid readings, deduplicated by record and metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from motewatch.folders import Folder
from motewatch.functions.values import all_not_null, is_finite
from motewatch.schemas import ARCHIVED_READING
from motewatch.sinks.parquet import AppendTable, UpsertTable

_KEY_COLUMNS = ("record_id", "metric")
_PRECEDENCE_COLUMNS = ("received_at", "value", "event_time", "sensor_id")
_STORED_COLUMNS = (*_KEY_COLUMNS, "sensor_id", "event_time", "received_at", "value")
_SCHEMA = StructType(
    [
        *[ARCHIVED_READING[name] for name in _STORED_COLUMNS],
        StructField("deliveries", LongType()),
    ]
)


class LatestReadings:
    """Keeps the latest delivery of each reading, regardless of load order or batch boundaries."""

    def __init__(self, folder: Folder) -> None:
        self.table = UpsertTable(folder / "readings", _SCHEMA, _deduplicate_deliveries)
        self.unusable = AppendTable(
            folder / "unusable", ARCHIVED_READING, "received_at"
        )

    def load(self, readings: DataFrame, load_id: str) -> None:
        """Upsert valid readings and quarantine invalid ones. Idempotent per ``load_id``."""
        is_valid = all_not_null(*_KEY_COLUMNS, "event_time", "value") & is_finite(
            col("value")
        )
        self.unusable.append(readings.filter(~is_valid), load_id)
        deliveries = readings.filter(is_valid).select(
            *_STORED_COLUMNS, lit(1).alias("deliveries")
        )
        self.table.merge(deliveries, load_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    merged = deliveries.groupBy(*_KEY_COLUMNS).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select(*_KEY_COLUMNS, "winner.*", "deliveries")
