"""Quarantine messages that yield no reading and would otherwise be silently dropped."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from motewatch import schemas
from motewatch.folders import Folder
from motewatch.operators.records import with_rejection_reason
from motewatch.streaming.runner import start_parquet_sink

_OUTCOME_PASSED = "passed"
_OUTCOME_QUARANTINED = "quarantined"
_CLASSIFIED_SCHEMA = StructType(
    [*schemas.MESSAGE, *schemas.struct_of(reason=StringType(), outcome=StringType())]
)


@dataclass(frozen=True)
class Quarantine:
    """Routes messages, bytes unchanged, to ``outcome=passed`` or ``outcome=quarantined``.

    The two folders are partitions of one sink and are committed atomically, so every message is in
    exactly one of them whenever the stream stops.
    """

    folder: Folder

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        outcome = when(col("reason").isNull(), _OUTCOME_PASSED).otherwise(
            _OUTCOME_QUARANTINED
        )
        classified = with_rejection_reason(messages).withColumn("outcome", outcome)
        checkpoint = self.folder / "checkpoint"
        return start_parquet_sink(
            classified, self.folder / "messages", checkpoint, every, "outcome"
        )

    def passed(self) -> DataFrame:
        return self._read(_OUTCOME_PASSED).drop("reason")

    def quarantined(self) -> DataFrame:
        return self._read(_OUTCOME_QUARANTINED)

    def _read(self, outcome: str) -> DataFrame:
        classified = self.folder.spark.read.schema(_CLASSIFIED_SCHEMA).parquet(
            (self.folder / "messages").path
        )
        return classified.filter(col("outcome") == outcome).drop("outcome")
