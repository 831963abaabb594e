"""Deduplicate keyed messages that are republished by overlapping polls."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    lit,
    rank,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from motewatch import schemas
from motewatch.folders import Folder
from motewatch.operators.records import POSITION_COLUMNS
from motewatch.sinks.parquet import AppendTable
from motewatch.streaming.runner import start_batches

_ARRIVAL_ORDER = ("broker_time", *POSITION_COLUMNS)


@dataclass(frozen=True)
class Deduplicator:
    """Keeps the first message for each key, and every message with a null key.

    Seen keys are kept in Spark's state store, so the cost of a batch is independent of how many
    preceded it. Keys never expire, so use the RocksDB state store for long-running streams.
    """

    folder: Folder

    @property
    def passed(self) -> AppendTable:
        return AppendTable(
            self.folder / "passed", schemas.MESSAGE, "broker_time", rebalance=False
        )

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        # ``dropDuplicates`` would keep an arbitrary message, so use it only to detect new keys.
        new_keys = (
            messages.select(col("msg_key").alias("new_key")).dropna().dropDuplicates()
        )
        markers = new_keys.select(
            col("new_key").alias("msg_key"), lit(True).alias("is_marker")
        )
        with_markers = messages.unionByName(markers, allowMissingColumns=True)
        return start_batches(
            with_markers, self._pass_new, self.folder / "checkpoint", every
        )

    def _pass_new(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.passed.has_batch(batch_label):
            # A retry writes nothing, but every task must still run to commit its state.
            batch_df.count()
        self.passed.append(_deduplicate_batch(batch_df), batch_label)


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Select the first message after each new-key marker and all null-key messages in one pass."""
    is_keyless = col("msg_key").isNull()
    # Partition null-key messages by arrival position, so they avoid skew and all rank first.
    salted = batch_df.withColumn(
        "keyless_arrival", when(is_keyless, struct(*_ARRIVAL_ORDER))
    )
    key_window = Window.partitionBy("msg_key", "keyless_arrival")
    ordered_window = key_window.orderBy(desc_nulls_last("is_marker"), *_ARRIVAL_ORDER)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    follows_marker = first("is_marker").over(running_window) & (
        row_number().over(running_window) == 2
    )
    ranked = salted.withColumns(
        {"place": rank().over(running_window), "is_new": follows_marker}
    )

    # The rank limit is pushed down before the shuffle, which keeps heavily duplicated keys cheap.
    return ranked.filter("place <= 2").filter(is_keyless | col("is_new"))
