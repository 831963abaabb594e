"""Start streaming queries and await their termination.

A query started with ``every`` keeps running and triggers at that interval. Without it, the query
processes all available data and then stops (``availableNow``), which is how backfills run.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motewatch.folders import Folder
from motewatch.functions.times import to_interval_string

# Takes a micro-batch and its label: an idempotency key, unique per batch and stable across retries.
BatchHandler = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.05

# Keeps a small batch from being written as one tiny file per state partition.
_ROWS_PER_FILE = 100_000


def start_batches(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: Folder,
    every: timedelta | None = None,
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``handle`` on each micro-batch."""
    checkpoint_id = _get_checkpoint_id(checkpoint)
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: handle(batch_df, f"{checkpoint_id}-{batch_id:09d}")
    )
    return _with_checkpoint_and_trigger(writer, checkpoint, every).start(queryName=name)


def start_parquet_sink(
    stream: DataFrame,
    folder: Folder,
    checkpoint: Folder,
    every: timedelta | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start writing a stream to Parquet through Spark's exactly-once file sink."""
    writer = _with_checkpoint_and_trigger(
        stream.writeStream.format("parquet"), checkpoint, every
    )
    return writer.start(folder.path, partitionBy=partition_by)


def drain_to_parquet(
    stream: DataFrame, folder: Folder, checkpoint: Folder
) -> DataFrame:
    """Write a stream's currently available data to Parquet, then read back the entire folder."""
    await_all(start_parquet_sink(stream, folder, checkpoint))
    return folder.spark.read.schema(stream.schema).parquet(folder.path)


def fan_out(*sinks: BatchHandler) -> BatchHandler:
    """Return a handler that computes each batch once and, if non-empty, writes it to every sink."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            # Unlike ``isEmpty``, ``count`` runs every task, so each one commits its state.
            if row_count := batch_df.count():
                coalesced = batch_df.coalesce(math.ceil(row_count / _ROWS_PER_FILE))
                for sink in sinks:
                    sink(coalesced, batch_label)

    return write_batch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    _await_queries(queries, all)


def await_any(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, stop the others, and raise its error if it failed."""
    _await_queries(queries, any)


def _await_queries(
    queries: Sequence[StreamingQuery], is_done: Callable[[list[bool]], bool]
) -> None:
    try:
        while not is_done([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _with_checkpoint_and_trigger(
    writer: DataStreamWriter, checkpoint: Folder, every: timedelta | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    return writer.option("checkpointLocation", checkpoint.path).trigger(**trigger)


def _get_checkpoint_id(checkpoint: Folder) -> str:
    """Return an ID that is stable for the lifetime of the checkpoint.

    Batch IDs restart at zero under a new checkpoint. Without the checkpoint ID in the batch label,
    a sink would mistake new batches for retries of old ones.
    """
    return (checkpoint / "identity").remember(lambda: uuid.uuid4().hex[:12])
