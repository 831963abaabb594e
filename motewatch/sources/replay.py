"""Replay an archived table as a stream, in batches that follow its original arrival order."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from motewatch.folders import Folder
from motewatch.operators.sizing import estimate_size_bytes, repartition_if_small
from motewatch.sources.archive import compute_batch_label, stream_parquet
from motewatch.sources.topics import FolderTopic


@dataclass(frozen=True)
class Replay:
    """Replays all ``rows`` unchanged, split into batches by ``arrival`` at the times in ``cuts``.

    The rows are partitioned into directories in one pass. Each batch is then published with a
    single rename, so it becomes visible to a stream atomically.
    """

    rows: DataFrame
    arrival: str
    cuts: Sequence[datetime]
    folder: Folder

    @property
    def inbox(self) -> Folder:
        return (self.folder / "delivered").make()

    def stream(self) -> DataFrame:
        return stream_parquet(self.inbox, self.rows.schema)

    def stream_for_parsing(self) -> DataFrame:
        """Return the stream, repartitioned if the average batch is too small to use all cores."""
        avg_batch_bytes = estimate_size_bytes(self.rows) // (len(self.cuts) + 1)
        return repartition_if_small(self.stream(), avg_batch_bytes)

    def deliveries(self) -> Iterator[int]:
        """Publish one batch per iteration and yield its number, starting at 1.

        The same input files are published only once. A different input is appended after them.
        """
        input_label = compute_batch_label(self.rows)
        staging_dir = self.folder / "waiting" / input_label
        staging_dir.create_once(self._write_deliveries)
        for batch_number in range(1, len(self.cuts) + 2):
            batch_dir = staging_dir / f"delivery={batch_number}"
            if batch_dir.exists():
                batch_dir.move_to(
                    FolderTopic(self.inbox).next_segment(
                        f"{input_label}-{batch_number}"
                    )
                )
            yield batch_number

    def _write_deliveries(self, target_dir: Folder) -> None:
        cutoff_flags = [
            when(col(self.arrival) >= cutoff, 1).otherwise(0) for cutoff in self.cuts
        ]
        batched_df = self.rows.withColumn("delivery", sum(cutoff_flags, lit(1)))
        batched_df.write.partitionBy("delivery").parquet(target_dir.path)
