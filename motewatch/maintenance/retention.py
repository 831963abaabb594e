"""Retention for the result tables: archive expired rows and compact batches."""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motewatch.folders import Folder
from motewatch.functions.times import EPOCH, MICROSECOND, Period
from motewatch.maintenance.checks import require_equal
from motewatch.schemas import ANOMALIES, RESULT_TABLES, WINDOW_STATS, ResultTable
from motewatch.sinks.serving import Mirror
from motewatch.sinks.warehouse import WarehouseGeneration, Warehouse

# The timestamp column compared with the retention cutoff for each table.
RETENTION_TIME_COLUMNS = {
    WINDOW_STATS.name: "window_start",
    ANOMALIES.name: "event_time",
}


@dataclass(frozen=True)
class RetentionManager:
    """Applies retention to a warehouse and its mirror. Stop the streams while it runs."""

    warehouse: Warehouse
    mirror: Mirror
    archive: WarehouseGeneration

    def apply(self, cutoff: datetime) -> None:
        """Move rows older than ``cutoff`` to the archive and compact the remaining data.

        Each move is recorded in a write-ahead journal, so the next run resumes an interrupted move
        under the same label. The operation is idempotent.
        """
        for table in RESULT_TABLES:
            stored = self.warehouse.table(table)
            journal = stored.folder / "_expiries"
            self._carry_out(table, journal)

            expired = stored.read().filter(
                col(RETENTION_TIME_COLUMNS[table.name]) < cutoff
            )
            if period := Period.spanned_by(expired, table.time_column):
                epoch_micros = [
                    (ts - EPOCH) // MICROSECOND
                    for ts in (period.start, period.end, cutoff)
                ]
                (
                    journal
                    / "open"
                    / "_".join(map(str, [uuid.uuid4().hex[:12], *epoch_micros]))
                ).make()
                self._carry_out(table, journal)
            stored.compact()
            self.mirror.compact(table)

    def _carry_out(self, table: ResultTable, journal: Folder) -> None:
        for entry in (journal / "open").children():
            entry_id, *epoch_micros = entry.name.split("_")
            start, end, cutoff = (
                EPOCH + int(micros) * MICROSECOND for micros in epoch_micros
            )
            self._expire(table, Period(start, end), cutoff, f"expired-{entry_id}")
            entry.move_to(journal / "done" / entry.name)

    def _expire(
        self, table: ResultTable, period: Period, cutoff: datetime, label: str
    ) -> None:
        stored = self.warehouse.table(table)
        archived = self.archive.table(table)
        is_expired = col(RETENTION_TIME_COLUMNS[table.name]) < cutoff

        def archive_expired(df: DataFrame) -> DataFrame:
            archived.append(df.filter(is_expired), label)
            expected_count = df.filter(is_expired).count()
            require_equal(
                "archived rows", expected_count, archived.read_batch(label).count()
            )
            return df.filter(~is_expired)

        stored.revise(period, archive_expired, label)
        self.mirror.revise(table, period, stored.read(period), label)
