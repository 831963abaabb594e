"""The serving mirror: a copy of the result tables for dashboards to read."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from motewatch.folders import Folder
from motewatch.functions.times import Period
from motewatch.functions.values import all_not_null
from motewatch.schemas import ResultTable
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.parquet import AppendTable, rewrite_table


def filter_servable(df: DataFrame, table: ResultTable) -> DataFrame:
    """Return the rows that satisfy the mirror's NOT NULL constraints."""
    return df.filter(all_not_null(*table.required)).select(*table.columns)


class Mirror(ABC):
    """A serving sink. Rows violating NOT NULL constraints are dropped to avoid failing a stream."""

    def append(self, table: ResultTable, df: DataFrame, batch_label: str) -> None:
        """Append a batch, unless one with this label was already appended."""
        self._append(table, filter_servable(df, table), batch_label)

    def replace(self, table: ResultTable, df: DataFrame) -> None:
        """Atomically replace the table with ``df``. Readers see either the old or the new data."""
        self._replace(table, filter_servable(df, table))

    def revise(
        self, table: ResultTable, period: Period, df: DataFrame, batch_label: str
    ) -> None:
        """Idempotently overwrite the table's rows in ``period`` with ``df``."""
        self._revise(table, period, filter_servable(df, table), batch_label)

    @abstractmethod
    def compact(self, table: ResultTable) -> None:
        """Compact the data written by many small batches."""

    @abstractmethod
    def read(self, table: ResultTable, period: Period | None = None) -> DataFrame:
        """Read all rows of the table, or only those in ``period``."""

    @abstractmethod
    def _append(self, table: ResultTable, df: DataFrame, batch_label: str) -> None: ...

    @abstractmethod
    def _replace(self, table: ResultTable, df: DataFrame) -> None: ...

    @abstractmethod
    def _revise(
        self, table: ResultTable, period: Period, df: DataFrame, batch_label: str
    ) -> None: ...


@dataclass(frozen=True)
class FolderMirror(Mirror):
    """A Parquet-backed mirror, for deployments without a database or results too large for one."""

    root: Folder

    def read(self, table: ResultTable, period: Period | None = None) -> DataFrame:
        return self._current(table).read(period)

    def compact(self, table: ResultTable) -> None:
        self._current(table).compact()

    def _append(self, table: ResultTable, df: DataFrame, batch_label: str) -> None:
        self._current(table).append(df, batch_label)

    def _replace(self, table: ResultTable, df: DataFrame) -> None:
        self._generations(table).replace(
            lambda folder: _open_append_table(folder, table).append(df, "load")
        )

    def _revise(
        self, table: ResultTable, period: Period, df: DataFrame, batch_label: str
    ) -> None:
        self._current(table).revise(period, lambda _: df, batch_label)

    def _current(self, table: ResultTable) -> AppendTable:
        return _open_append_table(self._generations(table).current(), table)

    def _generations(self, table: ResultTable) -> GenerationStore:
        return GenerationStore(self.root / table.name)


def reload_mirror(
    mirror: Mirror, table: ResultTable, df: DataFrame, rejects_dir: Folder
) -> DataFrame:
    """Replace a serving table, write the rejected rows to ``rejects_dir``, and return them."""
    rejected_df = rewrite_table(df.filter(~all_not_null(*table.required)), rejects_dir)
    mirror.replace(table, df)
    return rejected_df


def _open_append_table(folder: Folder, table: ResultTable) -> AppendTable:
    return AppendTable(folder, table.schema, table.time_column)
