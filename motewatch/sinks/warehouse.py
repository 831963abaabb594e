"""The warehouse: the two result tables and the checkpoints of the streams that write to them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motewatch.defaults import DATABASE
from motewatch.folders import Folder
from motewatch.functions.times import Period
from motewatch.schemas import RESULT_TABLES, ResultTable
from motewatch.sinks.generations import GenerationStore
from motewatch.sinks.parquet import AppendTable

_REBUILD_MARKER = "rebuilt"
_PARTITION_COLUMNS_DDL = "day DATE, batch STRING"


@dataclass(frozen=True)
class RebuildMetadata:
    """The topic snapshot's end position, and the bounds and ``last_arrival`` of its windows."""

    mark: str
    windows: DataFrame


@dataclass(frozen=True)
class WarehouseGeneration:
    """One generation of the warehouse."""

    folder: Folder

    def table(self, table: ResultTable) -> AppendTable:
        return AppendTable(self.folder / table.name, table.schema, table.time_column)

    def record(self, rebuild: RebuildMetadata) -> None:
        (self.folder / _REBUILD_MARKER / "mark").remember(lambda: rebuild.mark)
        rebuild.windows.write.parquet((self.folder / _REBUILD_MARKER / "windows").path)

    def rebuild(self) -> RebuildMetadata | None:
        """Return the rebuild metadata, or ``None`` if no rebuild populated this generation."""
        metadata_dir = self.folder / _REBUILD_MARKER
        if not metadata_dir.exists():
            return None
        (position_dir,) = (metadata_dir / "mark").children()
        return RebuildMetadata(
            position_dir.name,
            metadata_dir.spark.read.parquet((metadata_dir / "windows").path),
        )


@dataclass(frozen=True)
class Warehouse:
    """Result tables and checkpoints that share a generation, so they are always reset together.

    Checkpoints are stored next to the tables unless ``checkpoints`` specifies another directory.
    """

    root: Folder
    database: str = DATABASE
    checkpoints: Folder | None = None

    def current(self) -> WarehouseGeneration:
        return WarehouseGeneration(GenerationStore(self.root).current())

    def table(self, table: ResultTable) -> AppendTable:
        return self.current().table(table)

    def checkpoint(self, stream_name: str) -> Folder:
        generation_dir = self.current().folder.make()
        return (
            (self.checkpoints or self.root / "checkpoints")
            / generation_dir.name
            / stream_name
        )

    def replace(self, populate: Callable[[WarehouseGeneration], None]) -> None:
        """Replace all tables and checkpoints with a new generation written by ``populate``.

        Stop the streams first. Catalog tables registered for this warehouse show the new data.
        """
        GenerationStore(self.root).replace(
            lambda folder: populate(WarehouseGeneration(folder))
        )
        if any(map(self._is_declared_here, RESULT_TABLES)):
            self.declare()

    def declare(self) -> None:
        """Register the tables in the catalog at their current locations, recreating them each time.

        The tables are external, so dropping one removes its metadata and keeps its files. They
        are partitioned by the UTC ``day`` of their time column, then by ``batch``.
        """
        spark = self.root.spark
        database_location = _quote_path(self.root / "catalog")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}"
        )
        for table in RESULT_TABLES:
            self._forget(table)
            table_dir = self.table(table).folder.make()
            spark.sql(
                f"CREATE TABLE {self._catalog_name(table)} ({table.schema.toDDL()}, {_PARTITION_COLUMNS_DDL})"
                f" USING PARQUET PARTITIONED BY (day, batch) LOCATION {_quote_path(table_dir)}"
                f" COMMENT {_quote_path(self.root)}"
            )
            if table_dir.children():
                self._find_partitions(table)

    def by_name(self, table: ResultTable, period: Period | None = None) -> DataFrame:
        """Sync a catalog table's partitions and read it, pruning to ``period`` if given."""
        self._find_partitions(table)
        df = self.root.spark.table(self._catalog_name(table))
        if period is not None:
            partition_filter = col("day").between(*period.first_and_last_day())
            df = df.filter(partition_filter & period.covers(table.time_column))
        return df.select(*table.columns)

    def _find_partitions(self, table: ResultTable) -> None:
        self.root.spark.sql(f"REPAIR TABLE {self._catalog_name(table)} SYNC PARTITIONS")

    def _is_declared_here(self, table: ResultTable) -> bool:
        catalog = self.root.spark.catalog
        name = self._catalog_name(table)
        root_path = self.root.absolute().path
        return (
            catalog.tableExists(name)
            and catalog.getTable(name).description == root_path
        )

    def _forget(self, table: ResultTable) -> None:
        spark = self.root.spark
        name = self._catalog_name(table)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not external, so dropping it could remove its files"
                )
            spark.sql(f"DROP TABLE {name}")

    def _catalog_name(self, table: ResultTable) -> str:
        return f"`{self.database}`.`{table.name}`"


def _quote_path(folder: Folder) -> str:
    escaped = folder.absolute().path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
