"""JDBC implementation of the serving mirror."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motewatch.functions.times import Period
from motewatch.schemas import ResultTable
from motewatch.sinks.serving import Mirror

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcMirror(Mirror):
    """A mirror backed by a database with transactional DDL, such as PostgreSQL.

    Spark's JDBC writer commits per task, so retries can create duplicates. To prevent this,
    executors write to a staging table. Once its row count is validated, a single transaction
    copies the rows to the target and records the batch in the ledger table, ``<table>_batches``.

    ``connections`` limits how many tasks connect concurrently. ``text_type`` is the database's
    unbounded string type. Timestamps are stored in the JVM's time zone, so run the JVMs in UTC.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str = "TEXT"
    _turn: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def read(self, table: ResultTable, period: Period | None = None) -> DataFrame:
        """Read the table in parallel, range-partitioned on its time column."""
        with self._transaction() as txn:
            if not txn.has_table(table.name):
                return self.spark.createDataFrame([], table.schema)
        df = self._load(table.name, **self._stretches(table, period))
        return df if period is None else df.filter(period.covers(table.time_column))

    def compact(self, table: ResultTable) -> None:
        """No-op: the database manages its own storage."""

    def _stretches(
        self, table: ResultTable, period: Period | None
    ) -> dict[str, object]:
        if period is None:
            bounds_sql = (
                f'MIN("{table.time_column}") AS low, MAX("{table.time_column}") AS high'
            )
            bounds_df = self._load(f"(SELECT {bounds_sql} FROM {table.name}) span")
        else:
            bounds_df = self.spark.sql(
                "SELECT ? AS low, ? AS high", [period.start, period.end]
            )
        # Spark parses the bounds in the session time zone, so let Spark format them too.
        low, high = bounds_df.select(
            col("low").cast("string"), col("high").cast("string")
        ).first()
        if low is None:
            return {}
        return {
            "partitionColumn": table.time_column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }

    def _append(self, table: ResultTable, df: DataFrame, batch_label: str) -> None:
        with self._transaction() as txn:
            self._create_if_missing(txn, table)
            if txn.count(
                f"{_ledger_table_name(table)} WHERE batch_label = ?", batch_label
            ):
                return
        with self._staged(table, df) as staging_table, self._transaction() as txn:
            txn.execute(
                f"INSERT INTO {_ledger_table_name(table)} VALUES (?)", batch_label
            )
            txn.execute(f"INSERT INTO {table.name} SELECT * FROM {staging_table}")

    def _replace(self, table: ResultTable, df: DataFrame) -> None:
        with self._staged(table, df) as staging_table, self._transaction() as txn:
            for name in filter(txn.has_table, (table.name, _ledger_table_name(table))):
                txn.execute(f"DROP TABLE {name}")
            self._create_if_missing(txn, table)
            txn.execute(f"INSERT INTO {table.name} SELECT * FROM {staging_table}")

    def _revise(
        self, table: ResultTable, period: Period, df: DataFrame, batch_label: str
    ) -> None:
        bounds = [
            ts.astimezone(UTC).replace(tzinfo=None) for ts in (period.start, period.end)
        ]
        predicate = f'"{table.time_column}" BETWEEN CAST(? AS TIMESTAMP) AND CAST(? AS TIMESTAMP)'
        with self._staged(table, df) as staging_table, self._transaction() as txn:
            self._create_if_missing(txn, table)
            txn.execute(
                f"DELETE FROM {table.name} WHERE {predicate}", *map(str, bounds)
            )
            txn.execute(f"INSERT INTO {table.name} SELECT * FROM {staging_table}")

    @contextmanager
    def _staged(self, table: ResultTable, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield the table's name and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex}"
        with self._transaction() as txn:
            txn.execute(self._definition(staging_table, table))
        try:
            self._fill(staging_table, df)
            yield staging_table
        finally:
            with self._transaction() as txn:
                txn.execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load the staging table, clearing it and retrying on a row count mismatch.

        If an executor is lost just after committing, its task reruns and writes duplicates.
        """
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            writer = df.write.option("numPartitions", self.connections)
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            with self._transaction() as txn:
                if txn.count(staging_table) == expected_count:
                    return
                txn.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"rows were staged twice in each of {_STAGING_ATTEMPTS} attempts"
        )

    def _create_if_missing(self, txn: "_Transaction", table: ResultTable) -> None:
        ledger_table = _ledger_table_name(table)
        index_name = f"{table.name}_by_time"
        if not txn.has_table(ledger_table):
            txn.execute(
                f"CREATE TABLE {ledger_table} (batch_label VARCHAR(128) PRIMARY KEY)"
            )
        if not txn.has_table(table.name):
            txn.execute(self._definition(table.name, table))
            txn.execute(
                f'CREATE INDEX {index_name} ON {table.name} ("{table.time_column}")'
            )

    def _definition(self, name: str, table: ResultTable) -> str:
        sql_types = {
            "bigint": "BIGINT",
            "double": "DOUBLE PRECISION",
            "string": self.text_type,
            "timestamp": "TIMESTAMP",
        }
        column_defs = [
            f'"{column.name}" {sql_types[column.dataType.simpleString()]}'
            + (" NOT NULL" if column.name in table.required else "")
            for column in table.schema
        ]
        return f"CREATE TABLE {name} ({', '.join(column_defs)})"

    def _load(self, source: str, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.properties, **options)
        return reader.load(url=self.url, dbtable=source)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        # DriverManager cannot resolve a --jars driver by URL; as in Spark, its class must be named.
        if driver_class := self.properties.get("driver"):
            return getattr(jvm, driver_class)().connect(self.url, properties)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator["_Transaction"]:
        """Run a transaction, committing on success and rolling back on error.

        A lock is held because streams creating tables concurrently can deadlock the catalog.
        """
        with self._turn, closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _ledger_table_name(table: ResultTable) -> str:
    return f"{table.name}_batches"


class _Transaction:
    """JDBC connection wrapper for server-side SQL statements. No row data passes through it."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str, *parameters: str) -> None:
        with closing(self._prepare(sql, parameters)) as statement:
            statement.executeUpdate()

    def count(self, source: str, *parameters: str) -> int:
        with closing(
            self._prepare(f"SELECT COUNT(*) FROM {source}", parameters)
        ) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        schema = self._connection.getSchema()
        with closing(metadata.getTables(None, schema, stored_name, None)) as tables:
            return tables.next()

    def _prepare(self, sql: str, parameters: tuple[str, ...]):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            statement.setString(index, value)
        return statement
