"""Integrity checks that validate a rewritten table against its source."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


class IntegrityError(RuntimeError):
    """A maintenance job produced a table that must not be used."""


def require_equal(description: str, expected: object, actual: object) -> None:
    if expected != actual:
        raise IntegrityError(f"{description}: expected {expected}, found {actual}")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its ordinal, data type, row count and non-null count."""
    columns = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(field.name).alias("filled_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))


def count_rows_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[Column]
) -> DataFrame:
    """Count rows grouped by ``keys``, with one count column per named source."""
    tagged = [
        df.select(*keys, lit(name).alias("place")) for name, df in sources.items()
    ]
    combined = reduce(DataFrame.unionByName, tagged)
    counts = [count_if(col("place") == name).alias(name) for name in sources]
    return combined.groupBy(*combined.columns[:-1]).agg(*counts)
