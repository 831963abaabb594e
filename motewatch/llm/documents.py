"""Helpers for reading document tables, building document keys and attaching result columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from motewatch.operators.sizing import repartition_if_small
from motewatch.sources.archive import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, table_name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    size_bytes = table_location(spark, data_dir, "documents").size()
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), size_bytes
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 sequences converted to the replacement character."""
    return make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Build a sortable key that identifies documents even when IDs are null or duplicated."""
    text_hash = xxhash64(text_or_empty())
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("variant")
    )


def wrap_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct that protects input columns from being overwritten."""
    return docs.select("text", struct("*").alias("row"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and expand its fields into top-level columns."""
    temp_name = _temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``findings``, which must have at most one row per ``doc`` key, onto ``docs``.

    ``build_fields`` receives the non-key columns as a struct (null for unmatched documents)
    and returns a struct of the columns to add.
    """
    join_key = _temp_column_name()
    result_name = _temp_column_name()
    result_struct = struct(*findings.drop("doc").columns)
    keyed_findings = findings.select(
        col("doc").alias(join_key), result_struct.alias(result_name)
    )
    joined = docs.withColumn(join_key, document_key()).join(
        keyed_findings, join_key, "left"
    )
    return with_struct_fields(joined, build_fields(col(result_name))).drop(
        join_key, result_name
    )


def updated_text_fields(docs: DataFrame, text: Column) -> Column:
    """Build a struct of the updated ``text``, plus ``n_chars`` if ``docs`` has that column."""
    text = when(col("text").isNotNull(), text)
    if "n_chars" not in docs.columns:
        return struct(text.alias("text"))
    n_chars_type = docs.schema["n_chars"].dataType

    def build_fields(new_text: Column) -> Column:
        new_length = when(new_text != col("text"), length(new_text).cast(n_chars_type))
        return struct(
            new_text.alias("text"), coalesce(new_length, "n_chars").alias("n_chars")
        )

    return let(text, build_fields)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
