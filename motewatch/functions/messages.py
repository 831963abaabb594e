"""Column expressions for topic message keys and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, get, lit, struct

# A key joins the record id and timestamp with the separator, using a placeholder for JSON nulls.
_KEY_SEPARATOR = "|"
_KEY_NULL = "None"


def build_record_key(record_id: Column, timestamp: Column) -> Column:
    """Build a record's message key as UTF-8 bytes."""
    parts = [
        coalesce(part.cast("string"), lit(_KEY_NULL)) for part in (record_id, timestamp)
    ]
    return concat_ws(_KEY_SEPARATOR, *parts).cast("binary")


def build_headers(*columns: str) -> Column:
    """Encode the given columns as text headers so that a message can be traced to its source."""
    return array(
        *[
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in columns
        ]
    )


def header(name: str, data_type: str) -> Column:
    """Return the value of a message's first header called ``name``, cast to ``data_type``."""
    first_match = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
    return first_match["value"].cast("string").try_cast(data_type).alias(name)
