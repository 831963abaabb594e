"""Enrich rows with country names and regions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from motewatch.operators.sizing import broadcast_if_small

_LOOKUP_COLUMNS = ("country_name", "region")


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` and ``region`` by exact country code; both are null for unknown codes.

    ``df`` may be a streaming DataFrame. Lookup codes are unique, so the row count is preserved.
    """
    lookup = countries.select(col("country_code").alias("country"), *_LOOKUP_COLUMNS)
    joined = df.join(broadcast_if_small(lookup), "country", "left")
    return joined.select(*df.columns, *_LOOKUP_COLUMNS)


def restate_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Refresh country names and regions from the current lookup and flag rows that ``changed``."""
    unenriched = df.withColumn("stored", struct(*_LOOKUP_COLUMNS)).drop(
        *_LOOKUP_COLUMNS
    )
    has_changed = ~struct(*_LOOKUP_COLUMNS).eqNullSafe(col("stored"))
    return with_country(unenriched, countries).select(
        *df.columns, has_changed.alias("changed")
    )
