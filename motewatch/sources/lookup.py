"""The country lookup table, stored as CSV with a header so that it can be edited by hand."""

from pyspark.sql import DataFrame, SparkSession

from motewatch import schemas
from motewatch.folders import Folder
from motewatch.sinks.generations import GenerationStore

# Escape quotes in names by doubling them, matching spreadsheet exports.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table, selecting columns by name and ignoring any extra ones."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).select(*schemas.COUNTRY.names)


def install_lookup(countries_df: DataFrame, lookup_dir: Folder) -> str:
    """Write the countries as a new lookup generation in ``lookup_dir`` and return its path."""
    lookup_df = countries_df.select(*schemas.COUNTRY.names)
    store = GenerationStore(lookup_dir)
    store.replace(
        lambda folder: lookup_df.write.options(**_CSV_OPTIONS).csv(folder.path)
    )
    return store.current().path
