"""Set up a deployment's folders, lookup and tables, and verify end-to-end data flow."""

import uuid
import warnings
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from motewatch.defaults import DATABASE
from motewatch.folders import Folder
from motewatch.operators.enrich import with_country
from motewatch.operators.records import with_parsed_record
from motewatch.session import CATALOG_CONFIG_KEY
from motewatch.sinks.warehouse import Warehouse
from motewatch.sources.lookup import install_lookup
from motewatch.streaming.application import ALERTS_STREAM, STATISTICS_STREAM


class EphemeralCatalogWarning(UserWarning):
    """Tables were registered in a catalog that does not persist beyond the session."""


def initialize_warehouse(
    warehouse: Warehouse, countries: DataFrame | None = None
) -> str | None:
    """Create the folders, register the tables, and install ``countries`` as the latest lookup.

    Returns the lookup's path, if one was installed. Rerunning preserves existing data.
    """
    for stream in (STATISTICS_STREAM, ALERTS_STREAM):
        warehouse.checkpoint(stream).make()
    warehouse.declare()
    if warehouse.root.spark.conf.get(CATALOG_CONFIG_KEY) == "in-memory":
        message = f"the declared tables end with this session; set {CATALOG_CONFIG_KEY} to hive"
        warnings.warn(message, EphemeralCatalogWarning, stacklevel=2)
    return (
        None
        if countries is None
        else install_lookup(countries, warehouse.root / "lookup")
    )


def count_rows_by_layer(
    messages: DataFrame,
    statistics: DataFrame,
    anomalies: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Count topic ``messages`` and the derived ``anomalies`` and ``samples`` per country."""
    one = lit(1).cast("long")
    count_columns = ("messages", "anomalies", "samples")
    parsed = with_parsed_record(messages, ["location"])
    layers = (
        parsed.select("record.location.country", one.alias("messages")),
        anomalies.select("country", one.alias("anomalies")),
        statistics.select("country", col("sample_count").alias("samples")),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layers)
    totals = combined.groupBy("country").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in count_columns)
    )
    return with_country(totals, countries).select(
        "country", "country_name", "region", *count_columns
    )


def get_job_warehouse(output: Folder, output_dir: str | None) -> Warehouse:
    """Return a job's warehouse. Scratch runs get a unique database to avoid replacing real tables."""
    database = DATABASE if output_dir else f"{DATABASE}_scratch_{uuid.uuid4().hex[:8]}"
    return Warehouse(output / "warehouse", database)
