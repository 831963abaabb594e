"""Parse numbers and timestamps from sensor text. Malformed input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnan, lit, try_validate_utf8, when

# Spark's casts are more permissive than the wire format: they accept "12f" as a number and a
# bare year as a timestamp. These patterns enforce the wire format.
_NUMBER_PATTERN = (
    r"\A\s*([+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|inf|Infinity)|NaN|nan)\s*\z"
)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, allowing surrounding whitespace."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def exceeds_threshold(value: Column, threshold: float) -> Column:
    """Check whether a value is strictly above the threshold or is NaN.

    NaN is checked explicitly because Parquet statistics exclude it: with the comparison alone,
    predicate pushdown could skip a row group whose only matching values are NaN.
    """
    return (value > threshold) | isnan(value)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition
