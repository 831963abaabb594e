"""Strict JSON parsing that rejects malformed documents.

``from_json`` alone is too permissive: it ignores content after the first value and returns partial
results for truncated input. Each document is therefore wrapped in an envelope,
``{"body":[ ... ],"end":true}``, whose last field only parses cleanly if the document is exactly one
complete JSON value. A document could close the array and inject another field, so the array ends
with a random sentinel and must contain exactly the document and that sentinel.
"""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from motewatch.operators.sizing import estimate_size_bytes, repartition_if_small
from motewatch.schemas import struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

_SENTINEL = f"s{secrets.token_hex(8)}"

# Matches JSON numbers that Spark reformats when reading them as strings, such as 48.10 or 1e999.
_REFORMATTED_NUMBER_PATTERN = (
    r"(?!-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9])(?![\deE]))"
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"
)


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``, null if it is not a valid JSON object.

    A field with a type mismatch becomes null without affecting the others. Valid documents are
    parsed once; only failures are reparsed, to distinguish syntax errors from type mismatches.
    """
    text = _with_numbers_quoted(text, schema)
    is_well_formed = _parse_strictly(text, StructType()).isNotNull()
    fallback = when(is_well_formed, _parse_leniently(text, schema))
    return with_pushdown_barrier(
        _repartition_if_small_batch(df),
        name,
        coalesce(_parse_strictly(text, schema), fallback),
    )


def with_json_elements(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into array column ``name``, null if it is not a valid JSON array.

    Object elements are returned as JSON strings; all other elements become null.
    """
    elements = _parse_strictly(text, ArrayType(StringType()))
    # When read as StringType, an object is indistinguishable from a string containing its JSON.
    without_strings = zip_with(
        elements,
        from_json(text, ArrayType(VariantType())),
        lambda element, variant: when(
            ~schema_of_variant(variant).eqNullSafe("STRING"), element
        ),
    )
    objects = transform(
        when(text.contains('"{'), without_strings).otherwise(elements),
        lambda element: when(element.startswith("{"), element),
    )
    return with_pushdown_barrier(_repartition_if_small_batch(df), name, objects)


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown inlines a projection's expressions into filters. Filters on a generator's
    output are not pushed down, so the value is passed through a single-element ``explode``.
    """
    return df.select("*", explode(array(expression)).alias(name))


def _repartition_if_small_batch(df: DataFrame) -> DataFrame:
    """Repartition small batch inputs. Streams are left to their source, which knows their size."""
    return df if df.isStreaming else repartition_if_small(df, estimate_size_bytes(df))


def _parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a single JSON value, returning null on a syntax error or type mismatch."""

    def unwrap_envelope(parsed: Column) -> Column:
        value = get(parsed["body"], 0)
        last = get(parsed["body"], 1)
        has_sentinel = last[_SENTINEL] if is_object else get(last, 0) == _SENTINEL
        is_intact = (
            parsed["_error"].isNull() & parsed["end"] & (size(parsed["body"]) == 2)
        )
        payload = (
            struct(*(value[name].alias(name) for name in data_type.names))
            if is_object
            else value
        )
        return when(is_intact & has_sentinel & value.isNotNull(), payload)

    is_object = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(_SENTINEL, BooleanType())])
        if is_object
        else data_type
    )
    sentinel_json = f'{{"{_SENTINEL}":true}}' if is_object else f'["{_SENTINEL}"]'
    envelope_schema = struct_of(
        body=ArrayType(element_type), end=BooleanType(), _error=StringType()
    )
    wrapped = concat(lit('{"body":['), text, lit(f',{sentinel_json}],"end":true}}'))
    # Bind the result to a lambda variable via a single-element array so from_json runs only once.
    return transform(
        array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_envelope,
    )[0]


def _with_numbers_quoted(text: Column, schema: StructType) -> Column:
    """Quote numbers in string-typed fields where Spark would otherwise reformat them."""
    field_pattern = "|".join(map(re.escape, sorted(_get_string_field_names(schema))))
    quoted = regexp_replace(
        text,
        rf'("(?:{field_pattern})"\s*:\s*)({_REFORMATTED_NUMBER_PATTERN})',
        '$1"$2"',
    )
    return when(
        text.rlike(rf":\s*+(?=[-\d]++[.eE]){_REFORMATTED_NUMBER_PATTERN}"), quoted
    ).otherwise(text)


def _get_string_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _get_string_field_names(data_type.elementType)
    if not isinstance(data_type, StructType):
        return set()
    top_level_names = {
        field.name for field in data_type if isinstance(field.dataType, StringType)
    }
    return top_level_names.union(
        *(_get_string_field_names(field.dataType) for field in data_type)
    )


def _parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse arrays of objects element by element, so an invalid element does not null the rest."""
    element_types = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    variant_types = dict.fromkeys(element_types, ArrayType(VariantType()))
    field_types = {field.name: field.dataType for field in schema} | variant_types
    parsed = from_json(text, struct_of(**field_types), _STRICT_JSON_OPTIONS)
    for name, element_type in element_types.items():
        parsed = parsed.withField(name, _parse_objects(parsed[name], element_type))
    return parsed


def _parse_objects(elements: Column, schema: StructType) -> Column:
    def parse_element(element: Column) -> Column:
        text = to_json(element)
        return when(text.startswith("{"), from_json(text, schema, _STRICT_JSON_OPTIONS))

    return transform(elements, parse_element)
