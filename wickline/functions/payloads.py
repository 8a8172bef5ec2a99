"""Strict JSON parsing on top of Spark's permissive parser.

By default, `from_json` ignores content after the first value, wraps a single object in an array
and returns partial results for malformed input. Truncated responses and those with trailing content
must be rejected entirely, so input is parsed in an envelope that is only valid around one value.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def _is_well_formed_json(
    text: Column, opening: str = "[", closing: str = "]"
) -> Column:
    """Check that the parser reaches a sentinel after `text`, which is tokenized but not decoded."""
    envelope = _wrap_text('{"skipped":' + opening, text, closing + ',"reached":true}')
    return from_json(envelope, "reached boolean", _STRICT_JSON_OPTIONS)[
        "reached"
    ].isNotNull()


def is_json(text: Column) -> Column:
    """Check whether the entire string is exactly one well-formed JSON value."""
    # Malformed input can close and reopen an enclosing array or object, but not both.
    is_well_formed = _is_well_formed_json(text) & _is_well_formed_json(text, "", "")
    return is_well_formed & json_array_length(_wrap_text("[", text, "]")).eqNullSafe(1)


def parse_json(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`, returning null if it is malformed or has a different structure.

    An object field with a type mismatch becomes null without affecting the other fields.
    """
    parsed = from_json(
        _wrap_text('{"value":', text, "}"), f"value {data_type}", _STRICT_JSON_OPTIONS
    )
    return when(_is_well_formed_json(text), parsed["value"])


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants. JSON permits them; Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def variant_to_string(value: Column) -> Column:
    """Cast a variant to a string, mapping JSON null to SQL null."""
    return value.try_cast("string")


def variant_to_long(value: Column) -> Column:
    """Cast a variant to a long if it holds a 64-bit integer; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
