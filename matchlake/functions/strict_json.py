"""Strict JSON parsing: ``decode`` extracts the values, and ``prepare_json`` builds a variant for validating them.

``from_json`` cannot distinguish a missing key from a null, and it coerces any value to a string if the schema says so.
Spark's VARIANT type preserves both distinctions: when cast to a struct of variants, a missing key is SQL NULL
and an explicit null is a variant null. However, values are never extracted from a variant, because that is slower
and corrupts non-ASCII text on a JVM whose default charset is not UTF-8.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
)

from matchlake.functions.logic import any_of

ANY_OBJECT = "struct<>"
# Non-object elements are cast to NULL.
ANY_ARRAY = f"array<{ANY_OBJECT}>"

# Randomized so that input text cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_DECODE_ERROR_FIELD = "undecoded"


@dataclass(frozen=True)
class JsonField:
    """A scalar field of a JSON object: its key, Spark type and output column name."""

    key: str
    type: str
    column: str


def field_keys(fields: Iterable[JsonField]) -> list[str]:
    return [field.key for field in fields]


def fields_to_schema(fields: Iterable[JsonField]) -> str:
    return ", ".join(f"`{field.key}` {field.type}" for field in fields)


def prepare_json(text: Column) -> Column:
    """Parse text into a variant that ``at`` can query, or NULL unless it is exactly one complete JSON value.

    Spark's parser ignores anything after the first value. Parsing the text as the first element
    of an array, with a sentinel as the second, detects such trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    return get(
        F.filter(
            array(wrapped),
            lambda parsed: try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
        ),
        0,
    )


def at(prepared_json: Column, path: str, schema: str) -> Column:
    """Extract a JSON path from a ``prepare_json`` result as ``schema``; NULL if it is missing or the cast fails."""
    return try_variant_get(prepared_json, path.replace("$", "$[0]"), schema)


def has(prepared_json: Column, path: str) -> Column:
    """Return whether a JSON path exists in a ``prepare_json`` result, even if its value is null."""
    return (
        at(prepared_json, path, "string").isNotNull()
        | at(prepared_json, path, "variant").isNotNull()
    )


def variant_object_schema(keys: Iterable[str], **nested: str) -> str:
    """Build a struct schema that reads ``keys`` as variants and the ``nested`` keys with their given types."""
    field_types = {**dict.fromkeys(keys, "variant"), **nested}
    return (
        "struct<"
        + ", ".join(f"`{key}`: {field_type}" for key, field_type in field_types.items())
        + ">"
    )


def is_json_null(value: Column) -> Column:
    """Return whether a variant is an explicit JSON null."""
    return is_variant_null(value)


def is_text(value: Column) -> Column:
    """Return whether a variant is a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def equals_json_string(value: Column, ascii_text: str) -> Column:
    """Return whether a variant equals the given JSON string."""
    return is_text(value) & (value.cast("string") == ascii_text)


def matches_type(value: Column, spark_type: str) -> Column:
    """Return whether a variant is missing, null or of ``spark_type``. Integers must have no fraction or exponent."""
    actual_type = schema_of_variant(value)
    if spark_type == "double":
        is_valid_type = actual_type.rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)")
    elif spark_type == "int":
        is_valid_type = is_json_null(value) | (
            (actual_type == "BIGINT") & value.try_cast("int").isNotNull()
        )
    else:
        is_valid_type = actual_type.isin("VOID", spark_type.upper())
    return value.isNull() | is_valid_type


def has_missing_fields(obj: Column, fields: Iterable[JsonField]) -> Column:
    """Return whether an object read with ``variant_object_schema`` is missing any of the fields."""
    return any_of(obj[field.key].isNull() for field in fields)


def decode(text: Column, schema: str) -> Column:
    """Parse JSON text into a struct with ``schema``. Check for errors with ``decode_failed`` and ``has_coerced_fields``."""
    return from_json(
        text,
        f"{schema}, {_DECODE_ERROR_FIELD} string",
        {"columnNameOfCorruptRecord": _DECODE_ERROR_FIELD},
    )


def decode_failed(decoded: Column) -> Column:
    """Return whether ``decode`` hit a type mismatch or out-of-range value. It is strict about integers and booleans."""
    return decoded[_DECODE_ERROR_FIELD].isNotNull()


def has_coerced_fields(obj: Column, fields: Iterable[JsonField]) -> Column:
    """Return whether ``decode`` would silently coerce a field: any non-string to a string, or "NaN" to a double."""
    return any_of(
        ~matches_type(obj[field.key], field.type)
        for field in fields
        if field.type in ("string", "double")
    )
