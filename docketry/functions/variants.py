"""Accessors for VARIANT columns holding JSON values whose type varies between records.

A missing key is SQL null, while an explicit JSON null is a VARIANT null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_size,
    is_variant_null,
    lit,
    nullif,
    schema_of_variant,
    try_variant_get,
    when,
)


def extract_fields(value: Column, *keys: str) -> Column:
    """Return a struct of the values at `keys`, or null if `value` is not an object."""
    fields = ",".join(f"`{key}`:variant" for key in keys)
    return try_variant_get(value, "$", f"struct<{fields}>")


def object_entries(value: Column) -> Column:
    """Return a map of all keys to their values, or null if `value` is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether `value` is an object, including an empty one. The result is never null."""
    return extract_fields(value).isNotNull()


def array_length(value: Column, path: str = "$") -> Column:
    """Return the length of the array at the JSON `path`, or null if there is none."""
    return array_size(_object_markers(value, path))


def object_count(value: Column) -> Column:
    """Return the number of object elements, or null if `value` is not an array."""
    return array_size(array_compact(_object_markers(value)))


def string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    # Only strings can be cast to binary.
    return try_variant_get(value, "$", "binary").cast("string")


def non_empty_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for an empty string or any other type."""
    return nullif(string(value), lit(""))


def integer_value(value: Column) -> Column:
    """Return a JSON integer as a long, or null for any other type."""
    number = try_variant_get(value, "$", "long")
    return when(number.isNotNull() & (schema_of_variant(value) == "BIGINT"), number)


def json_type(value: Column) -> Column:
    """Return 'null', 'object', 'array', 'string', 'boolean' or 'number'; SQL null if missing."""
    return (
        when(string(value).isNotNull(), "string")
        .when(is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(array_length(value).isNotNull(), "array")
        .when(schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def _object_markers(value: Column, path: str = "$") -> Column:
    """Map object elements to empty structs and all others to null, without copying their data."""
    return try_variant_get(value, path, "array<struct<>>")
