"""Strict JSON parsing into VARIANT values, which distinguish missing keys from explicit nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_with_checksum(raw_json: Column) -> Column:
    """Parse `[<raw_json>, <checksum>]` for use with `is_valid_json` and `extract_json_value`.

    Spark's parsers stop after the first value and ignore trailing content. The checksum is the second
    element only if the input is exactly one JSON value, so a single parse also validates the input.
    """
    checksum = xxhash64(raw_json).cast("string")
    return try_parse_json(concat(lit("["), raw_json, lit(","), checksum, lit("]")))


def is_valid_json(parsed_json: Column, raw_json: Column) -> Column:
    """Check that the input to `parse_with_checksum` was exactly one complete, standard JSON value."""
    return try_variant_get(parsed_json, "$[1]", "bigint").eqNullSafe(xxhash64(raw_json))


def extract_json_value(
    parsed_json: Column, data_type: str = "variant", path: str = ""
) -> Column:
    """Extract the value parsed by `parse_with_checksum`, or a nested value at a path such as `.message`."""
    return try_variant_get(parsed_json, f"$[0]{path}", data_type)


def starts_with_bracket(raw_json: Column, bracket: str) -> Column:
    """Check whether a JSON string starts with `bracket`, which gives its top-level type without traversing it."""
    return raw_json.rlike(rf"\A\s*\{bracket}")


def json_type(spark_type: Column) -> Column:
    """Map a type from `schema_of_variant` to its standard JSON type name. Null input returns null."""
    return (
        when(spark_type == "VOID", "null")
        .when(spark_type.isin("BOOLEAN", "STRING"), lower(spark_type))
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.isNotNull(), "number")
    )
