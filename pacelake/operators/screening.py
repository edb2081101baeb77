"""Validate raw responses and flatten them into table rows, recording a reason for every rejection.

A response is valid if its status is exactly 200 and its body is a single complete JSON value of the
shape expected for the endpoint. A record is valid if it has every field of the payload schema, with the
correct JSON type. Validation is a single pass with no shuffle, so it also works on streams. Each body is
parsed once into a VARIANT, and reparsed only in the rare case that a number may not convert losslessly.

Bodies that Spark's parser rejects are reported as `not_json`. This includes bodies with duplicate keys
in an object, more than 1,000 levels of nesting, or a string longer than 20 million characters.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    nullif,
    posexplode_outer,
    str_to_map,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pacelake.functions import json_values
from pacelake.payloads import COORDINATE_SIZE, HTTP_OK, PAYLOADS, Payload

VALID = "valid"
INVALID_RECORD = "invalid_record"
BAD_RESPONSE = "bad_response"
EMPTY_RESPONSE = "empty_response"

_NON_OBJECT_ERROR = "record:wrong_type"

# Three-letter prefixes of the VARIANT types accepted for each column type. A JSON number is
# BIGINT if it fits in 64 bits and has no fraction or exponent, else DECIMAL or DOUBLE; null is VOID.
_ACCEPTED_TYPE_PREFIXES = {
    LongType(): "'BIG'",
    DoubleType(): "'BIG', 'DEC', 'DOU'",
    StringType(): "'STR'",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the columns `sealed` (the parsed body) and `fault` (the error code, or null for a valid response)."""
    body = col("body")
    expects_list = col("endpoint").isin([p.endpoint for p in PAYLOADS if p.is_list])
    has_expected_shape = when(
        expects_list, json_values.starts_with_bracket(body, "[")
    ).otherwise(json_values.starts_with_bracket(body, "{"))
    error_code = (
        when(col("status").isNull(), "no_response")
        .when(col("status") != HTTP_OK, "http_status")
        .when(~json_values.is_valid_json(col("sealed"), body), "not_json")
        .when(~has_expected_shape, "wrong_shape")
    )
    return responses.withColumn(
        "sealed", json_values.parse_with_checksum(body)
    ).withColumn("fault", error_code)


def validate_responses(responses: DataFrame, payload: Payload) -> DataFrame:
    """Validate and flatten the responses of one endpoint.

    `responses` must have `endpoint`, `status` and `body`; other columns are passed through. Returns
    one row per record, plus one per response without records, with:

    - `record_index`: the record's position in its response;
    - `verdict`: VALID, INVALID_RECORD, BAD_RESPONSE or EMPTY_RESPONSE;
    - `reason`: the rejection reason, such as `not_json` or `elev_high:missing,start_latlng:short`;
    - `json`: the rejected record or body;
    - the payload's table columns, which are reliable only for valid records.
    """
    records_df = _explode_records(responses, payload)
    passthrough_cols = [
        name for name in records_df.columns if name not in ("fault", "record", "json")
    ]
    record, reason = col("record"), col("reason")
    verdict = (
        when(col("fault").isNotNull(), BAD_RESPONSE)
        .when(record.isNull(), EMPTY_RESPONSE)
        .when(reason != "", INVALID_RECORD)
        .otherwise(VALID)
    )
    typed_record = try_variant_get(record, "$", payload.record_schema.simpleString())
    raw_json = when(reason != _NON_OBJECT_ERROR, col("json"))
    rejected_json = when(reason != "", coalesce(raw_json, to_json(record)))
    return records_df.select(
        "*",
        when(record.isNotNull(), _record_errors(payload))
        .otherwise(col("fault"))
        .alias("reason"),
        when(col("json").isNull(), typed_record)
        .when(record.isNotNull(), decoded(payload))
        .alias("decoded"),
    ).select(
        *passthrough_cols,
        verdict.alias("verdict"),
        nullif(reason, lit("")).alias("reason"),
        rejected_json.alias("json"),
        *payload.table_columns(col("decoded").getField),
    )


def get_validated_schema(response_schema: StructType, payload: Payload) -> StructType:
    """Return the output schema of `validate_responses` for the given input schema."""
    passthrough_fields = [field for field in response_schema if field.name != "body"]
    validation_fields = [
        StructField(name, StringType()) for name in ("verdict", "reason", "json")
    ]
    return StructType(
        [
            *passthrough_fields,
            StructField("record_index", IntegerType()),
            *validation_fields,
            *payload.table_schema,
        ]
    )


def get_valid_records(
    validated_df: DataFrame, payload: Payload, *extra_cols: str
) -> DataFrame:
    """Return the valid records, selecting `extra_cols` followed by the payload's table columns."""
    return validated_df.filter(col("verdict") == VALID).select(
        *extra_cols, *payload.table_schema.names
    )


def refused(validated_df: DataFrame, payload: Payload) -> DataFrame:
    """Return the bad responses and invalid records, with their rejection reason and JSON."""
    is_rejected = col("verdict").isin(BAD_RESPONSE, INVALID_RECORD)
    return validated_df.filter(is_rejected).drop(*payload.table_schema.names)


def opens_response() -> Column:
    """Return a predicate that matches only the first validated row of each response."""
    return col("record_index").isNull() | (col("record_index") == 0)


def get_field_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per failing field of each invalid record, with `field_name` and `problem`."""
    field_errors = explode(str_to_map("reason", lit(","), lit(":")))
    invalid_df = validated_df.filter(col("verdict") == INVALID_RECORD)
    return invalid_df.select("*", field_errors.alias("field_name", "problem"))


def decoded(payload: Payload) -> Column:
    """Parse `json` into a typed struct. Array elements are read as strings first to tolerate invalid extras."""
    schema = payload.record_schema
    string_array_type = ArrayType(StringType())
    lenient_fields = [
        (
            StructField(f.name, string_array_type)
            if isinstance(f.dataType, ArrayType)
            else f
        )
        for f in schema
    ]
    return from_json("json", StructType(lenient_fields)).try_cast(schema)


def _may_have_lossy_number(payload: Payload) -> Column:
    """Check if `body` may hold a number that VARIANT normalizes: -0.0, or 12.0 wrongly passing as an integer."""
    leaves = [
        leaf
        for field in payload.record_schema
        for leaf in _get_leaf_types(field).items()
    ]
    integer_keys = sorted(
        {
            path.rpartition(".")[2]
            for path, data_type in leaves
            if data_type == LongType()
        }
    )
    patterns = [
        r"-0\.0++(?!\d)",
        *(rf'"{key}"\s*+:\s*+-?\d++\.' for key in integer_keys),
    ]
    return reduce(or_, map(col("body").rlike, patterns))


def _explode_records(responses: DataFrame, payload: Payload) -> DataFrame:
    """Explode an endpoint's responses into one row per record, keeping one row for responses with none.

    Replaces `body` with `fault`, `record_index`, `record` (a VARIANT) and `json`, the raw text of a bad response
    or of a record whose response may have lossy numbers. `record` is null if and only if the row has no record.
    """
    parsed_body = col("sealed")
    is_valid_response = col("fault").isNull()
    if payload.is_list:
        records = json_values.extract_json_value(parsed_body, "array<variant>")
        raw_records = from_json("body", "array<string>")
    else:
        records = array(json_values.extract_json_value(parsed_body))
        raw_records = array("body")
    elements = arrays_zip(
        when(is_valid_response, records).otherwise(array()).alias("record"),
        when(~is_valid_response, array("body"))
        .when(_may_have_lossy_number(payload), raw_records)
        .otherwise(array())
        .alias("json"),
    )
    passthrough_cols = [name for name in responses.columns if name != "body"]
    return (
        parse_responses(responses.filter(col("endpoint") == payload.endpoint))
        .select(
            *passthrough_cols,
            "fault",
            posexplode_outer(elements).alias("position", "element"),
        )
        .select(
            *passthrough_cols,
            "fault",
            when(is_valid_response, col("position")).alias("record_index"),
            "element.record",
            "element.json",
        )
    )


def _record_errors(payload: Payload) -> Column:
    """Return the errors in `record` as comma-separated `key:problem` pairs, or an empty string if valid.

    Valid records only evaluate one code-generated predicate. array_compact forces the error expressions
    to be interpreted; compiling them with the predicate would produce a method too large for the JIT.
    """
    field_checks = {
        field.name: _field_is_valid_sql(field, field.name in payload.never_null)
        for field in payload.record_schema
    }
    error_exprs = [
        f"if({field_checks[field.name]}, NULL, {_field_error_sql(field)})"
        for field in payload.record_schema
    ]
    return expr(f"""
        CASE WHEN {" AND ".join(field_checks.values())} THEN ''
             WHEN try_variant_get(record, '$', 'struct<>') IS NULL THEN '{_NON_OBJECT_ERROR}'
             ELSE array_join(array_compact(array({", ".join(error_exprs)})), ',')
        END""")


def _get_leaf_types(field: StructField) -> dict[str, DataType]:
    """Map each required leaf path of a top-level field to its data type."""
    if isinstance(field.dataType, StructType):
        return {
            f"{field.name}.{subfield.name}": subfield.dataType
            for subfield in field.dataType
        }
    if isinstance(field.dataType, ArrayType):
        return {
            f"{field.name}[{index}]": field.dataType.elementType
            for index in range(COORDINATE_SIZE)
        }
    return {field.name: field.dataType}


def _field_is_valid_sql(field: StructField, non_nullable: bool) -> str:
    """Build a SQL predicate checking that a top-level field of `record` has all its values, correctly typed."""
    or_null = "" if non_nullable else ", 'VOI'"
    type_checks = [
        f"{_type_prefix_sql(path)} IN ({_ACCEPTED_TYPE_PREFIXES[leaf_type]}{or_null})"
        for path, leaf_type in _get_leaf_types(field).items()
    ]
    return " AND ".join(type_checks)


def _field_error_sql(field: StructField) -> str:
    """Build SQL that returns the error code for an invalid top-level field of `record`."""
    key = field.name
    error_cases = {
        f"{_type_prefix_sql(key)} IS NULL": "missing",
        f"{_type_prefix_sql(key)} = 'VOI'": "null",
    }
    any_missing = " OR ".join(
        f"{_type_prefix_sql(path)} IS NULL" for path in _get_leaf_types(field)
    )
    if isinstance(field.dataType, StructType):
        error_cases[f"{_type_prefix_sql(key)} = 'OBJ' AND ({any_missing})"] = "missing"
    elif isinstance(field.dataType, ArrayType):
        error_cases[f"{_type_prefix_sql(key)} = 'ARR' AND ({any_missing})"] = "short"
    branches = " ".join(
        f"WHEN {condition} THEN '{key}:{error_code}'"
        for condition, error_code in error_cases.items()
    )
    return f"CASE {branches} ELSE '{key}:wrong_type' END"


def _type_prefix_sql(path: str) -> str:
    """Build SQL that returns the three-letter type prefix at a path of `record`, or null if it is missing."""
    return f"substr(schema_of_variant(try_variant_get(record, '$.{path}')), 1, 3)"
