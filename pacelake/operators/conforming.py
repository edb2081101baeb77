"""Cast the columns of any DataFrame to the limited set of SQL types used by loaded tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, length, lit, nanvl, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from pacelake.functions.columns import column
from pacelake.operators.profiling import FALLBACK_WIDTH, Family

# FLOAT is 8 bytes, as in PostgreSQL, whereas Spark's FLOAT is 4 bytes.
_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": DoubleType(),
}


def to_scalar_column(field: StructField) -> Column:
    """Convert a column to a boolean, integer, double or string.

    NaN becomes null. Nested values are serialized as JSON, binary as upper-case hexadecimal, and
    dates and times in ISO format.
    """
    value = column(field.name)
    family = Family.of(field.dataType)
    if family is Family.FRACTION:
        return nanvl(value.cast("double"), lit(None))
    if family is not Family.OTHER:
        return value
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return to_json(value, {"ignoreNullFields": "false"})
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return value.cast("string")


def conform(df: DataFrame, sql_types: Mapping[str, str]) -> DataFrame:
    """Convert each column to a scalar and cast it to its SQL type. Strings are never truncated."""
    return df.select(
        *[
            to_scalar_column(f).cast(_value_type(sql_types[f.name])).alias(f.name)
            for f in df.schema
        ]
    )


def restore_types(stored: DataFrame, schema: StructType) -> DataFrame:
    """Cast a loaded table to types derived from its source schema, regardless of the types inferred from its values."""

    def get_target_type(data_type: DataType) -> DataType:
        widened_types = {Family.FRACTION: DoubleType(), Family.OTHER: StringType()}
        return widened_types.get(Family.of(data_type), data_type)

    return stored.select(
        *[
            column(f.name).cast(get_target_type(f.dataType)).alias(f.name)
            for f in schema
        ]
    )


def too_wide(text_columns: Mapping[str, Column], widths: Mapping[str, int]) -> Column:
    """Return `too_wide:` followed by the names of the columns that exceed their width, or null if all fit."""
    oversized_names = concat_ws(
        ",",
        *[
            when(length(text) > widths[name], name)
            for name, text in text_columns.items()
        ]
    )
    return when(oversized_names != "", concat(lit("too_wide:"), oversized_names))


def get_fallback_text_columns(schema: StructType) -> dict[str, Column]:
    """Return the string expression for each column that is stored as text of the fallback width."""
    return {
        f.name: to_scalar_column(f)
        for f in schema
        if Family.of(f.dataType) is Family.OTHER
    }


def fallback_text_too_wide(schema: StructType) -> Column:
    """Apply the `too_wide` check to the columns from `get_fallback_text_columns`."""
    text_columns = get_fallback_text_columns(schema)
    return too_wide(text_columns, dict.fromkeys(text_columns, FALLBACK_WIDTH))


def text_width(sql_type: str) -> int | None:
    """Return n for VARCHAR(n), or None for any other type."""
    type_name, _, width = sql_type.rstrip(")").partition("(")
    return int(width) if type_name == "VARCHAR" else None


def spark_type(sql_type: str) -> DataType:
    """Return the Spark type for an inferred SQL type."""
    width = text_width(sql_type)
    return VarcharType(width) if width else _SPARK_TYPES[sql_type]


def to_sql_type(type_name: str) -> str:
    """Return the SQL type for a Spark catalog type name. This is the inverse of `spark_type`."""
    return {"double": "FLOAT", "float": "REAL", "int": "INTEGER"}.get(
        type_name, type_name.upper()
    )


def _value_type(sql_type: str) -> DataType:
    return StringType() if text_width(sql_type) else spark_type(sql_type)
