"""Profile the columns of a DataFrame and infer their SQL types in a single aggregation.

The statistics are counts, minima and maxima, so they support map-side partial aggregation and can
be kept as streaming state. Each task shuffles only one row per group.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    format_string,
    greatest,
    inline,
    lag,
    length,
    lit,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    VarcharType,
)

from pacelake.functions.columns import column

# Default type for columns that have no values or match no other inference rule.
FALLBACK_WIDTH = 255
FALLBACK_TYPE = f"VARCHAR({FALLBACK_WIDTH})"

# Integers with more digits than this are inferred as BIGINT, even if they fit in 32 bits.
INTEGER_DIGITS = 9


class Family(str, Enum):
    """Categories of Spark data types used by the type inference rules."""

    BOOLEAN = "boolean"
    INTEGER = "integer"
    FRACTION = "fraction"
    TEXT = "text"
    OTHER = "other"

    @classmethod
    def of(cls, data_type: DataType) -> "Family":
        """Return the family of a Spark data type."""
        if isinstance(data_type, BooleanType):
            return cls.BOOLEAN
        if isinstance(data_type, IntegralType):
            return cls.INTEGER
        if isinstance(data_type, FractionalType):
            return cls.FRACTION
        if isinstance(data_type, (StringType, VarcharType, CharType)):
            return cls.TEXT
        return cls.OTHER


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of statistics per top-level column, optionally grouped by the `by` columns.

    Nulls and NaN count as missing. A column with no values has only counts; its other statistics
    are null. Statistics that don't apply to a column's `family` are also null.
    """
    fields = [field for field in df.schema if field.name not in by]
    # Alias columns by position so that caller-supplied names never appear in the generated SQL.
    aliased_df = df.select(
        *by, *[column(f.name).alias(f"_{n}") for n, f in enumerate(fields, start=1)]
    )
    stats_sql = ", ".join(
        _build_statistics_sql(field.dataType, ordinal)
        for ordinal, field in enumerate(fields, start=1)
    )
    stats_df = aliased_df.groupBy(*by).agg(
        expr(f"array({stats_sql})").alias("_columns")
    )

    has_values = col("value_count") > 0
    is_boolean = _is_family(Family.BOOLEAN) | col("only_zero_and_one").eqNullSafe(True)
    return stats_df.select(*by, inline("_columns")).select(
        *by,
        element_at(lit([field.name for field in fields]), col("ordinal")).alias(
            "column_name"
        ),
        "ordinal",
        "family",
        (col("row_count") - col("value_count")).alias("missing_count"),
        "value_count",
        when(has_values, is_boolean).alias("is_boolean"),
        when(has_values, _is_family(Family.FRACTION) & ~is_boolean).alias(
            "is_fractional"
        ),
        "min_integer",
        "max_integer",
        greatest(_count_digits("min_integer"), _count_digits("max_integer")).alias(
            "max_digits"
        ),
        "max_length",
    )


def sql_type(numeric_booleans: bool = True) -> Column:
    """Infer the SQL type from a `profile_columns` row. FLOAT is 8 bytes, as in PostgreSQL.

    If `numeric_booleans` is set, numeric columns containing only 0 and 1 are inferred as BOOLEAN.
    """
    is_boolean = col("is_boolean") if numeric_booleans else _is_family(Family.BOOLEAN)
    width = greatest("max_length", lit(1))
    return (
        when(col("value_count") == 0, FALLBACK_TYPE)
        .when(is_boolean, "BOOLEAN")
        .when(col("max_digits") > INTEGER_DIGITS, "BIGINT")
        .when(_is_family(Family.INTEGER), "INTEGER")
        .when(_is_family(Family.FRACTION), "FLOAT")
        .when(_is_family(Family.TEXT), format_string("VARCHAR(%d)", width))
        .otherwise(FALLBACK_TYPE)
    )


def infer_types(
    df: DataFrame, numeric_booleans: bool = True
) -> tuple[dict[str, str], int]:
    """Return the inferred SQL types in column order and the row count, computed in a single pass."""
    row_count = col("missing_count") + col("value_count")
    types_df = profile_columns(df).select(
        "ordinal", "column_name", sql_type(numeric_booleans), row_count
    )
    rows = sorted(types_df.collect())
    return {name: type_name for _, name, type_name, _ in rows}, rows[0][-1]


def detect_type_drift(df: DataFrame, batch_col: str) -> DataFrame:
    """Compare each column's inferred type per `batch_col` value (e.g. a month) with the previous batch."""
    batch_window = Window.partitionBy("column_name").orderBy(batch_col)
    return (
        profile_columns(df, by=[batch_col])
        .select(batch_col, "column_name", sql_type().alias("sql_type"))
        .withColumn("previous_type", lag("sql_type").over(batch_window))
        .withColumn(
            "changed", coalesce(col("previous_type") != col("sql_type"), lit(False))
        )
    )


def _build_statistics_sql(data_type: DataType, ordinal: int) -> str:
    """Build a struct of one column's aggregates as a SQL string, which is fast for wide DataFrames."""
    family = Family.of(data_type)
    value_sql = f"_{ordinal}"
    if isinstance(data_type, (FloatType, DoubleType)):
        value_sql = f"nanvl({value_sql}, NULL)"
    is_numeric = family in (Family.INTEGER, Family.FRACTION)
    is_integer = family is Family.INTEGER
    is_zero_or_one = f"{value_sql} = 0 OR {value_sql} = 1"
    if isinstance(data_type, DecimalType):
        # Comparing a precision-38 decimal with an integer would lose its last fractional digits.
        is_zero_or_one = (
            f"floor({value_sql}) = ceil({value_sql}) AND floor({value_sql}) IN (0, 1)"
        )

    def cast_or_null(is_applicable: bool, expression: str, result_type: str) -> str:
        return f"CAST({expression if is_applicable else 'NULL'} AS {result_type})"

    struct_fields = {
        "ordinal": ordinal,
        "family": f"'{family.value}'",
        "row_count": "count(*)",
        "value_count": f"count({value_sql})",
        "only_zero_and_one": cast_or_null(
            is_numeric, f"bool_and({is_zero_or_one})", "BOOLEAN"
        ),
        "min_integer": cast_or_null(is_integer, f"min({value_sql})", "BIGINT"),
        "max_integer": cast_or_null(is_integer, f"max({value_sql})", "BIGINT"),
        "max_length": cast_or_null(
            family is Family.TEXT, f"max(length({value_sql}))", "INT"
        ),
    }
    return (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in struct_fields.items())
        + ")"
    )


def _is_family(family: Family) -> Column:
    return col("family") == family.value


def _count_digits(col_name: str) -> Column:
    """Count digits using the string representation, because `abs` overflows on the minimum BIGINT."""
    return length(col(col_name).cast("string")) - (col(col_name) < 0).cast("int")
