"""Generic loader that writes any DataFrame to a table, inferring column types from its values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from pacelake.functions.columns import column
from pacelake.operators.conforming import (
    conform,
    fallback_text_too_wide,
    get_fallback_text_columns,
    restore_types,
    text_width,
    too_wide,
)
from pacelake.operators.profiling import (
    FALLBACK_TYPE,
    FALLBACK_WIDTH,
    infer_types,
    profile_columns,
    sql_type,
)
from pacelake.payloads import Payload
from pacelake.sources.database import Database
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import Warehouse, create_scratch_warehouse
from pacelake.workspace import checkpoint, empty_frame

QUARANTINE_REASON = "quarantine_reason"

# Supported load targets. Both implement `exists`, `read`, `query` and `replace`.
Store = Warehouse | Database


class LoadRejectedError(Exception):
    """Raised when the input fails validation. The target table is left unchanged."""


class Load(NamedTuple):
    """Result of a load: whether the table was created, its row count and its column types."""

    created: bool
    row_count: int
    sql_types: dict[str, str]


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected by the last load of `table`."""
    return f"{table}_quarantine"


def read_table_or_empty(store: Store, payload: Payload) -> DataFrame:
    """Read an endpoint's table cast to its declared schema, or return an empty DataFrame if it does not exist."""
    if not store.exists(payload.table):
        return empty_frame(store.spark, payload.table_schema)
    return restore_types(store.read(payload.table), payload.table_schema)


def replace_table(
    store: Store,
    table: str,
    df: DataFrame,
    *,
    numeric_booleans: bool = True,
    allow_empty: bool = False,
) -> Load:
    """Atomically overwrite a table's data and schema with `df`.

    `df` is evaluated twice, for type inference and for the write, so cache it if it is expensive to
    compute and materialize it if it may change between reads. Raises `LoadRejectedError` before writing
    if a serialized value exceeds the fallback width, or if `df` is empty and `allow_empty` is not set.
    """
    fallback_columns = get_fallback_text_columns(df.schema)
    serialized_df = df.select(
        *[fallback_columns.get(name, column(name)).alias(name) for name in df.columns]
    )
    sql_types, row_count = infer_types(serialized_df, numeric_booleans)
    if oversized_columns := [
        name
        for name in fallback_columns
        if text_width(sql_types[name]) > FALLBACK_WIDTH
    ]:
        raise LoadRejectedError(
            f"Values of {', '.join(oversized_columns)} are too long for {FALLBACK_TYPE} in {table}."
        )
    if row_count == 0 and not allow_empty:
        raise LoadRejectedError(f"There are no rows to replace {table} with.")
    sql_types |= dict.fromkeys(fallback_columns, FALLBACK_TYPE)
    created = not store.exists(table)
    write_options = {"row_count": row_count} if isinstance(store, Database) else {}
    store.replace(table, conform(df, sql_types), sql_types, **write_options)
    return Load(created, row_count, sql_types)


def replace_with_quarantine(
    warehouse: Warehouse, table: str, df: DataFrame, **options: bool
) -> Load:
    """Like `replace_table`, but quarantine rows whose serialized values exceed the fallback width."""
    reason = fallback_text_too_wide(df.schema)
    _quarantine(warehouse, table, df, reason)
    return replace_table(warehouse, table, df.filter(reason.isNull()), **options)


def create_with_text_widths(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Write `df` as a table for later appends, sizing string columns to the data and preserving numeric types."""
    string_columns = [
        column(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    warehouse.replace(
        table,
        df,
        infer_types(df.select(*string_columns))[0] if string_columns else None,
    )


def append_with_quarantine(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    rejection_reason: Column | None = None,
) -> None:
    """Append `df` to a table, selecting the table's columns by name.

    A row is quarantined with all its columns if `rejection_reason` is non-null or a string exceeds
    its declared width. Spark would otherwise fail the load or trim trailing spaces.
    """
    declared_types = warehouse.declared_types(table)
    widths = {
        name: text_width(sql_type)
        for name, sql_type in declared_types.items()
        if text_width(sql_type)
    }
    reason = too_wide({name: column(name) for name in widths}, widths)
    if rejection_reason is not None:
        reason = coalesce(rejection_reason, reason)
    _quarantine(warehouse, table, df, reason)
    warehouse.append(
        table, df.filter(reason.isNull()).select(*map(column, declared_types))
    )


def create_typed_table(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Create an empty table for `df` and return the inferred types, with and without numeric booleans."""
    column_types_df = checkpoint(
        profile_columns(df).select(
            "column_name",
            "ordinal",
            sql_type().alias("sql_type"),
            sql_type(numeric_booleans=False).alias("sql_type_keeping_numbers"),
        )
    )
    sql_types = {row.column_name: row.sql_type for row in column_types_df.collect()}
    warehouse.replace(table, conform(df.limit(0), sql_types), sql_types)
    return column_types_df


def _quarantine(
    warehouse: Warehouse, table: str, df: DataFrame, reason: Column
) -> None:
    rejected_df = df.filter(reason.isNotNull()).withColumn(QUARANTINE_REASON, reason)
    warehouse.replace(quarantine_table_name(table), rejected_df)


def load_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device uploads with inferred types and read them back.

    Values are cast back to the source types, so a number stored as a boolean is returned as 0 or 1.
    Rows with an array or struct too long for its text column are quarantined.
    """
    uploads_df = read_table(spark, data_dir, "device_uploads")
    warehouse = create_scratch_warehouse(spark)
    replace_with_quarantine(warehouse, "device_uploads", uploads_df, allow_empty=True)
    return restore_types(warehouse.read("device_uploads"), uploads_df.schema)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed table for the device uploads and return its column types."""
    uploads_df = read_table(spark, data_dir, "device_uploads")
    return create_typed_table(
        create_scratch_warehouse(spark), "device_uploads", uploads_df
    )
