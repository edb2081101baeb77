"""Schema inference audits for the generic loader: column profiles, inferred types and type drift."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr, to_date, when

from pacelake.functions.clock import month_start
from pacelake.functions.columns import column
from pacelake.operators import deliveries
from pacelake.operators.profiling import profile_columns, sql_type, detect_type_drift
from pacelake.sources.tables import read_table

WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def infer_table_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the column types of multiple tables in a single query plan, so the scans run in parallel."""
    profiles = [
        profile_columns(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles).select(
        "table_name",
        "column_name",
        "ordinal",
        "value_count",
        sql_type().alias("sql_type"),
    )


def find_type_widenings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each stored column's inferred and required types, which differ only if incoming values don't fit."""
    inferred_type = sql_type(numeric_booleans=False)
    stored_profile = profile_columns(stored).select(
        "column_name", "ordinal", inferred_type.alias("stored_type")
    )
    incoming_profile = profile_columns(incoming.select(*map(column, stored.columns)))
    incoming_profile = incoming_profile.select(
        "ordinal", "value_count", inferred_type.alias("incoming_type")
    )

    def extract_width(type_col: str) -> Column:
        return regexp_substr(type_col, lit("[0-9]+")).cast("int")

    fits_stored_type = (
        (col("value_count") == 0)
        | (extract_width("incoming_type") <= extract_width("stored_type"))
        | ((col("incoming_type") == "INTEGER") & (col("stored_type") == "BIGINT"))
    )
    required_type = when(fits_stored_type, col("stored_type")).otherwise(
        col("incoming_type")
    )
    must_change = (required_type != col("stored_type")).alias("must_change")
    return stored_profile.join(incoming_profile, "ordinal").select(
        *stored_profile.columns, required_type.alias("needed_type"), must_change
    )


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "device_uploads"
) -> DataFrame:
    """Profile each column's missing values, boolean domain, integer range, fractional type and string length."""
    return profile_columns(read_table(spark, data_dir, table)).drop("family")


def infer_types_many_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Infer the column types the loader would declare for each table in a data directory."""
    return infer_table_types(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def type_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the uploads' inferred column types would drift if each month were loaded separately.

    A single row can change a type and break downstream SQL. Uploads without a timestamp are
    excluded.
    """
    uploads = read_table(spark, data_dir, "device_uploads").filter(
        col("uploaded_at").isNotNull()
    )
    return detect_type_drift(
        uploads.withColumn("load_month", month_start(to_date("uploaded_at"))),
        "load_month",
    )


def column_widening_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the typed activity table must be widened before appending the full feed."""
    feed = deliveries.flatten_activity_deliveries(
        read_table(spark, data_dir, "activity_feed")
    )
    return find_type_widenings(
        read_table(spark, data_dir, "stored_activities"), deliveries.complete(feed)
    )
