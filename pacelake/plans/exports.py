"""Export the stored activities as partitioned Parquet or CSV files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, substring, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from pacelake.functions.clock import try_parse_timestamp
from pacelake.schemas import ACTIVITIES
from pacelake.sources.csv_files import read_csv, write_csv
from pacelake.sources.folders import replacing
from pacelake.sources.tables import read_table
from pacelake.workspace import scratch_folder

UNDATED = "undated"

_MONTHLY_SCHEMA = StructType(
    [
        *ACTIVITIES.fields,
        StructField("start_time", TimestampNTZType()),
        StructField("start_month", StringType()),
    ]
)


def write_monthly_partitions(activities: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by `start_month`, adding the parsed `start_time`.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    _with_month(activities).hint("rebalance", "start_month").write.partitionBy(
        "start_month"
    ).parquet(folder)


def overwrite_month_partition(activities: DataFrame, folder: str, month: str) -> None:
    """Overwrite the partition for `month` (YYYY-MM or `undated`), leaving the others unchanged."""
    if month != UNDATED:
        if not re.fullmatch(r"\d{4}-\d\d", month):
            raise ValueError(f"{month} is not a month.")
        # Unlike the filter on the derived month below, this predicate is pushed down to the Parquet scan.
        activities = activities.filter(col("activity_timestamp").startswith(month))
    with replacing(
        activities.sparkSession, f"{folder}/start_month={month}", published=folder
    ) as staging_path:
        month_df = _with_month(activities).filter(col("start_month") == month)
        month_df.drop("start_month").hint("rebalance").write.parquet(staging_path)


def read_monthly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_monthly_partitions`. Filtering on `start_month` prunes partitions."""
    return spark.read.schema(_MONTHLY_SCHEMA).parquet(folder)


def _with_month(activities: DataFrame) -> DataFrame:
    month = when(
        col("start_time").isNotNull(), substring("activity_timestamp", 1, 7)
    ).otherwise(UNDATED)
    return activities.withColumn(
        "start_time", try_parse_timestamp("activity_timestamp")
    ).withColumn("start_month", month)


def export_monthly_folders(
    spark: SparkSession, data_dir: str, overwrite_month: str = "2024-03"
) -> DataFrame:
    """Export the activities partitioned by month, overwrite one month, and summarize each partition.

    Rows without a parseable start time go to the `undated` partition, so no rows are dropped.
    """
    activities = read_table(spark, data_dir, "stored_activities")
    folder = scratch_folder(spark, "months")
    write_monthly_partitions(activities, folder)
    overwrite_month_partition(activities, folder, overwrite_month)
    return (
        read_monthly_partitions(spark, folder)
        .groupBy("start_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("athlete_id").alias("athletes"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.sum("activity_distance").alias("total_distance"),
        )
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored activities as CSV files and read them back."""
    folder = scratch_folder(spark, "csv")
    write_csv(read_table(spark, data_dir, "stored_activities"), folder)
    return read_csv(spark, folder, ACTIVITIES)
