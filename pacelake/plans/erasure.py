"""Delete the personal data of athletes who revoked access."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from pacelake.functions.columns import has_text
from pacelake.operators.joins import anti_join
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import Warehouse, create_cloned_warehouse

ERASED_ATHLETES = "erased_athletes"
PERSONAL_TABLES = ("stored_activities", "stored_athletes", "device_uploads")


class IncompleteErasureError(Exception):
    """Raised when rows erased from the current tables remain in versions left by earlier processes."""

    def __init__(self, statements: str):
        super().__init__(
            f"Earlier versions still hold erased athletes. Run this, then erase again:\n{statements}"
        )
        self.statements = statements


def get_revoked_athletes(accounts: DataFrame) -> DataFrame:
    """Return the athletes with no access token on any account. Expired tokens still count as present."""
    by_athlete = accounts.filter(col("athlete_id").isNotNull()).groupBy("athlete_id")
    token_status_df = by_athlete.agg(
        bool_or(has_text("access_token")).alias("has_token")
    )
    return token_status_df.filter(~col("has_token")).select("athlete_id")


def erase_athletes(
    warehouse: Warehouse, athlete_ids: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Delete the athletes' rows, atomically per table, and return the counts for each table.

    Records the ids in `erased_athletes` and drops the table versions that this process replaced.
    If a version from an earlier process still contains any of the athletes, no deletions are reported:
    `IncompleteErasureError` is raised instead, with the statements needed to drop those versions.
    """
    warehouse.replace(ERASED_ATHLETES, athlete_ids.select("athlete_id").distinct())
    erased_ids_df = warehouse.read(ERASED_ATHLETES)
    reports = [_erase_from(warehouse, table, erased_ids_df) for table in tables]
    superseded_versions = [
        version for table in tables for version in warehouse.superseded(table)
    ]
    if versions_to_drop := [
        version
        for version in superseded_versions
        if _contains_erased_athletes(warehouse.read(version), erased_ids_df)
    ]:
        raise IncompleteErasureError(warehouse.drop_statements(versions_to_drop))
    return reduce(DataFrame.unionByName, reports)


def _contains_erased_athletes(df: DataFrame, erased_ids_df: DataFrame) -> bool:
    if "athlete_id" not in df.columns:
        return False
    return (
        not df.select("athlete_id")
        .distinct()
        .join(erased_ids_df, "athlete_id", "left_semi")
        .isEmpty()
    )


def _erase_from(
    warehouse: Warehouse, table: str, erased_ids_df: DataFrame
) -> DataFrame:
    df = warehouse.read(table)
    athlete_counts_df = (
        df.groupBy("athlete_id")
        .count()
        .join(erased_ids_df.withColumn("erased", lit(True)), "athlete_id", "left")
    )
    stats = athlete_counts_df.agg(
        F.sum("count").alias("rows_before"),
        F.sum(when(col("erased"), col("count"))).alias("rows_deleted"),
        F.count("erased").alias("athletes_deleted"),
    ).first()

    if stats.athletes_deleted:
        warehouse.replace(table, anti_join(df, erased_ids_df, "athlete_id"))
    warehouse.drop_own_versions(table)
    count_cols = [
        lit(count or 0).cast("bigint").alias(name)
        for name, count in stats.asDict().items()
    ]
    return warehouse.read(table).agg(
        lit(table).alias("table_name"), *count_cols, F.count("*").alias("rows_after")
    )


def erase_revoked_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase revoked athletes from clones of the tables containing personal data and report row counts."""
    warehouse = create_cloned_warehouse(
        spark, data_dir, **{table: table for table in PERSONAL_TABLES}
    )
    return erase_athletes(
        warehouse,
        get_revoked_athletes(read_table(spark, data_dir, "accounts")),
        PERSONAL_TABLES,
    )
