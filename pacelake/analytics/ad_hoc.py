"""Run ad hoc SQL queries against the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.functions.columns import quote_identifier
from pacelake.sources.tables import table_path
from pacelake.sources.warehouse import as_read_only_query

# Pre-aggregate so the join handles only a few rows per athlete, regardless of activity count.
TOTALS_PER_ATHLETE_AND_TYPE = """
WITH totals AS (
    SELECT athlete_id, activity_type,
           count(*) AS activity_count,
           sum(activity_distance) AS total_distance,
           sum(activity_duration_seconds) AS total_seconds
    FROM stored_activities
    GROUP BY athlete_id, activity_type
),
names AS (SELECT DISTINCT athlete_id, athlete_full_name FROM stored_athletes)
SELECT athlete_id, athlete_full_name, activity_type, activity_count, total_distance, total_seconds
FROM totals JOIN names USING (athlete_id)
"""


def query_stored_tables(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a SELECT query against `stored_activities` and `stored_athletes` in `data_dir`.

    Both tables are exposed as CTEs, so the catalog is not modified.
    """
    table_names = ("stored_activities", "stored_athletes")
    ctes = ", ".join(
        f"{name} AS (FROM parquet.{quote_identifier(table_path(data_dir, name))})"
        for name in table_names
    )
    return spark.sql(f"WITH {ctes} {as_read_only_query(query)}")


def sql_athlete_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity count, total distance and total duration per athlete and sport using SQL.

    Activities with no matching athlete are excluded. An athlete stored under two names appears
    under both.
    """
    return query_stored_tables(spark, data_dir, TOTALS_PER_ATHLETE_AND_TYPE)
