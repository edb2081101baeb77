"""Read input tables from a data folder, where table `x` is stored as Parquet at `x.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pacelake import schemas

DECLARED_SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "responses": schemas.RESPONSES,
    "stored_activities": schemas.ACTIVITIES,
    "stored_athletes": schemas.ATHLETES,
    "activity_feed": schemas.ACTIVITY_FEED,
    "athlete_feed": schemas.ATHLETE_FEED,
    "refresh_tokens": schemas.REFRESH_TOKENS,
    "token_answers": schemas.TOKEN_ANSWERS,
    "history_pages": schemas.HISTORY_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
