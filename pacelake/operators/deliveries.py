"""Flatten the feeds, whose rows contain already decoded payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from pacelake.payloads import COORDINATE_SIZE, activity_columns, athlete_columns
from pacelake.schemas import DELIVERY
from pacelake.sources.tables import read_table


def flatten_activity_deliveries(feed: DataFrame) -> DataFrame:
    """Flatten each delivery into the stored activity columns and add `is_complete`.

    A complete delivery has an athlete and both coordinate pairs, which indoor workouts often lack.
    """
    has_coordinates = (array_size("start_latlng") >= COORDINATE_SIZE) & (
        array_size("end_latlng") >= COORDINATE_SIZE
    )
    is_complete = col("athlete").isNotNull() & has_coordinates.eqNullSafe(True)
    return feed.select(
        *DELIVERY.names, *activity_columns(), is_complete.alias("is_complete")
    )


def flatten_athlete_deliveries(feed: DataFrame) -> DataFrame:
    """Flatten each delivery into the stored athlete columns and add `is_complete`, true if it has both names."""
    flattened = feed.select(*DELIVERY.names, *athlete_columns())
    return flattened.withColumn("is_complete", col("athlete_full_name").isNotNull())


def complete(deliveries: DataFrame) -> DataFrame:
    """Return the flattened deliveries that are complete and can be loaded."""
    return deliveries.filter(col("is_complete")).drop("is_complete")


def incomplete(deliveries: DataFrame) -> DataFrame:
    """Return the flattened deliveries that are incomplete, with a quarantine `reason`."""
    rejected = deliveries.filter(~col("is_complete")).drop("is_complete")
    return rejected.withColumn("reason", lit("incomplete"))


def flatten_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the entire activity feed, flagging the rows that a strict load would reject."""
    return flatten_activity_deliveries(
        read_table(spark, data_dir, "activity_feed")
    ).drop("fetched_at")
