"""Recover indoor activities that were quarantined only because they lack GPS data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_size, col, lit, split, when

from pacelake.operators import screening
from pacelake.payloads import ACTIVITY
from pacelake.plans.loading import quarantine_table_name
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import create_scratch_warehouse

INDOOR_ACTIVITIES = "indoor_activities"

# Validation errors for the fields that the service omits when a device has no GPS fix.
_MISSING_POSITION_ERRORS = [
    *(f"{key}:missing" for key in ("elev_high", "elev_low")),
    *(
        f"{key}:{error}"
        for key in ("start_latlng", "end_latlng")
        for error in ("missing", "null", "short")
    ),
]


def indoor_activities(rejected_df: DataFrame) -> DataFrame:
    """Return quarantined records that lack only elevations or coordinates, with nulls in those columns.

    An incomplete coordinate pair is treated as missing, so a one-element array yields two nulls.
    """
    errors = split("reason", ",")
    recoverable_df = rejected_df.filter(
        array_size(array_except(errors, lit(_MISSING_POSITION_ERRORS))) == 0
    )
    decoded_df = recoverable_df.select(
        "reason", screening.decoded(ACTIVITY).alias("record")
    ).select("reason", "record.*")
    coordinates = {
        key: when(~col("reason").contains(key), col(key))
        for key in ("start_latlng", "end_latlng")
    }
    return decoded_df.withColumns(coordinates).select(*ACTIVITY.table_columns())


def recover_indoor_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the indoor activities that a refresh of the landed responses rejects."""
    rejected_df = screening.refused(
        screening.validate_responses(
            read_table(spark, data_dir, "responses"), ACTIVITY
        ),
        ACTIVITY,
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(quarantine_table_name(ACTIVITY.table), rejected_df)
    warehouse.replace(
        INDOOR_ACTIVITIES,
        indoor_activities(warehouse.read(quarantine_table_name(ACTIVITY.table))),
    )
    return warehouse.read(INDOOR_ACTIVITIES)
