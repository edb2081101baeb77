"""Reconcile device uploads against their corresponding activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, lit, when

from pacelake.operators.deliveries import flatten_activity_deliveries
from pacelake.operators.joins import HotKeys
from pacelake.sources.tables import read_table

_FACTS = ["activity_id", "athlete_id", "activity_duration_seconds"]


def find_unmatched_uploads(
    uploads: DataFrame, activities: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return the uploads that match no known version of their activity, with the first applicable `finding`:

    - `unlinked`: the upload has no activity id;
    - `missing_activity`: no version of its activity has arrived;
    - `other_owner`: no version belongs to the uploading athlete;
    - `laps_disagree`: the total lap time is outside the versions' duration range by more than the relative `tolerance`.

    A null athlete id and missing or partially null laps are not treated as mismatches.
    """
    duration = col("activity_duration_seconds")
    activity_owners = activities.groupBy("activity_id", "athlete_id").agg(
        F.min(duration).alias("shortest"),
        F.max(duration).alias("longest"),
        lit(True).alias("is_owned"),
    )
    duration_ranges = activity_owners.groupBy("activity_id").agg(
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        lit(True).alias("is_known"),
    )
    lap_total = aggregate(
        "lap_seconds", lit(0).cast("bigint"), lambda total, lap: total + lap
    )
    upload_summaries = uploads.select(
        "upload_id",
        "athlete_id",
        "activity_id",
        when(array_size("lap_seconds") > 0, lap_total).alias("lap_total"),
    )
    joined = HotKeys(uploads, ["activity_id"]).join(
        upload_summaries.distinct(), duration_ranges, "left"
    )
    joined = HotKeys(uploads, ["activity_id", "athlete_id"]).join(
        joined, activity_owners.drop("shortest", "longest"), "left"
    )

    within_tolerance = col("lap_total").between(
        col("shortest") * (1 - tolerance), col("longest") * (1 + tolerance)
    )
    finding = (
        when(col("activity_id").isNull(), "unlinked")
        .when(col("is_known").isNull(), "missing_activity")
        .when(col("athlete_id").isNotNull() & col("is_owned").isNull(), "other_owner")
        .when(~within_tolerance, "laps_disagree")
    )
    return joined.select(*upload_summaries.columns, finding.alias("finding")).filter(
        col("finding").isNotNull()
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device uploads whose activity is missing, has a different owner or doesn't match their lap times."""
    stored = read_table(spark, data_dir, "stored_activities").select(*_FACTS)
    incoming = flatten_activity_deliveries(
        read_table(spark, data_dir, "activity_feed")
    ).select(*_FACTS)
    return find_unmatched_uploads(
        read_table(spark, data_dir, "device_uploads"), stored.union(incoming)
    )
