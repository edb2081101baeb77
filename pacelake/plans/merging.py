"""Incrementally merge the feeds into the stored tables, preserving history that a full refresh discards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pacelake import schemas
from pacelake.operators import deliveries
from pacelake.operators.joins import join_salted, upsert_by_key
from pacelake.operators.ordered import OrderedGroups
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY, ATHLETE
from pacelake.plans.loading import (
    append_with_quarantine,
    quarantine_table_name,
    read_table_or_empty,
)
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import (
    Warehouse,
    create_cloned_warehouse,
    create_scratch_warehouse,
)

ATHLETE_CHANGES = "athlete_changes"


def append_deliveries(warehouse: Warehouse, flattened_df: DataFrame) -> None:
    """Append flattened deliveries without merging, quarantining rows that are incomplete or exceed a column width."""
    append_with_quarantine(
        warehouse, ACTIVITY.table, flattened_df, when(~col("is_complete"), "incomplete")
    )


def merge_activities(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Upsert each activity's latest complete delivery, replacing all existing rows for that activity."""
    flattened_df = deliveries.flatten_activity_deliveries(feed_df)
    warehouse.replace(
        quarantine_table_name(ACTIVITY.table), deliveries.incomplete(flattened_df)
    )
    complete_df = deliveries.complete(flattened_df)
    latest_df = latest_per_key(complete_df, ["activity_id"], schemas.DELIVERY_ORDER)
    existing_df = read_table_or_empty(warehouse, ACTIVITY)
    merged_df = upsert_by_key(
        existing_df, latest_df.select(*schemas.ACTIVITIES.names), "activity_id"
    )
    warehouse.replace(ACTIVITY.table, merged_df)


def merge_athletes(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Upsert each athlete's latest complete profile, replacing all existing rows for that athlete.

    Returns the upserted profiles, which are also written to `athlete_changes`. Each has an `outcome`:
    inserted, updated, or confirmed if all of the athlete's existing rows already had that name.
    """
    flattened_df = deliveries.flatten_athlete_deliveries(feed_df)
    warehouse.replace(
        quarantine_table_name(ATHLETE.table), deliveries.incomplete(flattened_df)
    )

    name = col("athlete_full_name")
    existing_df = read_table_or_empty(warehouse, ATHLETE)
    existing_names_df = existing_df.groupBy("athlete_id").agg(
        F.min(name).alias("least"), F.max(name).alias("greatest")
    )
    outcome = (
        when(col("least").isNull(), "inserted")
        .when((name == col("least")) & (name == col("greatest")), "confirmed")
        .otherwise("updated")
    )
    latest_df = latest_per_key(
        deliveries.complete(flattened_df), ["athlete_id"], schemas.DELIVERY_ORDER
    )
    joined_df = latest_df.join(existing_names_df, "athlete_id", "left")
    warehouse.replace(
        ATHLETE_CHANGES, joined_df.select("athlete_id", name, outcome.alias("outcome"))
    )

    changes_df = warehouse.read(ATHLETE_CHANGES)
    warehouse.replace(
        ATHLETE.table,
        upsert_by_key(existing_df, changes_df.drop("outcome"), "athlete_id"),
    )
    return changes_df


def build_name_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of athlete names. The current version has a null `valid_to`."""
    complete_df = deliveries.complete(deliveries.flatten_athlete_deliveries(feed_df))
    deduplicated_df = latest_per_key(
        complete_df, ["athlete_id", "fetched_at"], ["delivery_id"]
    )

    timeline = OrderedGroups(["athlete_id"], ["fetched_at"])
    lagged_df = timeline.previous(
        timeline.split(deduplicated_df, complete_df), "before", "athlete_full_name"
    )
    changes_df = lagged_df.filter(
        ~col("athlete_full_name").eqNullSafe(col("before.athlete_full_name"))
    )
    changes_df = timeline.sum_before(changes_df, "earlier_names", lit(1))
    return timeline.min_after(changes_df, "valid_to", col("fetched_at")).select(
        "athlete_id",
        (col("earlier_names") + 1).cast("int").alias("version_number"),
        "athlete_full_name",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and updated activities and return the activity table.

    Updates replace the entire row, so an incoming null overwrites an existing value. The merge is
    idempotent.
    """
    warehouse = create_cloned_warehouse(spark, data_dir, activities="stored_activities")
    merge_activities(warehouse, read_table(spark, data_dir, "activity_feed"))
    return warehouse.read("activities")


def upsert_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profiles and return the athlete table with each row's merge outcome."""
    warehouse = create_cloned_warehouse(spark, data_dir, athletes="stored_athletes")
    changes_df = merge_athletes(warehouse, read_table(spark, data_dir, "athlete_feed"))
    outcomes_df = changes_df.select("athlete_id", "outcome")
    return join_salted(
        warehouse.read("athletes"), outcomes_df, ["athlete_id"], "left"
    ).fillna({"outcome": "untouched"})


def athlete_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each athlete's name history with validity intervals.

    Unlike an overwrite, this preserves earlier names. Reverting to an earlier name creates a new
    version, and each interval ends where the next begins.
    """
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        "athlete_names", build_name_history(read_table(spark, data_dir, "athlete_feed"))
    )
    return warehouse.read("athlete_names")
