"""Change detection between two loads, or between two versions of an activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    when,
)

from pacelake.operators import screening
from pacelake.operators.ordered import OrderedGroups
from pacelake.operators.versions import latest_per_key
from pacelake.payloads import ACTIVITY
from pacelake.schemas import ACTIVITY_PAYLOAD, DELIVERY_ORDER
from pacelake.sources.tables import read_table


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the added, removed and changed keys by comparing each key's set of distinct rows.

    Rows are compared by value rather than by hash, and duplicates are aggregated before the shuffle.
    """
    combined = old_df.withColumn("is_old", lit(True)).unionByName(
        new_df.withColumn("is_old", lit(False))
    )
    version_counts = combined.groupBy(*old_df.columns).agg(
        count_if("is_old").alias("old_rows"), count_if(~col("is_old")).alias("new_rows")
    )
    only_new = col("old_rows") == 0
    only_old = col("new_rows") == 0
    key_counts = version_counts.groupBy(key).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        bool_or(only_new | only_old).alias("differs"),
    )
    change_kind = when(only_new, "added").when(only_old, "removed").otherwise("changed")
    return key_counts.filter("differs").select(
        key, change_kind.alias("change_kind"), "old_rows", "new_rows"
    )


def find_changed_fields(feed: DataFrame) -> DataFrame:
    """Return one row per delivery and payload field that changed since the activity's previous delivery."""
    fields = [name for name in ACTIVITY_PAYLOAD.names if name != "id"]
    activity_groups = OrderedGroups(["id"], DELIVERY_ORDER)
    deduplicated = latest_per_key(feed, ["id", "delivery_id"], ["fetched_at"])
    with_previous = activity_groups.previous(
        activity_groups.split(deduplicated, feed), "before", *fields
    ).filter(col("before").isNotNull())
    changed_fields = [
        when(~col(name).eqNullSafe(col("before")[name]), name) for name in fields
    ]
    return with_previous.select(
        "delivery_id",
        explode(array_compact(array(*changed_fields))).alias("field_name"),
        col("id").alias("activity_id"),
        col("before.delivery_id").alias("previous_delivery_id"),
        col("fetched_at").alias("changed_at"),
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the activities that a full refresh would add, change or delete. Nothing is written."""
    valid_records = screening.get_valid_records(
        screening.validate_responses(
            read_table(spark, data_dir, "responses"), ACTIVITY
        ),
        ACTIVITY,
    )
    incoming = valid_records.filter(col("activity_id").isNotNull())
    return diff_by_key(
        read_table(spark, data_dir, "stored_activities"), incoming, "activity_id"
    )


def activity_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that changed between consecutive versions of each activity in the feed.

    Versions are ordered by fetch time, not by arrival. Comparisons are null-safe, so a null array
    differs from an empty one.
    """
    return find_changed_fields(read_table(spark, data_dir, "activity_feed"))
