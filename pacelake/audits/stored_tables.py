"""Data quality checks for the stored tables, which have no key constraints or value validation on load."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from pacelake.functions.clock import try_parse_timestamp
from pacelake.functions.columns import has_text, positive_or_null, record
from pacelake.functions.geo import Point, begin_point, end_point
from pacelake.sources.tables import read_table
from pacelake.workspace import stage


def quality_rules() -> dict[str, Column]:
    """Return predicates, keyed by rule name, that are true when a stored activity violates the rule."""

    def is_invalid_point(point: Point) -> Column:
        return (
            point.latitude.isNotNull() | point.longitude.isNotNull()
        ) & ~point.is_valid()

    return {
        "undated": try_parse_timestamp("activity_timestamp").isNull(),
        "bad_begin_point": is_invalid_point(begin_point()),
        "bad_end_point": is_invalid_point(end_point()),
        "no_type": ~has_text("activity_type"),
        "bad_distance": col("activity_distance").isNull()
        | (col("activity_distance") < 0),
        "bad_duration": positive_or_null("activity_duration_seconds").isNull(),
        "elevation_inverted": col("activity_elevation_high")
        < col("activity_elevation_low"),
        "speed_inverted": col("activity_max_speed") < col("activity_avg_speed"),
    }


def count_rule_violations(
    activities: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return failing row and athlete counts and the lowest failing id per rule, including rules that pass."""
    per_athlete = (
        activities.withColumns(dict(rules))
        .groupBy("athlete_id")
        .agg(
            *[
                record(
                    rows=count_if(name),
                    first_id=F.min(when(col(name), col("activity_id"))),
                ).alias(name)
                for name in rules
            ]
        )
    )
    rule_totals = [
        record(
            rule_name=lit(name),
            failing_rows=coalesce(F.sum(col(name)["rows"]), lit(0)),
            failing_athletes=count(col(name)["first_id"]),
            first_activity_id=F.min(col(name)["first_id"]),
        )
        for name in rules
    ]
    return per_athlete.agg(array(*rule_totals).alias("rules")).select(inline("rules"))


def check_referential_integrity(
    activities: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Return one row per finding and id for ids that are duplicated, conflicting or missing from the other table."""
    # Shuffle full rows only once: both activity aggregations reuse the staged ids of the distinct versions.
    versions = stage(
        _count_row_copies(activities).select("activity_id", "athlete_id", "copies"),
        "versions",
    )
    counts_by_activity = _count_rows_and_versions(versions, "activity_id")
    counts_by_owner = _count_rows_and_versions(versions, "athlete_id")
    counts_by_profile = _count_rows_and_versions(
        _count_row_copies(athletes), "athlete_id"
    )

    def find_duplicates(id_counts: DataFrame, entity: str) -> DataFrame:
        finding = when(col("version_count") == 1, f"repeated_{entity}").otherwise(
            f"conflicting_{entity}"
        )
        return id_counts.filter(col("row_count") > 1).select(
            finding.alias("finding"), "*"
        )

    def find_unmatched(
        id_counts: DataFrame, reference_df: DataFrame, finding: str
    ) -> DataFrame:
        reference_ids = reference_df.select(col("athlete_id").alias("id")).distinct()
        return id_counts.join(reference_ids, "id", "left_anti").select(
            lit(finding).alias("finding"), "*"
        )

    findings = [
        find_duplicates(counts_by_activity, "activity"),
        find_duplicates(counts_by_profile, "athlete"),
        find_unmatched(counts_by_owner, athletes, "missing_athlete"),
        find_unmatched(counts_by_profile, activities, "idle_athlete"),
    ]
    return reduce(DataFrame.unionByName, findings)


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _count_rows_and_versions(versions: DataFrame, key: str) -> DataFrame:
    return versions.groupBy(col(key).alias("id")).agg(
        F.sum("copies").alias("row_count"), count("*").alias("version_count")
    )


def activity_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored activities with invalid or inconsistent values, per data quality rule.

    The load validates only JSON types, so such rows reach the table. A row may violate several rules.
    """
    return count_rule_violations(
        read_table(spark, data_dir, "stored_activities"), quality_rules()
    )


def table_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting and unmatched ids in the stored activity and athlete tables.

    A duplicate id is reported as repeated if its rows are identical, and as conflicting if they differ.
    Both cause join fan-out unless the table is deduplicated first.
    """
    activities = read_table(spark, data_dir, "stored_activities")
    return check_referential_integrity(
        activities, read_table(spark, data_dir, "stored_athletes")
    )
