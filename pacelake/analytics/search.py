"""Keyword search over activity titles."""

import string
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, translate

from pacelake.operators.activities import filter_valid_start_time
from pacelake.sources.tables import read_table


def search_titles(
    activities: DataFrame, terms: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Search titles by substring within a date range, returning one row per activity and matching term.

    Matching is case-insensitive for ASCII letters and exact for all other characters. Terms and dates
    are passed as literals and never interpreted as SQL or patterns.
    """
    title = _fold_case(col("activity_name"))
    terms = list(dict.fromkeys(terms))
    matches_any = reduce(
        or_, [title.contains(_fold_case(lit(term))) for term in terms], lit(False)
    )
    # Valid timestamp strings sort chronologically, so this filter can be pushed down to the Parquet scan.
    in_range = col("activity_timestamp").between(
        start_date.isoformat(), f"{end_date.isoformat()}T23:59:59Z"
    )
    return (
        filter_valid_start_time(activities.filter(in_range & matches_any))
        .withColumn("term", explode(lit(terms).cast("array<string>")))
        .filter(title.contains(_fold_case(col("term"))))
        .select("term", "activity_id", "athlete_id", "activity_name", "start_time")
    )


def _fold_case(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def activity_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("hill", "'s loop", "100%"),
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2024, 6, 30),
) -> DataFrame:
    """Search stored activity titles within a date range, matching quotes and wildcards literally."""
    return search_titles(
        read_table(spark, data_dir, "stored_activities"), terms, start_date, end_date
    )
