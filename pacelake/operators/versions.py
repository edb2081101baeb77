"""Deduplicate rows that may arrive out of order, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the `order` columns.

    Spark applies the limit of one row per key both before and after the shuffle, so a hot
    key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order])
    ranked_df = frame.withColumn("_age", row_number().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_age")
