"""Histogram-based medians and quantiles. Spark's built-in `median` collects a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, rint

from pacelake.operators.ordered import OrderedGroups


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Return one row per group and distinct `value` with its total `weight`, which defaults to the row count."""
    total_weight = count("*") if weight is None else F.sum(weight)
    return df.groupBy(*keys, value.alias("value")).agg(total_weight.alias("weight"))


def middle_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `lower_middle` and `upper_middle` of each group's non-null values in a `histogram`.

    The two are equal if the group's total weight is odd.
    """
    groups = OrderedGroups(keys, ["value"])
    weight = col("weight")
    ranked = groups.split(counts.filter(col("value").isNotNull()))
    ranked = groups.sum_after(
        groups.sum_before(ranked, "below", weight), "above", weight
    )
    return (
        ranked.filter(F.abs(col("below") - col("above")) <= weight)
        .groupBy(*keys)
        .agg(F.min("value").alias("lower_middle"), F.max("value").alias("upper_middle"))
    )


def binned_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bin_width: float,
    **probabilities: float
) -> DataFrame:
    """Compute each group's `value_count` and quantiles such as `median=0.5`, with an error below `bin_width`.

    Each group is pre-aggregated to one row per bin, so this suits values whose range spans a modest
    number of bins. Unlike a quantile sketch, it gives the same result however the rows are partitioned.
    """
    values = df.select(*keys, value.alias("value")).filter(col("value").isNotNull())
    bins = values.groupBy(*keys, rint(col("value") / bin_width)).agg(
        F.min("value").alias("value"), count("*").alias("weight")
    )
    quantiles = [
        percentile("value", p, col("weight")).alias(name)
        for name, p in probabilities.items()
    ]
    return bins.groupBy(*keys).agg(F.sum("weight").alias("value_count"), *quantiles)
