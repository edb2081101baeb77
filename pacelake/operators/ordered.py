"""Running aggregates over ordered groups that may be too large for one task.

A window function processes a whole group in one task. Here the largest groups are range partitioned
into consecutive slices. The window runs within each slice, and its result is merged with a
per-slice carry: the aggregate contributed by the group's other slices. If no group is large, the
carry is empty and the optimizer reduces the plan to an ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from pacelake.operators.joins import HotKeys, join_lookup
from pacelake.workspace import shuffle_partitions, stage

SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Call `split` once. The other methods take its result, or any filter or projection of it that
    keeps the SLICE column, and add one column.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add the SLICE column: null for unsplit groups, otherwise an id that increases with `order`.

        Detecting large groups requires a scan of the key columns. If `df` is filtered or aggregated
        from a `source` with the same keys, scanning `source` instead avoids an extra evaluation of `df`.
        """
        unsliced = df.withColumn(SLICE, lit(None).cast("int"))
        hot_keys = HotKeys(df if source is None else source, self.keys).frame
        if hot_keys is None:
            return unsliced
        sliced = (
            join_lookup(df, hot_keys, self.keys, "left_semi")
            .repartitionByRange(
                shuffle_partitions(df.sparkSession), *self.keys, *self.order
            )
            .withColumn(SLICE, spark_partition_id())
        )
        # Range bounds come from a sample, so materialize the slices to keep them consistent for all readers.
        return join_lookup(unsliced, hot_keys, self.keys, "left_anti").unionByName(
            stage(sliced, "slices")
        )

    def max_before(
        self, sliced: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the maximum over the group's preceding rows, or null if they have no value."""
        return self._scan(sliced, output_column, value, F.max, greatest, asc)

    def min_after(
        self, sliced: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the minimum over the group's following rows, or null if they have no value."""
        return self._scan(sliced, output_column, value, F.min, least, desc)

    def sum_before(
        self, sliced: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the sum over the group's preceding rows, or 0 if there are none."""
        return self._scan(sliced, output_column, value, F.sum, _null_safe_add, asc)

    def sum_after(
        self, sliced: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the sum over the group's following rows, or 0 if there are none."""
        return self._scan(sliced, output_column, value, F.sum, _null_safe_add, desc)

    def previous(
        self, sliced: DataFrame, output_column: str, *columns: str
    ) -> DataFrame:
        """Add a struct of the previous row's `order` columns and `columns`, or null for a group's first row."""
        return self.max_before(sliced, output_column, struct(*self.order, *columns))

    def peek(self, value: Column) -> Column:
        """Return the next row's value, or null at the end of a slice. Needs no carry, so it suits fast paths."""
        return lead(value).over(
            Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        )

    def _scan(
        self,
        sliced: DataFrame,
        output_column: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_preceding_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ):
            window = Window.partitionBy(*partition_by).orderBy(
                *map(sort_direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = [*self.keys, SLICE]
        carry = (
            sliced.filter(col(SLICE).isNotNull())
            .groupBy(*slice_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *slice_keys,
                aggregate(col("_total"))
                .over(build_preceding_window(self.keys, [SLICE]))
                .alias("_carry")
            )
        )
        within_slice = sliced.withColumn(
            output_column,
            aggregate(value).over(build_preceding_window(slice_keys, self.order)),
        )
        # Safe to broadcast: the carry has fewer than two rows per shuffle partition, regardless of input size.
        joined = join_lookup(within_slice, broadcast(carry), slice_keys, "left")
        return joined.withColumn(
            output_column, merge(col(output_column), col("_carry"))
        ).drop("_carry")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
