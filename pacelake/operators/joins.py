"""Joins that handle data skew, where one key accounts for a large share of the rows.

A *lookup* is a DataFrame with few rows per key, such as an aggregate. Lookup joins are null-safe:
a null key matches a null key. There are three strategies:

- `join_lookup` leaves hot keys to adaptive query execution (AQE) and triggers no Spark action.
- `join_salted` detects hot keys first and salts them. AQE measures skew in compressed bytes, so it
  misses large numbers of near-identical rows; use this wherever those can occur.
- `join_small_lookup` counts the lookup first and, if it is small, broadcasts it to avoid a shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pacelake.workspace import checkpoint, shuffle_partitions

# Approximate row count at or above which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.pacelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

BROADCAST_ROWS = 500_000
BLOCK_ROWS = 512

_SAMPLED_ROWS_PER_HOT_KEY = 100


class HotKeys:
    """A DataFrame's most frequent hot keys, detected from a sample at construction time.

    There is at most one per shuffle partition, so they are safe to broadcast, and no omitted hot key
    has more rows than an average partition. Which keys are detected never affects a result.

    `hot_key_rows` lowers the session's threshold. Rows are salted by their input partition id, or
    more finely by a `spread_by` column that varies within a key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        hot_key_rows: float = math.inf,
        spread_by: str | None = None,
    ):
        spark = rows.sparkSession
        num_partitions = shuffle_partitions(rows.sparkSession)
        threshold = min(
            int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
            hot_key_rows,
        )
        fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / threshold, 1.0)
        key_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(count("*").alias("_rows"))
        )
        hot_keys = (
            key_counts.filter(col("_rows") > fraction * threshold)
            .orderBy(desc("_rows"))
            .limit(num_partitions)
            .toArrow()
        )

        self.keys = keys
        # Duplicate rows have no distinguishing column, and a random salt could differ when a task is retried.
        self._lot = xxhash64(spread_by) if spread_by else spark_partition_id()
        self.frame: DataFrame | None = None
        if hot_keys.num_rows:
            num_salts = ceil(
                col("_rows") * num_partitions / sum(hot_keys["_rows"].to_pylist())
            )
            self.frame = broadcast(
                spark.createDataFrame(hot_keys, key_counts.schema).select(
                    *keys, num_salts.alias("_salts")
                )
            )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join a lookup, salting each hot key across a number of partitions proportional to its row count."""
        keys = [*self.keys, *extra_keys]
        if self.frame is None:
            return join_lookup(rows, lookup, keys, how)
        num_salts = coalesce("_salts", lit(1))
        rows, lookup = (
            join_lookup(side, self.frame, self.keys, "left") for side in (rows, lookup)
        )
        rows = rows.withColumn("_salt", pmod(self._lot, num_salts)).drop("_salts")
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("_salts")
        return join_lookup(rows, lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup so that AQE can broadcast it or split skewed partitions.

    AQE can only split a join that reads directly from two shuffles, which a plain join with an
    aggregate on the same keys does not. Null-safe join keys are partitioned differently from
    grouping keys, so here each side always gets its own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup, salting the hot keys in `rows`. Detecting them requires a scan of the key columns."""
    return HotKeys(rows, keys).join(rows, lookup, how)


def join_small_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join a narrow lookup if it has at most `broadcast_rows` rows; otherwise use a salted join."""
    lookup = checkpoint(lookup)
    if lookup.count() <= broadcast_rows:
        return join_lookup(rows, broadcast(lookup), keys, how)
    return join_salted(rows, lookup, keys, how)


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides. Callers should filter the result immediately.

    On each side, a key's rows are hashed into blocks of about `block_rows`, and every pair of blocks
    is joined independently. Both DataFrames are read several times.
    """
    block_columns = ["_left_block", "_right_block"]
    tagged_keys = left.select(*keys, lit(0).alias("_side")).union(
        right.select(*keys, lit(1))
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        *[
            ceil(count_if(col("_side") == side) / block_rows).alias(name)
            for side, name in enumerate(block_columns)
        ]
    )
    block_counts, hot_keys = block_counts.filter(least(*block_columns) > 0), HotKeys(
        tagged_keys, keys
    )

    def assign_blocks(df: DataFrame, own_block: str, other_block: str) -> DataFrame:
        rows = hot_keys.join(df, block_counts).withColumn(
            own_block, pmod(xxhash64(*df.columns), own_block)
        )
        rows = rows.withColumn(
            other_block, explode(sequence(lit(0), col(other_block) - 1))
        )
        # AQE would coalesce these partitions, because it sizes them by input bytes rather than join output.
        return rows.repartition(
            shuffle_partitions(df.sparkSession), *keys, *block_columns
        )

    return (
        assign_blocks(left, *block_columns)
        .join(assign_blocks(right, *reversed(block_columns)), [*keys, *block_columns])
        .drop(*block_columns)
    )


def anti_join(rows: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key doesn't occur in `exclusions`. Rows with a null key are always kept."""
    excluded_keys = exclusions.select(key).filter(col(key).isNotNull()).distinct()
    return join_small_lookup(rows, excluded_keys, [key], "left_anti")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return all incoming rows, plus the existing rows whose key has no match in `incoming`."""
    return anti_join(existing, incoming, key).unionByName(incoming)
