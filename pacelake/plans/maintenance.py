"""Warehouse maintenance: compact small files in the response archive and drop stale table versions."""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    when,
)

from pacelake.functions.clock import month_start
from pacelake.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 2**27

# A month still counts as compact with up to this multiple of its ideal file count.
_COMPACTION_TOLERANCE = 4


def compact_responses(
    warehouse: Warehouse, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[tuple[str, date]]:
    """Compact landed responses into separate files per endpoint and month, and return the rewritten pairs.

    The new files are swapped in atomically, so readers see each row exactly once, even after a failure.
    Months that are already compact are skipped; the rest are rewritten in one pass, with each new file
    sorted by fetch time. Superseded files are cleaned up as in `drop_stale_versions`.
    """
    parts = warehouse.parts(table)
    monthly_stats = _compute_file_stats(parts).collect()
    months_per_part = Counter(part for stats in monthly_stats for part in stats.parts)

    def is_compact(stats: Row) -> bool:
        has_dedicated_part = len(stats.parts) == 1 == months_per_part[stats.parts[0]]
        return (
            has_dedicated_part
            and stats.files <= 1 + _COMPACTION_TOLERANCE * stats.bytes // file_bytes
        )

    if months_to_compact := [stats for stats in monthly_stats if not is_compact(stats)]:
        retained_parts = [
            stats.parts[0] for stats in monthly_stats if is_compact(stats)
        ]
        uncompacted_df = reduce(
            DataFrame.union,
            [parts[part] for part in months_per_part if part not in retained_parts],
        )
        warehouse.regroup(
            table,
            retained_parts,
            [
                _repartition_for_compaction(
                    uncompacted_df, months_to_compact, file_bytes
                )
            ],
            split_by="_month",
        )
    warehouse.drop_own_versions(table)
    return [(stats.endpoint, stats.month) for stats in months_to_compact]


def drop_stale_versions(warehouse: Warehouse) -> str:
    """Drop this process's superseded and failed table versions, and return SQL to drop those of other processes.

    The library never deletes data it did not write, so the data owner must run the returned script.
    Neither step affects current data or tables not created by a load, regardless of their names.
    Do not call this while a load is running.
    """
    warehouse.drop_own_versions()
    return warehouse.drop_statements(warehouse.superseded())


def _compute_file_stats(parts: dict[str, DataFrame]) -> DataFrame:
    """Return the `parts`, number of `files` and prorated `bytes` per endpoint and month, without reading bodies."""
    month = month_start(col("fetched_at").cast("date")).alias("month")
    metadata_dfs = [
        part_df.select(
            "endpoint",
            month,
            lit(part).alias("part"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        for part, part_df in parts.items()
    ]
    monthly_counts_df = (
        reduce(DataFrame.union, metadata_dfs).groupBy(*metadata_dfs[0].columns).count()
    )
    file_totals_df = monthly_counts_df.groupBy("file_path").agg(
        F.sum("count").alias("file_rows")
    )
    return (
        monthly_counts_df.join(file_totals_df, "file_path")
        .groupBy("endpoint", "month")
        .agg(
            collect_set("part").alias("parts"),
            count("*").alias("files"),
            floor(F.sum(col("file_size") / col("file_rows") * col("count"))).alias(
                "bytes"
            ),
        )
    )


def _repartition_for_compaction(
    df: DataFrame, monthly_stats: Sequence[Row], file_bytes: int
) -> DataFrame:
    """Repartition into one sorted partition per output file, adding `_month` as an index into `monthly_stats`.

    A month that needs several files is hash partitioned, because range partitioning would need an extra pass.
    """

    def lookup_by_month(values: Sequence[Column | int]) -> Column:
        return coalesce(
            *[
                when(_matches_endpoint_month(m.endpoint, m.month), v)
                for m, v in zip(monthly_stats, values, strict=True)
            ]
        )

    offsets = list(
        accumulate(
            (1 + stats.bytes // file_bytes for stats in monthly_stats), initial=0
        )
    )
    partition_ids = [
        start + pmod(F.hash("fetched_at", "account_id"), end - start)
        for start, end in pairwise(offsets)
    ]
    repartitioned_df = df.repartitionById(offsets[-1], lookup_by_month(partition_ids))
    return repartitioned_df.withColumn(
        "_month", lookup_by_month(range(len(monthly_stats)))
    ).sortWithinPartitions("_month", "fetched_at")


def _matches_endpoint_month(endpoint: str | None, month: date | None) -> Column:
    """Return a null-safe predicate that matches rows with the given endpoint and month."""
    fetched_at = col("fetched_at")
    matches_endpoint = col("endpoint").eqNullSafe(endpoint)
    if month is None:
        return matches_endpoint & fetched_at.isNull()
    start_date = lit(month)
    return (
        matches_endpoint
        & (fetched_at >= start_date.cast("timestamp_ntz"))
        & (fetched_at < add_months(start_date, 1).cast("timestamp_ntz"))
    )
