"""Keyed operators for streams with duplicate and out-of-order rows. State is kept in Spark's state store."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    current_timestamp,
    lit,
    stack,
    struct,
)

from pacelake.functions.columns import record
from pacelake.schemas import DELIVERY_ORDER


def deduplicate_per_batch(stream_df: DataFrame, key: str, *order: str) -> DataFrame:
    """Keep the latest row per key within each Arrow batch, as ranked by the `order` columns.

    Stateful operators have no map-side combine. Running this first avoids shuffling every row of a hot key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "descending") for name in order])
            yield sorted_batch.take(
                pc.index_in(pc.unique(sorted_batch[key]), sorted_batch[key])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def emit_version_changes(deliveries_df: DataFrame, key: str) -> DataFrame:
    """Emit a changelog: each key's new latest version with `sign` 1, and the version it supersedes with -1.

    The state is one row per key, and a micro-batch reads only the state of its own keys. An aggregate
    doesn't expose its previous value, so the row lists the key's pre-deduplicated deliveries, each with
    its micro-batch timestamp. Spark checkpoints that timestamp, so it is stable when a batch is retried.
    """
    value_columns = [
        name for name in deliveries_df.columns if name not in (key, *DELIVERY_ORDER)
    ]
    batch_timestamp = current_timestamp()
    arrivals = col("arrivals")
    arrival = record(
        version=struct(*DELIVERY_ORDER, *value_columns), batch=batch_timestamp
    )
    arrivals_df = deduplicate_per_batch(deliveries_df, key, *DELIVERY_ORDER).select(
        key, arrival.alias("arrival")
    )
    history_df = arrivals_df.groupBy(key).agg(collect_list("arrival").alias("arrivals"))

    previous_arrivals = F.filter(arrivals, lambda x: x["batch"] != batch_timestamp)
    latest_df = history_df.withColumns(
        {
            "old": array_max(previous_arrivals["version"]),
            "new": array_max(arrivals["version"]),
        }
    )
    changes_df = latest_df.filter(~col("old").eqNullSafe(col("new")))
    signed_df = changes_df.select(
        key, stack(lit(2), lit(-1), "old", lit(1), "new").alias("sign", "version")
    )
    changelog_df = signed_df.filter(col("version").isNotNull()).select(
        "sign", key, "version.*"
    )
    return changelog_df.select("sign", *deliveries_df.columns)
