"""Select responses from a large archive without shuffling the bodies of unselected ones."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pacelake.functions.clock import to_epoch_seconds, from_epoch_seconds
from pacelake.operators.joins import BROADCAST_ROWS
from pacelake.workspace import stage

_PERIODS = 32


def select_responses(
    archive: DataFrame, selected: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the full archive rows for the `response_id` and `fetched_at` values in `selected`.

    The selected time span is split into periods, and each period's time and id ranges are pushed
    down to the scan to skip files and row groups. A late-arriving row therefore adds only a narrow
    range, not everything since its timestamp. Up to `broadcast_rows` ids are broadcast, so no response
    body is shuffled. Above that limit, a bounded-size bitmap prefilters the responses before the shuffle.
    """
    selected = stage(
        selected.select("response_id", to_epoch_seconds("fetched_at").alias("second")),
        "chosen",
    )
    count, min_second, max_second = selected.agg(
        F.count("*"), F.min("second"), F.max("second")
    ).first()
    if count == 0:
        return archive.limit(0)
    periods = selected.groupBy(
        floor((col("second") - min_second) * _PERIODS / (max_second - min_second + 1))
    )
    range_filters = [
        col("fetched_at").between(
            from_epoch_seconds(lit(start)), from_epoch_seconds(lit(end + 1))
        )
        & col("response_id").between(min_id, max_id)
        for _, start, end, min_id, max_id in periods.agg(
            F.min("second"), F.max("second"), F.min("response_id"), F.max("response_id")
        ).collect()
    ]
    ids = selected.select("response_id")
    candidates = archive.filter(reduce(or_, range_filters))
    if count <= broadcast_rows:
        return candidates.join(broadcast(ids), "response_id", "left_semi")
    return _filter_by_id_bitmap(candidates, ids).join(ids, "response_id", "left_semi")


def _filter_by_id_bitmap(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter responses with a broadcast bitmap of `ids`. Hash collisions can cause a few false positives."""
    bucket = pmod(xxhash64(shiftright("response_id", 6)), BROADCAST_ROWS)
    bit_mask = expr("shiftleft(1L, int(response_id & 63))")
    bitmap = ids.groupBy(bucket.alias("_cell")).agg(bit_or(bit_mask).alias("_bits"))
    is_set = (bucket == col("_cell")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return responses.join(broadcast(bitmap), is_set, "left_semi")
