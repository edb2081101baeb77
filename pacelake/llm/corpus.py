"""Shared helpers for corpus operators: document keys and joining results back to documents.

Operators reduce texts to narrow rows, shuffle those, and join the results back to the texts last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from pacelake.operators.joins import HotKeys, join_lookup
from pacelake.workspace import stage

# doc_id may be null or duplicated, so documents are identified by this composite key.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

BROADCAST_BYTES_SETTING = "spark.pacelake.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 2**25

_ROW_BYTES = 64


def doc_id() -> Column:
    """Return the `doc_id` column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select DOC_KEY_COLUMNS, a non-null `text` column and any extra columns."""
    return docs.select(
        doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty(),
        *extra_cols
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Select `row.*` to restore them."""
    return struct("*").alias("row")


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
    salted: bool = True,
) -> DataFrame:
    """Join a lookup table with few rows per key to `df`, avoiding a shuffle of `df` where possible.

    The lookup is staged and its size estimated; `payload_bytes` is the per-row size of its arrays and strings.
    It is broadcast if it fits within BROADCAST_BYTES_SETTING. Otherwise both sides are shuffled and, if `salted`
    is set, hot values of the first key are salted. Rows pre-aggregated per chunk don't need salting.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    lookup = stage(lookup, "findings")
    estimated_bytes = lookup.agg(F.sum(lit(_ROW_BYTES) + payload_bytes)).first()[0]
    if estimated_bytes is None:
        return join_lookup(df, lookup.limit(0), keys, how)
    if estimated_bytes <= broadcast_threshold:
        return join_lookup(df, broadcast(lookup), keys, how)
    if salted:
        return HotKeys(df, keys[:1]).join(df, lookup, how, keys[1:])
    return join_lookup(df, lookup, keys, how)


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, keys: Sequence[str] = DOC_KEY_COLUMNS
) -> DataFrame:
    """Anti-join `docs` against `excluded` on `keys`, a subset of DOC_KEY_COLUMNS, preserving all columns."""
    return attach(
        select_keyed_texts(docs, pack_row()),
        excluded.select(*keys).distinct(),
        keys,
        "left_anti",
    ).select("row.*")
