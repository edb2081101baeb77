"""Run NumPy code on the executors over chunks of rows whose size is bounded in bytes.

Spark's Arrow batches are too large for code that needs dozens of bytes of memory per byte of text,
so they are split further here. Rows are never split; an oversized row is the last in its chunk.

Several copies of each batch are held off-heap, so BATCH_BYTES_SETTING is lowered from Spark's
default unless the session already sets it.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2**22
_ROW_BYTES = 64

Columns = Mapping[str, Any]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into chunks of approximately `chunk_bytes`."""
    for batch in filter(len, batches):
        row_sizes = sum(map(_estimate_value_sizes, batch.columns)) + np.full(
            len(batch), _ROW_BYTES
        )
        boundaries = (
            np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes))
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    # Release unused Arrow memory because the worker process outlives the task.
    pa.default_memory_pool().release_unused()


def map_partition_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a generator that consumes a partition's chunks and yields name-to-column mappings matching `schema`."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_chunks(batches, chunk_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    _set_default_batch_bytes(df.sparkSession)
    sanitised_cols = [
        make_valid_utf8(name).alias(name) if dtype == "string" else name
        for name, dtype in df.dtypes
    ]
    return df.select(*sanitised_cols).mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk. It must return a name-to-column mapping matching `schema`."""
    return map_partition_chunks(
        df, lambda chunks: map(func, chunks), schema, chunk_bytes
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding group sizes."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(group.combine_chunks().to_batches()[0]), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_values(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a column as an Arrow UDF. It must return one result per input value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch({"value": array}) for array in arrays), chunk_bytes
        ):
            yield func(chunk["value"]).cast(arrow_type)

    _set_default_batch_bytes(SparkSession.active())
    return arrow_udf(apply, result_type)(values)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def _estimate_value_sizes(values: pa.Array) -> np.ndarray | int:
    """Estimate the size in bytes of each value in a string or list column. Return 0 for other types."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * (values.nbytes // max(int(lengths.sum()), 1))
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return 0
