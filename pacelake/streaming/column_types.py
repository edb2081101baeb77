"""Incremental column type inference for any stream."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pacelake.operators.profiling import profile_columns, sql_type
from pacelake.operators.versions import latest_per_key
from pacelake.sources.batch_folders import MergedTable
from pacelake.sources.tables import read_table
from pacelake.streaming.job import StreamingJob, replay


class ColumnTypes(StreamingJob):
    """Infers types over all rows seen. The state is one row of statistics, so no row is read twice."""

    def read(self) -> DataFrame:
        """Return each column's current value count and inferred SQL type."""
        return self._types.read()

    @cached_property
    def _types(self) -> MergedTable:
        schema = "column_name string, value_count bigint, sql_type string"
        # A type only changes when values are added, so the row with the highest count has the latest type.
        get_latest_types = partial(
            latest_per_key, keys=["column_name"], order=["value_count"]
        )
        return MergedTable(self.spark, f"{self.folder}/types", schema, get_latest_types)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        types_df = profile_columns(stream_df).select(
            "column_name", "value_count", sql_type().alias("sql_type")
        )
        return types_df.writeStream.outputMode("complete").foreachBatch(
            self._types.commit
        )


def stream_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the device uploads as a stream, incrementally inferring their column types."""
    return replay(ColumnTypes, read_table(spark, data_dir, "device_uploads"))
