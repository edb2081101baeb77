"""Base class for streaming jobs, and a helper that replays an archived table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacelake.sources import folders
from pacelake.workspace import scratch_folder

# For unbounded state: store it on disk rather than on the heap, and checkpoint it incrementally.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one folder.

    A job restarted with the same folder and source resumes from its checkpoint with exactly-once
    semantics. Jobs don't use watermarks, because late data must never be dropped.
    """

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream_df: DataFrame, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the streaming query. `trigger_kwargs` are passed to `DataStreamWriter.trigger`."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _temporary_settings(self.spark, self.settings):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch. Safe to call while the job runs."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def replay(
    job_factory: Callable[[SparkSession, str], StreamingJob],
    archive_df: DataFrame,
    num_batches: int = 3,
) -> DataFrame:
    """Run a job in a scratch folder over a whole archived table, and return its final output.

    This simulates adverse conditions. Rows are randomly assigned to batches, so many arrive late
    and duplicates span batches. The last batch arrives while the job is stopped, to exercise recovery.
    """
    spark = archive_df.sparkSession
    folder = scratch_folder(spark, "replay")
    staging_path = f"{folder}/waiting"
    input_path = f"{folder}/inbox"
    batched_df = archive_df.withColumn("arrival", floor(rand(seed=0) * num_batches))
    batched_df.write.partitionBy("arrival").parquet(staging_path)
    batch_paths = folders.glob(spark, f"{staging_path}/arrival=*")
    folders.make_folder(spark, input_path)

    def start_query(**trigger_kwargs: Any) -> StreamingQuery:
        stream_df = spark.readStream.schema(archive_df.schema).parquet(
            input_path, recursiveFileLookup=True
        )
        return job_factory(spark, f"{folder}/job").start(stream_df, **trigger_kwargs)

    def move_to_input(batch_path: str) -> None:
        folders.rename(
            spark, batch_path, f"{input_path}/{batch_path.rpartition('=')[2]}"
        )

    query = start_query()
    try:
        for batch_path in batch_paths[:-1]:
            move_to_input(batch_path)
            query.processAllAvailable()
    finally:
        query.stop()

    if batch_paths:
        move_to_input(batch_paths[-1])
    start_query(availableNow=True).awaitTermination()
    return job_factory(spark, f"{folder}/job").read()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
