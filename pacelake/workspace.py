"""Scratch space on storage shared by all executors.

Intermediate results are stored under the folder configured in `spark.checkpoint.dir`, so they
survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return _LOCAL_MASTER.fullmatch(spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacelake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/pacelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, prefix: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, later reads can prune columns, and the planner sees the true size rather
    than an estimate that compounds with every iteration of a loop.
    """
    folder = scratch_folder(frame.sparkSession, prefix)
    frame.write.parquet(folder, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost blocks are recomputed."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
