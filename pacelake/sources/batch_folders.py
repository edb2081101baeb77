"""Append-only Parquet tables made of numbered batches, each committed exactly once.

Each write attempt uses its own folder, and readers only load folders that contain Spark's
`_SUCCESS` marker. Failed attempts are therefore never read and need no cleanup, replayed
batches are skipped, and a restarted job can recover its progress from the folders alone.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacelake.sources.folders import glob, list_names, get_size_bytes
from pacelake.workspace import empty_frame

_BATCH, _SNAPSHOT = "batch", "snapshot"


class AppendTable:
    """An append-only table that is read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        batch_ids = [
            int(name)
            for name in list_names(self.spark, f"{self.folder}/{_BATCH}")
            if name.isdigit()
        ]
        return next(
            (
                batch_id + 1
                for batch_id in sorted(batch_ids, reverse=True)
                if self._finished(_BATCH, batch_id)
            ),
            0,
        )

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless its ID is already committed. Can be used as a `foreachBatch` callback."""
        if self._finished(_BATCH, batch_id):
            # A stateful stream only commits state for the partitions that its sink consumes.
            df.write.format("noop").mode("append").save()
        else:
            self._write(_BATCH, batch_id, df)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._read(self._finished(_BATCH).values())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._read(self._finished(_BATCH, batch_id).values())

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        writer = df.select(*self.schema.names).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{kind}/{batch_id}/{uuid.uuid4().hex}")

    def _finished(self, kind: str, batch_id: int | str = "*") -> dict[int, str]:
        """Map each committed batch ID to the folder of one successful write attempt."""
        markers = glob(self.spark, f"{self.folder}/{kind}/{batch_id}/*/_SUCCESS")
        return {
            int(marker.split("/")[-3]): marker.rpartition("/")[0] for marker in markers
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class MergedTable(AppendTable):
    """A merge-on-read table whose batches hold changes that are combined by `merge`.

    Write cost scales with the changes rather than the table size. Every `compact_every` batches,
    if the changes have reached a quarter of the last snapshot's size, the table is compacted into
    a new snapshot that later reads start from. `merge` must return the same result whether or not
    part of its input is already merged, as a sum does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(spark, folder, schema)
        self.merge = merge
        self.compact_every = compact_every

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch of changes idempotently, and write a snapshot if compaction is due."""
        super().commit(df, batch_id)
        if (batch_id + 1) % self.compact_every == 0 and self._is_worth_compacting(
            batch_id + 1
        ):
            self._write(
                _SNAPSHOT, batch_id, self.merge(self.changes_before(batch_id + 1))
            )

    def read(self) -> DataFrame:
        """Read the merged table as of its last committed batch."""
        return self.merge(self.changes_before(self.next_batch()))

    def changes_before(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows committed before `batch_id`, so callers can merge only the keys they need."""
        snapshot_folders, batch_folders = self._live_folders(batch_id)
        return self._read(snapshot_folders + batch_folders)

    def _is_worth_compacting(self, batch_id: int) -> bool:
        snapshot_bytes, batch_bytes = (
            sum(get_size_bytes(self.spark, f) for f in folders)
            for folders in self._live_folders(batch_id)
        )
        return batch_bytes >= snapshot_bytes / 4

    def _live_folders(self, batch_id: int) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot, if any, and of subsequent batches, all before `batch_id`."""
        snapshots = {
            n: folder for n, folder in self._finished(_SNAPSHOT).items() if n < batch_id
        }
        snapshot_id = max(snapshots, default=-1)
        batch_folders = [
            folder
            for n in range(snapshot_id + 1, batch_id)
            for folder in self._finished(_BATCH, n).values()
        ]
        return [snapshots[snapshot_id]] if snapshots else [], batch_folders
