"""Folder utilities for any Hadoop file system available to the session. None of them delete files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names or a file's own name. Return an empty list if the path doesn't exist."""
    file_system, path = _resolve(spark, location)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list non-hidden zero-byte files, which Spark's readers silently skip."""
    file_system, path = _resolve(spark, folder)
    empty_files = []
    files = file_system.listFiles(path, True)
    while files.hasNext():
        if (status := files.next()).getLen() == 0:
            empty_files.append(status.getPath().toString())
    depth = qualify_path(spark, folder).count("/") + 1
    return [
        file
        for file in empty_files
        if not any(part.startswith(("_", ".")) for part in file.split("/")[depth:])
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target path must not exist."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def replacing(
    spark: SparkSession, folder: str, published: str | None = None
) -> Iterator[str]:
    """Yield a staging path that replaces `folder` once the write succeeds.

    Spark's `overwrite` mode deletes first. Here a failed write leaves the folder intact, and replaced
    contents are moved to a sibling `_replaced` folder. If `folder` is inside a larger `published`
    folder, the staging and backup folders are siblings of that one, so it never contains duplicate rows.
    """
    file_system, path = _resolve(spark, folder)
    parent = qualify_path(spark, published or folder).rpartition("/")[0]
    name = f"{path.getName()}-{uuid.uuid4().hex}"
    yield f"{parent}/_incoming/{name}"
    if file_system.exists(path):
        make_folder(spark, f"{parent}/_replaced")
        rename(spark, folder, f"{parent}/_replaced/{name}")
    rename(spark, f"{parent}/_incoming/{name}", folder)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
