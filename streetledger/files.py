"""File and directory utilities for any storage supported by the session's Hadoop file systems."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

OWNER_MARKER_FILE = "_streetledger"


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str, prefix: str = "") -> list[FileEntry]:
    """List entries that start with `prefix` (by default, all non-hidden entries), sorted by name.

    If `path` is a file, the listing contains that file.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    uris = [
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    ]
    entries = [FileEntry(uri.rpartition("/")[2], uri) for uri in uris]
    if prefix:
        return sorted(entry for entry in entries if entry.name.startswith(prefix))
    return sorted(entry for entry in entries if not entry.name.startswith((".", "_")))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes, or 0 if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that doesn't exist yet."""
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it doesn't exist and return its fully qualified URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path).close()


def mark_folder_as_managed(spark: SparkSession, path: str) -> None:
    """Mark a new or empty directory as managed, allowing this library to overwrite its tables.

    Raises FileExistsError for an unmarked, non-empty directory, so a mistyped path can't cause
    data loss.
    """
    if not exists(spark, f"{path}/{OWNER_MARKER_FILE}"):
        if list_folder(spark, path):
            raise FileExistsError(f"{path} holds files that streetledger didn't write")
        touch(spark, f"{path}/{OWNER_MARKER_FILE}")


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    return make_folder(spark, f"{parent}/streetledger-{uuid4().hex}")


def folder_until_exit(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in `parent` that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent)
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory in `parent` that is deleted when the context exits."""
    folder = _make_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)
