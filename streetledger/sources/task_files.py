"""Shared storage access for Python tasks, which cannot use Hadoop file systems."""

import sys

from pyarrow import fs
from pyspark import cloudpickle


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
