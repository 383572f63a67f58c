"""Binary file I/O for Spark tasks on a file system shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from candlehouse.sources.files import list_names, qualify_path

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path. Raise if it is not empty."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    location = qualify_path(spark, path)
    filesystem, dir_path = _locate(location)
    filesystem.create_dir(dir_path)
    return location


def task_file_name(suffix: str) -> str:
    """Return a file name that is stable across task attempts and sorts by partition ID."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed tasks are safe to retry."""
    filesystem, path = _locate(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(location)
    return filesystem.open_input_file(path)


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI (with scheme, not percent-encoded) to an Arrow file system and path."""
    scheme = urlsplit(location).scheme
    uri_suffix = quote(location[len(scheme) :], safe="/:@")
    return fs.FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + uri_suffix)
