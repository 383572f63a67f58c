"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import json
from contextlib import closing, suppress
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Nothing was changed, so the job can be retried."""


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden.

    Return an empty list if the folder does not exist.
    """
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise ConcurrentWriteError(f"could not create {target}")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit. Its parent is kept."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class VersionedManifest:
    """A versioned JSON manifest that tracks the current data folders.

    Data is always written to a new folder first, then committed by publishing the next manifest
    revision. A job that fails midway leaves only unreferenced files. A hint file records a recent
    revision, so lookup cost does not grow with the number of revisions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = f"{path}/revisions"
        self._hint = f"{self._folder}/_hint"

    def read(self) -> tuple[int, dict[str, Any]]:
        """Return the latest revision number and its manifest, or ``(0, {})`` if none exists."""
        revision = self._recent()
        if not revision:
            return 0, {}
        while _exists(self._spark, self._file(revision + 1)):
            revision += 1
        return revision, json.loads(_read_bytes(self._spark, self._file(revision)))

    def publish(self, base_revision: int, manifest: dict[str, Any]) -> None:
        """Commit revision ``base_revision + 1``, raising ``ConcurrentWriteError`` if it exists."""
        temp_path = f"{self._folder}/_{uuid4().hex}"
        _write_bytes(self._spark, temp_path, json.dumps(manifest, indent=1).encode())
        move(self._spark, temp_path, self._file(base_revision + 1))
        with suppress(Py4JJavaError):
            _write_bytes(
                self._spark, self._hint, json.dumps([base_revision + 1]).encode()
            )

    def _file(self, revision: int) -> str:
        return f"{self._folder}/{revision:010d}.json"

    def _recent(self) -> int:
        """Return the hinted revision, listing all revisions only if the hint is missing or corrupt."""
        with suppress(Py4JJavaError, ValueError):
            if _exists(self._spark, self._hint):
                return json.loads(_read_bytes(self._spark, self._hint))[0]
        return int(
            max(list_names(self._spark, self._folder), default="0").removesuffix(
                ".json"
            )
        )


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(data)
