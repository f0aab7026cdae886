"""Utilities for Hadoop-compatible file systems and the cluster's shared working folder."""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from troycast.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(purpose)}"


def make_unique_name(purpose: str) -> str:
    """Return a name with a random suffix to avoid collisions with earlier or concurrent runs."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = make_unique_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Keeps the latest RDD in a sequence cached and checkpointed to the shared folder.

    The previous checkpoint is deleted only after the next one has been written.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: RDD | None = None

    def advance(self, next_rdd: RDD) -> RDD:
        """Cache and checkpoint the next RDD, and return it with its lineage truncated."""
        _ensure_checkpoint_dir(self._spark)
        next_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        next_rdd.count()
        self.close()
        self._latest = next_rdd
        return next_rdd

    def close(self) -> None:
        """Unpersist the latest RDD and delete its checkpoint."""
        if self._latest is not None:
            self._latest.unpersist()
            fs, hadoop_path = _get_fs_and_path(
                self._spark, self._latest.getCheckpointFile()
            )
            fs.delete(hadoop_path, True)
            self._latest = None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains any file that Spark would read. Stops at the first match."""
    if not exists(spark, path):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def contains_data(status: Any) -> bool:
        name = status.getPath().getName()
        is_marker = name.startswith("_") and "=" not in name
        if is_marker or name.startswith(".") or name.endswith("._COPYING_"):
            return False
        return status.isFile() or any(
            map(contains_data, fs.listStatus(status.getPath()))
        )

    return any(map(contains_data, fs.listStatus(hadoop_path)))


def input_files(df: DataFrame) -> list[str]:
    """List input files like ``df.inputFiles``, but without making several JVM calls per file."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [path for path in paths.mkString("\n").split("\n") if path]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as a predictor list or a job's report."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_next_version(spark: SparkSession, folder: str, content: Any) -> None:
    """Atomically write the next numbered JSON document to a folder."""
    temp_path = f"{folder}/_{make_unique_name('draft')}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, f"{folder}/{_count_versions(spark, folder) + 1}.json")


def read_latest_version(spark: SparkSession, folder: str) -> Any:
    """Return the latest document written by ``write_next_version``, or None if there is none."""
    version_count = _count_versions(spark, folder)
    return read_json(spark, f"{folder}/{version_count}.json") if version_count else None


def read_all_versions(spark: SparkSession, folder: str) -> Iterator[Any]:
    """Iterate over the documents written by ``write_next_version``, oldest first."""
    versions = range(1, _count_versions(spark, folder) + 1)
    return (read_json(spark, f"{folder}/{version}.json") for version in versions)


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a digest of the data files' paths, sizes and mtimes, or None if ``path`` is absent."""
    if not exists(spark, path):
        return None
    if not is_folder(spark, path):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    digest_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "{} files {}".format(*digest_df.first())


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def _count_versions(spark: SparkSession, folder: str) -> int:
    """Count versions by binary search. They are contiguous, so no folder listing is needed."""

    def is_missing(version: int) -> bool:
        return not exists(spark, f"{folder}/{version}.json")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="troycast-", ignore_cleanup_errors=True)
