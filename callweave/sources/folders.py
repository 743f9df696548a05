"""Helpers for managing folders and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scratch_folders: set[str] = set()
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def ensure_exists(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = (
        entry.getPath().toString() for entry in file_system.globStatus(path) or ()
    )
    return sorted(
        "/".join(full_path.split("/")[-1 - pattern.count("/") :])
        for full_path in matches
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a URI with scheme and authority, so that it resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def set_default_scratch_root(spark: SparkSession, shared_folder: str) -> None:
    """Use ``shared_folder`` for scratch tables unless a checkpoint directory is already configured."""
    if not _get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(shared_folder)


def _resolve_scratch_root(spark: SparkSession) -> str:
    if root := _get_checkpoint_dir(spark):
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callweave-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A newly made folder under ``spark.checkpoint.dir`` that goes away when the application ends."""
    folder = f"{_resolve_scratch_root(spark)}/callweave-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scratch_folders.add(folder)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` if this application created it with ``create_scratch_folder``; otherwise do nothing."""
    if folder in _scratch_folders:
        _scratch_folders.remove(folder)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within this context on exit. Intended for long-running applications."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            delete_scratch_folder(spark, folder)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the sources of ``df``. Sources of unknown size count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, optionally partitioned by a column, and read it back to avoid recomputation.

    This truncates the lineage in a way that survives executor loss. Parquet also gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)
