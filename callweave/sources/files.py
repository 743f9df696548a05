"""Plain files as a source and a sink: uploads, transcripts and CSV exports."""

import os
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.sources import folders
from callweave.sources.tables import STORED_FILES, Table
from callweave.sources.warehouse import Warehouse

# File kinds identified by file name. All other files in a folder are treated as the requested kind.
FILE_NAMES = {"help_nav": "nav.json", "name_overrides": "overrides.txt"}
_COMPANION_KINDS = {"help_page": "help_nav", "name_counts": "name_overrides"}

_LISTING_SCHEMA = "file_key string, modified_at timestamp, size_bytes bigint"
_BATCH_BYTES = 8 * 1024 * 1024
# Object stores have high per-request latency but handle many concurrent requests.
_MAX_CONCURRENT_WRITES = 16
# Network mounts behave similarly, and are detected when writes lag this far behind the expected local disk rate.
_LAG_SECONDS, _SECONDS_PER_FILE = 0.5, 0.002


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _list_batches(
    root_uri: str, pattern: str, deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and expand each folder entry (null ``size_bytes``) into its contents."""
    file_system, root = _resolve_filesystem(root_uri)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for key in batch["file_key"].filter(batch["size_bytes"].is_null()).to_pylist():
            entries = [
                {
                    "file_key": posixpath.relpath(info.path, root),
                    "modified_at": info.mtime,
                    "size_bytes": info.size,
                }
                for info in file_system.get_file_info(
                    fs.FileSelector(posixpath.join(root, key), recursive=deep)
                )
                if not info.is_file
                or fnmatchcase(info.base_name.lower(), pattern.lower())
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_batches(
    root_uri: str, max_bytes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(root_uri)

    def read_content(key: str, size: int) -> bytes | None:
        if max_bytes is not None and size > max_bytes:
            return None
        with file_system.open_input_stream(f"{root}/{key}", compression=None) as stream:
            return stream.read()

    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, row in enumerate(batch.to_pylist(), 1):
            contents.append(read_content(row["file_key"], row["size_bytes"]))
            buffered_bytes += row["size_bytes"]
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_binary_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Return one row per file under ``folder`` with its relative key, modification time, size and ``content``.

    The folder may end in a case-insensitive glob such as ``/*.csv``. Files larger than ``max_bytes`` are
    listed but not read. Executors list and read the files directly, because Spark's built-in sources
    silently skip files that are empty or whose names start with a dot or underscore.
    """
    folder, pattern = (
        posixpath.split(folder) if "*" in posixpath.basename(folder) else (folder, "*")
    )
    root = folders.qualify_path(spark, folder)
    num_partitions = spark.sparkContext.defaultParallelism
    return (
        spark.createDataFrame([("", None, None)], _LISTING_SCHEMA)
        .mapInArrow(partial(_list_batches, root, pattern, False), _LISTING_SCHEMA)
        .repartition(num_partitions, "file_key")
        .mapInArrow(partial(_list_batches, root, pattern, True), _LISTING_SCHEMA)
        .where("size_bytes is not null")
        .repartition(num_partitions, "file_key")
        .mapInArrow(
            partial(_read_batches, root, max_bytes),
            f"{_LISTING_SCHEMA}, content binary",
        )
    )


def load_text_files(
    warehouse: Warehouse, kind: str, folder: str | None = None
) -> DataFrame:
    """Return the ``file_key``, ``organization_id`` and ``content`` of every stored file of the given kind.

    Reads the stored-files table by default. If ``folder`` is provided, reads the files under it as UTF-8
    and uses the table only to look up each key's organization.
    """
    stored_files = warehouse.spread(STORED_FILES).where(F.col("kind") == kind)
    if folder is not None:
        file_name = F.lower(F.substring_index("file_key", "/", -1))
        if kind in FILE_NAMES:
            glob_path = re.sub(
                r"(/[^/]*\*[^/]*)?\Z", f"/*{FILE_NAMES[kind]}", folder, count=1
            )
            folder_files = read_binary_files(warehouse.spark, glob_path).where(
                file_name == FILE_NAMES[kind]
            )
        else:
            folder_files = read_binary_files(warehouse.spark, folder).where(
                file_name != FILE_NAMES.get(_COMPANION_KINDS.get(kind), "")
            )
        folder_files = folder_files.select(
            "file_key",
            F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        )
        stored_files = folder_files.join(
            stored_files.drop("content"), "file_key", "left"
        )
    return stored_files.select("file_key", "organization_id", "content")


def _write_file(file_system: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    # Object store uploads are atomic; local and HDFS writes need a temporary file and a rename.
    needs_rename = file_system.type_name in ("local", "hdfs")
    write_path = (
        f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}" if needs_rename else path
    )
    if needs_rename:
        file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if needs_rename:
        file_system.move(write_path, path)


def _write_serially_until_slow(paths: list[str], contents: pa.Array) -> int:
    """Write local files sequentially until a write fails or throughput is too low, and return the number written.

    Local disk writes are fast enough that threads would only add contention.
    """
    num_written, start_time = 0, time.monotonic()
    with suppress(OSError):
        for folder, file_paths in groupby(paths, posixpath.dirname):
            os.makedirs(folder, exist_ok=True)
            # Creating a file locks its parent folder, so each task stages files in its own hidden folder.
            with tempfile.TemporaryDirectory(prefix=".", dir=folder) as staging_folder:
                for path in file_paths:
                    with open(f"{staging_folder}/draft", "wb") as temp_file:
                        temp_file.write(contents[num_written].as_buffer())
                    os.replace(temp_file.name, path)
                    num_written += 1
                    if (
                        time.monotonic() - start_time
                        > _LAG_SECONDS + num_written * _SECONDS_PER_FILE
                    ):
                        return num_written
    return num_written


def _write_batches(
    root_uri: str, report_errors: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(root_uri)

    def try_write(path: str, content: pa.Scalar) -> str | None:
        try:
            _write_file(file_system, path, content.as_buffer())
        except OSError as error:
            if not report_errors:
                raise
            return str(error)
        return None

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        for batch in batches:
            paths, contents = [
                f"{root}/{key}" for key in batch["file_key"].to_pylist()
            ], batch["content"]
            num_written = (
                _write_serially_until_slow(paths, contents)
                if file_system.type_name == "local"
                else 0
            )
            errors = [None] * num_written + list(
                pool.map(try_write, paths[num_written:], contents[num_written:])
            )
            yield batch.drop_columns("content").append_column(
                "write_error", pa.array(errors, pa.string())
            )


def write_text_files(
    files: DataFrame, folder: str, report_errors: bool = False
) -> DataFrame:
    """Write each row's ``content`` as UTF-8 to its ``file_key`` and pass the other columns through.

    Spark's built-in sinks generate their own file names, so executors write these files directly. Writes are
    lazy and run when the returned DataFrame is evaluated. Task retries write the same bytes to the same keys.
    With ``report_errors``, a failed write sets ``write_error`` instead of failing the job.
    """
    write_partition = partial(
        _write_batches, folders.qualify_path(files.sparkSession, folder), report_errors
    )
    output_template = files.drop("content").withColumn(
        "write_error", F.lit(None).cast("string")
    )
    return files.mapInArrow(write_partition, output_template.schema)


def publish_export(
    warehouse: Warehouse,
    manifest: Table,
    files: DataFrame,
    folder: str,
    replace_where: Column,
) -> None:
    """Write the export's ``files`` and record each one with its ``row_count`` in the ``manifest`` table.

    ``replace_where`` selects the existing entries that this export supersedes. Any of those files missing
    from the new export are truncated, so no duplicate or stale rows remain in the folder.
    """
    previous_files = (
        warehouse.read(manifest).where(replace_where & (F.col("row_count") > 0))
        if warehouse.exists(manifest)
        else None
    )
    written_files = warehouse.upsert(
        manifest, write_text_files(files, warehouse.path(folder))
    )
    if previous_files is not None:
        stale_files = previous_files.join(
            written_files, "file_key", "left_anti"
        ).withColumns({"row_count": F.lit(0), "content": F.lit("")})
        warehouse.upsert(
            manifest, write_text_files(stale_files, warehouse.path(folder))
        )
