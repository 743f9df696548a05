"""Read and write job tables, stored as plain partitioned folders.

The exported tables in ``source`` are read-only. Output tables under ``target`` are only appended to, using
Spark's built-in writer, and each write is a *load* with its own partition::

    target/run_costs/load_id=1712761200000000/
    target/callback_log/load_id=7/

The load id is the write time in microseconds for a batch job, and the micro-batch id for a stream. Any engine
can query the loads for the current rows: all rows of an ``AppendOnlyTable``, the latest load of a
``SnapshotTable``, and otherwise the latest row per key, unless it is a tombstone (``withdrawn``).
"""

import copy
import secrets
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callweave import session
from callweave.functions import times
from callweave.operators.scaling import build_id_range_filter, top_per_group
from callweave.sources import folders
from callweave.sources.results import INBOUND_RUNS
from callweave.sources.tables import (
    EVENTS,
    EXPORTED_TABLES,
    RUNS,
    AppendOnlyTable,
    SnapshotTable,
    Table,
)

EXPORT_FORMATS = ("parquet", "orc", "json")

_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_SPLIT = 12 * 1024 * 1024

View = Callable[["Warehouse"], DataFrame]


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table's schema, filling missing columns with null."""
    return df.to(StructType.fromDDL(table.schema))


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on ``join_keys``, treating nulls as equal."""
    renamed = right.select(*(F.col(name).alias(f"other_{name}") for name in join_keys))
    return left.join(
        renamed, [F.expr(f"{name} <=> other_{name}") for name in join_keys], "left_anti"
    )


def read_latest_rows(table: Table, loads: DataFrame) -> DataFrame:
    """Return the latest row per key in ``loads``. Filters on the key are still pushed down to the file scan."""
    return top_per_group(loads, table.identity, [F.desc("load_id")], 1, "_age").drop(
        "_age"
    )


class Warehouse:
    """Provides access to the exported tables in ``source`` and the output tables under ``target``.

    Without a target, writes go to a scratch folder that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = session.configure(spark)
        self.source = source
        self.load_id = None
        self._target = target
        if target is not None:
            folders.set_default_scratch_root(spark, f"{target}/_scratch")

    @property
    def target(self) -> str:
        """The root folder for all writes."""
        if self._target is None:
            self._target = folders.create_scratch_folder(self.spark)
        return self._target

    def path(self, name: str) -> str:
        """Return the path of an output under the target."""
        return f"{self.target}/{name}"

    def for_load(self, load_id: int | None = None) -> "Warehouse":
        """Return a copy that uses one load id for all writes. Repeated writes to that load add only missing rows."""
        pinned = copy.copy(self)
        pinned._target, pinned.load_id = self.target, (
            time.time_ns() // 1000 if load_id is None else load_id
        )
        return pinned

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` has been exported or written."""
        if table in EXPORTED_TABLES:
            return self._export_format(table) is not None
        return self._target is not None and folders.exists(
            self.spark, self.path(table.name)
        )

    def loads(self, table: Table) -> DataFrame:
        """Read the full history of ``table``, including ``load_id`` and the ``withdrawn`` tombstone flag."""
        schema = f"{table.schema}, withdrawn boolean, load_id bigint"
        if not self.exists(table):
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(self.path(table.name), table.file_format, schema)

    def read(self, table: Table | View) -> DataFrame:
        """Read an export as is, the current rows of an output table, or a view from ``callweave.views``."""
        if callable(table):
            return table(self)
        if table in EXPORTED_TABLES:
            return self._exported(table)
        df = self.loads(table)
        if isinstance(table, SnapshotTable) and table.partition_by:
            # One row per date, so this is small enough to broadcast.
            latest_loads = df.groupBy(table.partition_by).agg(
                F.max("load_id").alias("load_id")
            )
            df = df.join(F.broadcast(latest_loads), latest_loads.columns, "left_semi")
        elif isinstance(table, SnapshotTable):
            df = df.where(F.col("load_id") == df.agg(F.max("load_id")).scalar())
        elif not isinstance(table, AppendOnlyTable):
            df = read_latest_rows(table, df)
        return df.where("withdrawn is null").select(*table.types)

    def spread(self, table: Table | View) -> DataFrame:
        """Read ``table`` with enough parallelism for expensive per-row work, such as parsing JSON.

        A few megabytes of Parquet are read by one task but can take minutes to parse. A table too small
        to give every core a split is therefore repartitioned; the shuffle is cheap at that size.
        """
        df = self.read(table)
        return self._dealt_out(df, folders.estimate_source_bytes(df))

    def file_stamps(self, table: Table, column: str) -> DataFrame:
        """Return ``column`` for every stored row, with a ``file_stamp`` hash that changes if its file is rewritten."""
        df = self._exported(table) if table in EXPORTED_TABLES else self.loads(table)
        metadata_cols = [
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ]
        return df.select(
            column,
            F.xxhash64(*(metadata_cols if self.exists(table) else [column])).alias(
                "file_stamp"
            ),
        )

    def stream(
        self, table: Table, files_per_batch: int | None = None, spread: bool = False
    ) -> DataFrame:
        """Stream an export or an append-only table, oldest files first. ``spread`` repartitions a small export."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if table not in EXPORTED_TABLES:
            return reader.load(self.path(f"{table.name}/load_id=*"), table.file_format)
        size_bytes = folders.estimate_source_bytes(self._exported(table))
        export_format = self._export_format(table)
        # Using a glob lets the path match either a single file or a folder.
        df = reader.load(
            f"{self.source}/{{{table.name}.{export_format}}}", export_format
        )
        return self._dealt_out(df, size_bytes) if spread else df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` as a load without checking earlier loads, and return the stored rows."""
        return self._write(table, _conform_to_schema(table, df))

    def insert_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert the rows of ``df`` whose key is not yet in the table, and return the stored rows."""
        return self.append(
            table, _null_safe_anti_join(df, self.read(table), table.identity)
        )

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Append only the new or changed rows of ``df``, so reruns are idempotent. Return all input rows.

        Current rows whose key is not in ``df`` are tombstoned if they match a row of ``replacing`` on all its columns.
        """
        if not self.exists(table):
            return self.append(table, df)
        df = folders.materialize(_conform_to_schema(table, df))
        current = self.read(table)
        first_key = table.key[0]
        replacing = df.select(first_key).limit(0) if replacing is None else replacing
        if table.types[first_key] == "bigint" and first_key in replacing.columns:
            current = current.where(
                build_id_range_filter(
                    df.select(first_key).union(replacing.select(first_key)), first_key
                )
            )
        deleted = _null_safe_anti_join(
            current.join(replacing, replacing.columns, "left_semi"), df, table.identity
        )
        tombstones = deleted.select(*table.identity, F.lit(True).alias("withdrawn"))
        changes = folders.materialize(
            df.subtract(current).unionByName(tombstones, allowMissingColumns=True)
        )
        if not changes.isEmpty():
            self._write(table, changes)
        return df

    def replace(
        self, table: SnapshotTable, df: DataFrame, only: date | str | None = None
    ) -> DataFrame:
        """Replace the table with ``df`` or, if partitioned, just the dates in ``df``. Return the stored rows.

        With ``only``, just that date partition is replaced, even if it now has no rows.
        """
        partition_spec = (
            {}
            if only is None
            else {table.partition_by: F.lit(date.fromisoformat(str(only)))}
        )
        for name, value in partition_spec.items():
            df = df.where(F.col(name) == value)
        tombstone_if_empty = self.exists(table) and bool(
            partition_spec or not table.partition_by
        )
        stored = self.append(table, df)
        if tombstone_if_empty and stored.isEmpty():
            self._write(
                table,
                self.spark.range(1)
                .select(F.lit(True).alias("withdrawn"))
                .withColumns(partition_spec),
            )
        return stored

    def _export_format(self, table: Table) -> str | None:
        available = (
            fmt
            for fmt in EXPORT_FORMATS
            if folders.exists(self.spark, f"{self.source}/{table.name}.{fmt}")
        )
        return next(available, None)

    def _exported(self, table: Table) -> DataFrame:
        if not (export_format := self._export_format(table)):
            raise FileNotFoundError(
                f"{self.source} holds no {table.name} in any of the formats {EXPORT_FORMATS}."
            )
        return self.spark.read.load(
            f"{self.source}/{table.name}.{export_format}", export_format, table.schema
        )

    def _dealt_out(self, df: DataFrame, size_bytes: int) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
        if num_partitions < 2 or size_bytes >= cores * _BYTES_PER_SPLIT:
            return df
        # Hash-partition runs by id to avoid later shuffles. On a dimension, that would prevent splitting skewed keys.
        return (
            df.repartition(num_partitions, *RUNS.key)
            if df.columns == [*RUNS.types]
            else df.repartition(num_partitions)
        )

    def _write(self, table: Table, df: DataFrame) -> DataFrame:
        if table in EXPORTED_TABLES:
            raise ValueError(
                f"{table.name} is exported; jobs keep their results in tables of their own."
            )
        load_path = self.path(
            f"{table.name}/load_id={self.for_load(self.load_id).load_id}"
        )

        def read_load() -> DataFrame:
            return self.spark.read.load(
                load_path, table.file_format, table.schema
            ).select(*table.types)

        if folders.exists(self.spark, load_path) and set(table.key) <= set(df.columns):
            df = _null_safe_anti_join(df, read_load(), table.identity)
        partition_cols = [table.partition_by] if table.partition_by else []
        if partition_cols:
            # Rebalance to avoid small files while still splitting a skewed partition across several tasks.
            df = df.hint("rebalance", *partition_cols)
        if not isinstance(table, AppendOnlyTable | SnapshotTable):
            df = df.sortWithinPartitions(*partition_cols, table.key[0])
        # Use a random attempt id, or the committer would also publish output left behind by a killed application.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(load_path, table.file_format, "append", partition_cols)
        return read_load()


class RecentCallsWarehouse(Warehouse):
    """A warehouse restricted to runs created at or after ``since``, if given, and their events.

    Both filters are pushed down to the file scans, so an hourly job does not read the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        since: times.TimestampLike | None,
    ):
        super().__init__(spark, source, target)
        self._since = None if since is None else times.timestamp_literal(since)

    def read(self, table: Table | View) -> DataFrame:
        """Read ``table``, filtering runs and events to recent calls. Other tables are not filtered."""
        df = super().read(table)
        if self._since is not None and table in (RUNS, INBOUND_RUNS):
            return df.where(F.col("created_at") >= self._since)
        if self._since is not None and table == EVENTS:
            recent_runs = self.read(RUNS).union(self.read(INBOUND_RUNS))
            return df.where(F.col("received_at") >= self._since).join(
                recent_runs, "run_id", "left_semi"
            )
        return df
