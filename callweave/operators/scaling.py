"""DataFrame utilities that preserve parallelism when keys are skewed.

A tenant, campaign or agent can be arbitrarily large, so no window here is partitioned by one
unless the rows were first reduced to a bounded number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, fill_null
from callweave.functions.times import MICROS_PER_SECOND
from callweave.sources.folders import materialize, estimate_source_bytes

# Running totals are computed per time slice; a key has about 100,000 slices per year.
TIME_SLICE_MICROS = 300 * MICROS_PER_SECOND
ID_BUCKETS = 4096
# Generated IDs start far above the platform's IDs to avoid collisions with rows it exports later.
GENERATED_ID_BASE = 2**48
# Streaming IDs start higher still, with a separate range reserved for each micro-batch.
STREAM_ID_FLOOR, IDS_PER_BATCH = 2**62, 2**34
# A filter predicate is not worth building once it reaches this many ranges.
_MOST_RANGES, _RANGE_BITS = 128, 16


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions such as JSON parsing once per row.

    The optimizer pushes a downstream filter or join condition below a projection by inlining the
    expression at every reference. Wrapping the columns in a generator prevents this.
    """
    computed_df = rows.withColumns(columns)
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return computed_df.select(*passthrough_cols, F.inline(F.array(F.struct(*columns))))


def broadcast_if_small(
    rows: DataFrame, threshold_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a dimension table if its total source file size is within the threshold.

    The threshold defaults to the session's; larger tables use a shuffle join. Without the hint, Spark
    overestimates the size of a joined or parsed dimension and may broadcast the runs instead.
    """
    if threshold_bytes is None:
        threshold_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return F.broadcast(rows) if estimate_source_bytes(rows) <= threshold_bytes else rows


def join_skewed_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by ``keys``, which may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but an aggregate is already partitioned by its keys. An extra join key forces it to be reshuffled.
    This costs nothing when the aggregate is small enough for Spark to broadcast.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = rows.withColumn("_spread", key_hash).join(
        agg_df.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined_df.drop("_spread")


def build_id_range_filter(rows: DataFrame, id_col: str) -> Column:
    """Build a range predicate covering the IDs in ``rows``, enabling file skipping via Parquet statistics.

    IDs queried together were usually assigned together, and an outlier adds only one extra range.
    """
    id_buckets = rows.select(id_col).dropna().groupBy(F.shiftright(id_col, _RANGE_BITS))
    ranges = (
        id_buckets.agg(F.min(id_col).alias("low"), F.max(id_col))
        .orderBy("low")
        .take(_MOST_RANGES)
    )
    if len(ranges) == _MOST_RANGES:
        return F.lit(True)
    return F.expr(
        " or ".join(
            f"{id_col} >= {low}L and {id_col} <= {high}L" for _, low, high in ranges
        )
        or "false"
    )


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Filter ``rows`` to the IDs in the materialized table ``ids_df``, skipping files that cannot contain them."""
    return (
        rows.where(build_id_range_filter(ids_df, id_col))
        .join(ids_df.select(id_col), id_col, "left_semi")
        .select(rows.columns)
    )


def top_per_group(
    rows: DataFrame, groups: list[str], order: list[ColumnOrName], k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in the column ``name``.

    Spark applies the limit in each task before the shuffle, so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= k)


def range_partition(rows: DataFrame, order: list[ColumnOrName]) -> DataFrame:
    """Sort ``rows`` into balanced range partitions, adding a partition ID ``_range`` and a row ID ``_serial``.

    ``_serial`` is consecutive within a partition. Spark samples the partition boundaries, so the
    result is materialized to keep them consistent for all consumers.
    """
    return materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def numbered(
    rows: DataFrame,
    groups: list[str],
    order: list[ColumnOrName],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within groups of any size. Requires non-null group keys and no ties in ``order``.

    Rows are range-partitioned, so a large group spans many tasks. The row number is the row's
    position in its group within the partition plus the group's row count in preceding partitions.
    """
    partitioned_df = range_partition(rows, [*groups, *order])
    stats_df = partitioned_df.groupBy(*groups, "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*groups).orderBy("_range")
    ) - F.col("size")
    offsets_df = stats_df.select(
        *groups, "_range", (preceding_count - F.col("first") + 1).alias("_offset")
    )
    return (
        partitioned_df.join(offsets_df, [*groups, "_range"])
        .withColumn(name, F.col("_serial") + F.col("_offset"))
        .drop("_range", "_serial", "_offset")
    )


def compute_running_totals(
    deltas_df: DataFrame, keys: list[str], order: list[str], value_cols: list[str]
) -> DataFrame:
    """Compute inclusive cumulative sums of ``value_cols``, with one row per key and distinct ``order`` value.

    The first ``order`` column must be a time in microseconds. Each key's rows are split into time slices
    that are summed independently; only the slice totals, one row each, go through a per-key window.
    """
    sum_exprs = [F.sum(c).alias(c) for c in value_cols]
    agg_df = deltas_df.groupBy(*keys, *order).agg(*sum_exprs)
    agg_df = agg_df.withColumn("_slice", F.floor(F.col(order[0]) / TIME_SLICE_MICROS))

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        agg_df.groupBy(*keys, "_slice")
        .agg(*sum_exprs)
        .select(
            *keys,
            "_slice",
            *(
                (F.sum(c).over(key_window) - F.col(c)).alias(f"_before_{c}")
                for c in value_cols
            ),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return agg_df.join(offsets_df, [*keys, "_slice"]).select(
        *keys,
        *order,
        *(
            (F.col(f"_before_{c}") + F.sum(c).over(slice_window)).alias(c)
            for c in value_cols
        ),
    )


def _with_ids_after(
    rows: DataFrame, name: str, natural_key: list[str], max_id: Column
) -> DataFrame:
    """Assign IDs above ``max_id`` by hashing rows into buckets that are numbered independently.

    The IDs are nearly contiguous, need no global sort and are deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return rows.withColumn(name, row_index * ID_BUCKETS + bucket).withColumn(
        name, max_id + F.col(name) + 1
    )


def with_new_ids(
    rows: DataFrame, name: str, natural_key: list[str], existing_df: DataFrame
) -> DataFrame:
    """Add unique IDs in the column ``name`` that do not collide with those in ``existing_df``."""
    generated_df = existing_df.where(
        F.col(name).between(GENERATED_ID_BASE, STREAM_ID_FLOOR)
    )
    return _with_ids_after(
        rows,
        name,
        natural_key,
        generated_df.agg(fill_null(F.max(name), GENERATED_ID_BASE)).scalar(),
    )


def with_batch_ids(
    rows: DataFrame, name: str, natural_key: list[str], batch_id: int
) -> DataFrame:
    """Add unique IDs to a micro-batch without scanning existing IDs. Assumes only one stream writes to the table."""
    return _with_ids_after(
        rows, name, natural_key, F.lit(STREAM_ID_FLOOR + batch_id * IDS_PER_BATCH)
    )
