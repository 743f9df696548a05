"""Process many requests against a collection that is too large for a single task.

Within each group, such as one tenant's knowledge base, items are hashed into shards and requests into
buckets. Each (bucket, shard) pair forms a tile of bounded size that returns only its top results per
request. This splits a large group into balanced tasks without materializing the request-item cross join.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.sources.folders import materialize


@dataclass(frozen=True)
class TileInput:
    """One input to tiling (requests or items): its DataFrame, hash key columns and target rows per tile."""

    rows: DataFrame
    key: list[str]
    per_tile: int


def _compute_tile_layout(
    requests: TileInput, items: TileInput, group_keys: list[str]
) -> DataFrame:
    """Compute request bucket (``_lanes``) and item shard (``_shards``) counts for groups present in both inputs."""

    def count_buckets(is_item: bool, per_tile: int) -> Column:
        return F.ceil(F.count_if(F.col("is_item") == is_item) / per_tile).cast("int")

    return materialize(
        requests.rows.select(*group_keys, F.lit(False).alias("is_item"))
        .union(items.rows.select(*group_keys, F.lit(True)))
        .groupBy(*group_keys)
        .agg(
            count_buckets(False, requests.per_tile).alias("_lanes"),
            count_buckets(True, items.per_tile).alias("_shards"),
        )
        .where("_lanes > 0 and _shards > 0")
    )


def _hash_bucket(num_buckets_col: str, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.col(num_buckets_col)).cast("int")


def _all_buckets(num_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_buckets_col) - 1)


def map_tiles(
    requests: TileInput,
    items: TileInput,
    group_keys: list[str],
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    only_keys: str | None = None,
) -> DataFrame:
    """Apply ``tile_func(requests, items)`` to every tile that has both, and return the combined rows.

    ``only_keys`` names a request column containing an array of item keys. When that array is not null,
    the request is routed only to the shards containing those keys.
    """
    layout = _compute_tile_layout(requests, items, group_keys)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def group_by_tile(side: TileInput, buckets: Column, shards: Column) -> GroupedData:
        tiled_df = (
            side.rows.join(layout, group_keys)
            .withColumn("_lane", F.explode(buckets))
            .withColumn("_shard", F.explode(shards))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        columns = (
            F.col(name).alias(name) for name in (*side.rows.columns, "_lane", "_shard")
        )
        return tiled_df.select(*columns).groupBy(*group_keys, "_lane", "_shard")

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty_table
        return (
            tile_func(left, right)
            .select(empty_table.column_names)
            .cast(empty_table.schema)
        )

    shard_ids = _all_buckets("_shards")
    if only_keys:
        shard_ids = F.coalesce(
            F.array_distinct(
                F.transform(only_keys, lambda key: _hash_bucket("_shards", key))
            ),
            shard_ids,
        )
    grouped_requests = group_by_tile(
        requests, F.array(_hash_bucket("_lanes", *requests.key)), shard_ids
    )
    grouped_items = group_by_tile(
        items, _all_buckets("_lanes"), F.array(_hash_bucket("_shards", *items.key))
    )
    return grouped_requests.cogroup(grouped_items).applyInArrow(process_tile, schema)
