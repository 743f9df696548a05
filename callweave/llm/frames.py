"""Helpers that isolate operators' temporary columns and tables from the caller's data."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import session
from callweave.sources import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(df: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Add the non-key columns of ``results`` to ``df`` with a null-safe left join.

    ``keys`` maps each join column of ``results`` to an expression on ``df``. ``results`` must be unique on ``keys``.
    """
    key_col = get_unique_column_name(df, "wanted")
    result_col = get_unique_column_name(df, "found")
    keyed_df = df.withColumn(
        key_col, F.struct(*(value.alias(name) for name, value in keys.items()))
    )
    join_conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(result_col)[name]) for name in keys
    ]
    joined_df = keyed_df.join(
        results.select(F.struct("*").alias(result_col)), join_conditions, "left"
    )
    new_columns = {
        name: F.col(result_col)[name] for name in results.columns if name not in keys
    }
    return joined_df.withColumns(new_columns).drop(key_col, result_col)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Scope a multi-step job, deleting shuffle files after each step and scratch tables on exit."""
    with folders.scratch_scope(session.configure(spark)), _enable_shuffle_cleanup(
        spark
    ):
        yield


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant for iterative jobs that deletes the previous table after each write."""
    scratch_paths = []

    def materialize_next(df: DataFrame) -> DataFrame:
        scratch_paths.append(folders.create_scratch_folder(spark))
        df.write.parquet(f"{scratch_paths[-1]}/rows")
        if len(scratch_paths) > 1:
            folders.delete_scratch_folder(spark, scratch_paths.pop(0))
        return spark.read.schema(df.schema).parquet(f"{scratch_paths[-1]}/rows")

    return materialize_next


def stored(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``work(df, ...)`` to run eagerly in a ``working_space``, keeping only its result in shared storage."""

    @wraps(work)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = f"{folders.create_scratch_folder(spark)}/rows"
        with working_space(spark):
            result_df = work(df, *args, **kwargs)
            result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    return wrapper
