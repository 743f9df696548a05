"""Window calculations over ordered groups, including groups too large for a single task."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, fill_null
from callweave.operators.scaling import range_partition, join_skewed_aggregate


def _last_non_null(value: ColumnOrName) -> Column:
    return F.last(value, ignorenulls=True)


def _cumulative_window(
    frame_end: int, keys: list[str], order: list[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


@dataclass(frozen=True)
class Sequences:
    """Window operations partitioned by ``keys``. Each adds one column ``name``; ``order`` must have no ties.

    Groups known to be small use regular windows, which all share one shuffle. If ``may_be_long``
    is set, the rows are range-partitioned instead. Each partition is processed independently,
    then combined with the aggregate of the group's preceding partitions.
    """

    keys: list[str]
    may_be_long: bool

    def within(self, *keys: str) -> "Sequences":
        """Return a copy that also groups by ``keys``, which must be non-null columns."""
        return replace(self, keys=[*self.keys, *keys])

    def count(
        self, df: DataFrame, name: str, condition: Column, order: list[ColumnOrName]
    ) -> DataFrame:
        """Add a running count of rows matching ``condition``, including the current row."""
        indicator = fill_null(condition, False).cast("bigint")
        return self._running(
            df,
            name,
            indicator,
            order,
            0,
            F.sum,
            lambda local, prefix: local + fill_null(prefix, 0),
        )

    def number(self, df: DataFrame, name: str, order: list[ColumnOrName]) -> DataFrame:
        """Add a 0-based row number within each group."""
        return self.count(df, name, F.lit(True), order).withColumn(
            name, (F.col(name) - 1).cast("int")
        )

    def latest(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        order: list[ColumnOrName],
        before: bool = False,
    ) -> DataFrame:
        """Forward-fill the last non-null ``value``, excluding the current row if ``before`` is set."""
        return self._running(
            df, name, value, order, -1 if before else 0, _last_non_null, F.coalesce
        )

    def overall(self, df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
        """Add ``agg_expr``, a single aggregate function, evaluated over each row's entire group."""
        if self.may_be_long:
            return join_skewed_aggregate(
                df, df.groupBy(*self.keys).agg(agg_expr.alias(name)), self.keys
            )
        return df.withColumn(name, agg_expr.over(Window.partitionBy(*self.keys)))

    def _running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        order: list[ColumnOrName],
        frame_end: int,
        agg_func: Callable[[ColumnOrName], Column],
        merge_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if not self.may_be_long:
            return df.withColumn(
                name,
                agg_func(value).over(_cumulative_window(frame_end, self.keys, order)),
            )
        partitioned_df = range_partition(df, [*self.keys, *order])
        range_keys = [*self.keys, "_range"]
        prefix_df = (
            partitioned_df.withColumn(
                "_so_far",
                agg_func(value).over(_cumulative_window(0, range_keys, ["_serial"])),
            )
            .groupBy(*range_keys)
            .agg(F.max_by("_so_far", "_serial").alias("_whole"))
            .select(
                *range_keys,
                agg_func("_whole")
                .over(_cumulative_window(-1, self.keys, ["_range"]))
                .alias("_carried")
            )
        )
        local_agg = agg_func(value).over(
            _cumulative_window(frame_end, range_keys, ["_serial"])
        )
        return (
            partitioned_df.join(prefix_df, range_keys)
            .withColumn(name, merge_func(local_agg, F.col("_carried")))
            .drop("_range", "_serial", "_carried")
        )
