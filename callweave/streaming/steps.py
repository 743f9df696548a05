"""Streaming jobs as short query chains whose results are independent of arrival order, duplicates and restarts.

Rows may arrive arbitrarily late, so no watermark is used to drop them. Job state, such as previously seen IDs and
running totals, is kept in Spark's RocksDB state store. Each micro-batch emits only the keys it updated and a sink
appends them, so write volume scales with the batch size rather than the full history.

Typically, the first step deduplicates rows, looks up their owners in the latest export, and appends them to a
log; a second step streams from that log and aggregates. Spark replays an interrupted batch with the same batch
ID, so the replay completes the same load without writing duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callweave import views
from callweave.operators.scaling import build_id_range_filter
from callweave.sources.folders import materialize, scratch_scope
from callweave.sources.tables import Table
from callweave.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingStep:
    """A query checkpointed under ``name``, whose updated ``rows`` are appended to a table or passed to a callback."""

    name: str
    rows: DataFrame
    sink: Table | Callable[[Warehouse, DataFrame], object]


def read_pruned_runs(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Read the runs referenced by ``df``, pruning files by ID range. The result may include a few other runs."""
    return warehouse.read(views.runs).where(build_id_range_filter(df, "run_id"))


def _start_query(
    warehouse: Warehouse, step: StreamingStep, every: str | None
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            if isinstance(step.sink, Table):
                warehouse.for_load(batch_id).append(step.sink, batch_df)
            else:
                # Materialize so that state is updated only once, even if the sink reads the batch multiple times.
                step.sink(warehouse.for_load(batch_id), materialize(batch_df))

    return (
        step.rows.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.path(f"checkpoints/{step.name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def run(warehouse: Warehouse, *steps: StreamingStep, every: str | None) -> None:
    """Run the steps sequentially on available data or, given a trigger interval, concurrently until one stops."""
    queries = []
    try:
        for step in steps:
            queries.append(_start_query(warehouse, step, every))
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
