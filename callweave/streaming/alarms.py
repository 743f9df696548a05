"""State store timers for detecting timeouts when no input arrives.

A second source acts as the clock, emitting one tick per micro-batch. Only these ticks advance the watermark, so
timers fire on an idle stream, no data is dropped as late, and a replay at a fixed time is deterministic.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callweave.functions import times
from callweave.functions.columns import fill_null

_NO_DEADLINE = 2**63 - 1


def _update_timer_state(
    names: list[str], key: tuple, settings: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    latest = [tuple(state.get)] if state.exists else []
    for batch in () if state.hasTimedOut else settings:
        latest = [
            max(
                [
                    *latest,
                    *zip(batch["version"].tolist(), batch["due"].tolist(), strict=True),
                ]
            )
        ]
    version, due_micros = latest[0]
    due_millis = -(-due_micros // 1000)
    is_due = due_millis <= state.getCurrentWatermarkMs()
    if is_due or due_micros == _NO_DEADLINE:
        state.remove()
    else:
        state.update((version, due_micros))
        # A timeout fires only once the watermark is strictly past it, so set it 1 ms early.
        state.setTimeoutTimestamp(max(due_millis - 1, 1))
    yield pd.DataFrame([(*key, due_micros, is_due)], columns=names)


def track_timers(
    settings: DataFrame, key: list[str], as_of: times.TimestampLike
) -> DataFrame:
    """Emit a row with ``due_at`` and ``is_due`` whenever a key's timer is updated, and again when it fires.

    Each row of the ``settings`` stream sets the timer for its ``key`` to ``due_at``, or clears it if that is null;
    the highest ``version`` takes precedence. Only pending timers are kept in state. The clock is fixed at ``as_of``,
    or follows the current time if that is ``now``, and never moves backwards.
    """
    # A plain literal would be optimized away in empty batches, along with the watermark.
    clock = F.when(
        F.col("value") >= 0,
        F.current_timestamp() if as_of == "now" else times.timestamp_literal(as_of),
    )
    ticks = settings.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    updates = settings.select(
        *key, fill_null(F.unix_micros("due_at"), _NO_DEADLINE).alias("due"), "version"
    )
    output_schema = (
        updates.drop("version").withColumn("is_due", F.lit(None).cast("boolean")).schema
    )
    return (
        updates.unionByName(
            ticks.select(clock.alias("clock")), allowMissingColumns=True
        )
        .withWatermark("clock", "0 seconds")
        .where("clock is null")
        .groupBy(*key)
        .applyInPandasWithState(
            partial(_update_timer_state, output_schema.names),
            output_schema,
            "version bigint, due bigint",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            *key,
            F.timestamp_micros(F.nullif("due", F.lit(_NO_DEADLINE))).alias("due_at"),
            "is_due"
        )
    )
