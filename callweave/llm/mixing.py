"""Interleaving sources in target proportions by proportionate-fair (Pfair) scheduling. Built-in functions only.

The mixture is a sequence of slots that hold one block of documents each. For a source of weight ``w``,
block ``k`` (from 0) is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``.
Every slot takes the released block with the earliest deadline. After any number ``t`` of slots, each
source has then given ``w * t`` blocks, give or take less than one.

With whole-number weights the schedule repeats after their sum. One period follows from the weights
alone. It can be as long as the corpus, so it is worked out in segments, side by side, and every
document finds its slot from it by a join and arithmetic. Weights are a table, of any number of sources.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.llm.frames import join_results, create_literal_df
from callweave.operators.scaling import broadcast_if_small, numbered
from callweave.sources.folders import materialize

_SLOTS_PER_SEGMENT = 256
_BLOCKS_PER_ROW = 4096


@dataclass(frozen=True)
class Weights:
    """Whole-number target weights by source; None names the null source. All ``others`` count as one source."""

    named: Mapping[str | None, int]
    others: int = 0

    def reduced(self) -> list[int]:
        """The weights in lowest terms, that of the others last."""
        weights = [*self.named.values(), self.others]
        if min(weights) < 0 or not any(weights):
            raise ValueError("Weights must not be negative, and one must be positive.")
        divisor = math.gcd(*weights)
        return [weight // divisor for weight in weights]


def compute_capped_weights(documents: DataFrame, cap: float | None = 2.0) -> DataFrame:
    """Each ``source`` with its number of documents as its ``weight``, but at most ``cap`` times their mean.

    The weights are exact counts, so in blocks of one document every source within the cap is selected whole.
    """
    sizes = materialize(documents.groupBy("source").agg(F.count("*").alias("weight")))
    if cap is None:
        return sizes
    most = sizes.agg(F.ceil(cap * F.sum("weight") / F.count("*"))).scalar()
    return sizes.withColumn("weight", F.least("weight", most))


def _multiply_divide(
    value: str | int, times: str | int, over: str | int, round_up: bool = False
) -> Column:
    """``value * times / over`` as a whole number, exact even if the product exceeds 64 bits."""
    spare = f"{over} - 1" if round_up else "0"
    return F.expr(f"(cast({value} as decimal(19, 0)) * {times} + {spare}) div {over}")


def _with_row_number(rows: DataFrame, order: list, name: str) -> DataFrame:
    """All ``rows`` numbered from 1."""
    return numbered(rows.withColumn("all", F.lit(0)), ["all"], order, name).drop("all")


def _get_released_blocks(
    streams: DataFrame, period: int, slots: int, length: int
) -> DataFrame:
    """Each block of the first ``slots``, with the ``start`` of the segment of ``length`` in which it is released.

    Blocks join a queue in the order of their ``arrival``, and one leaves it in every slot. So its length is known
    without knowing who is in it. ``room`` is the least length from a block's arrival to the end of its segment.
    """
    blocks = (
        streams.withColumn(
            "last", _multiply_divide(slots, "weight", period, round_up=True) - 1
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_BLOCKS_PER_ROW)))
        )
        .repartition(
            streams.sparkSession.sparkContext.defaultParallelism, "stream", "first"
        )
        .withColumn(
            "turn",
            F.explode(
                F.sequence(
                    "first", F.least("last", F.col("first") + _BLOCKS_PER_ROW - 1)
                )
            ),
        )
        .withColumn("release", _multiply_divide("turn", period, "weight"))
        .select(
            "stream",
            "turn",
            "release",
            _multiply_divide("turn + 1", period, "weight", round_up=True).alias(
                "deadline"
            ),
        )
    )
    backwards = Window.partitionBy("start").orderBy(F.desc("arrival"))
    stop = F.least(F.col("start") + length, F.lit(slots))
    return (
        _with_row_number(blocks, ["release", "stream"], "arrival")
        .withColumn("start", F.col("release") - F.col("release") % length)
        .withColumn(
            "queued",
            F.col("arrival") - F.coalesce(F.lag("release").over(backwards), stop),
        )
        .withColumn("room", F.min("queued").over(backwards))
        .select(
            "start",
            "arrival",
            "room",
            F.struct("deadline", "stream", "turn", "release").alias("block"),
        )
    )


def _simulate_queue(events: DataFrame, most_blocks: int) -> DataFrame:
    """Each ``block`` with the time at which it is ``served``, if at all, from the queue of its ``start``.

    At its ``time``, an event with a block adds it, and one without serves the most urgent. The more urgent half of
    the blocks takes every service that finds one of them waiting, which a running sum tells, and leaves the rest
    to the other half. Halving again and again pairs them all in ``n log n``, without a queue.
    """
    urgency = (
        F.row_number().over(
            Window.partitionBy("start").orderBy(F.asc_nulls_last("block"))
        )
        - 1
    )
    rows = events.withColumns(
        {"urgency": F.when(F.isnotnull("block"), urgency), "half": F.lit(0)}
    )
    in_time = Window.partitionBy("start", "half").orderBy(
        "time", F.asc_nulls_last("urgency")
    )
    so_far, before = (
        in_time.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1)
    )
    for bit in reversed(range(most_blocks.bit_length())):
        is_less_urgent = F.getbit("urgency", F.lit(bit))
        finds_none = F.col("balance") < F.least(F.min("balance").over(before), F.lit(0))
        rows = rows.withColumn(
            "balance", F.sum(F.coalesce(1 - is_less_urgent, F.lit(-1))).over(so_far)
        )
        rows = rows.withColumn(
            "half",
            2 * F.col("half") + F.coalesce(is_less_urgent, finds_none.cast("int")),
        )
    served = F.max(F.when(F.isnull("block"), F.col("time"))).over(
        Window.partitionBy("start", "half")
    )
    return rows.select("start", "block", served.alias("served")).where(
        "block is not null"
    )


def _get_pending_blocks(
    released: DataFrame, slots: int, length: int, stream_count: int
) -> DataFrame:
    """Each ``block`` that is still waiting at the ``start`` of a segment.

    Only one block per stream can be released and not yet due. Of those that came up to any one of them, no more
    are left than the queue has had room for ever since, and they are the least urgent.
    """
    # The queue is shortest just before an arrival or at the end of a segment.
    shortest = released.groupBy("start").agg(
        F.expr("min(least(room, arrival - 1 - block.release)) as shortest")
    )
    since_arrival = Window.partitionBy("arrival").orderBy("start")
    in_order = Window.partitionBy("start").orderBy("time")
    still_open = (
        released.withColumn(
            "last_start", F.least("block.deadline", F.lit(slots)) - length - 1
        )
        .where("last_start >= start")
        .withColumn(
            "start", F.explode(F.sequence("start", "last_start", F.lit(length)))
        )
        .join(shortest, "start", "left")
        .withColumn(
            "room",
            F.min(F.expr("if(block.release >= start, room, shortest)")).over(
                since_arrival
            ),
        )
        .withColumns({"start": F.col("start") + length, "time": F.col("arrival")})
        .withColumn("excess", F.row_number().over(in_order) - F.col("room"))
        .withColumn(
            "gone",
            F.max("excess").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    "if(excess > greatest(gone, 0), array(block, null), array(block))"
                )
            ),
        )
    )
    return (
        _simulate_queue(still_open.select("start", "time", "block"), stream_count)
        .where("served is null")
        .drop("served")
    )


def build_schedule(
    streams: DataFrame,
    slots: int | None = None,
    segment_slots: int = _SLOTS_PER_SEGMENT,
) -> DataFrame:
    """The ``deadline``, ``stream``, ``turn`` and ``release`` in each ``slot`` of a period, or of its first ``slots``.

    ``streams`` are rows of ``stream`` and ``weight``. Equal deadlines go to the earlier stream. The result does not
    depend on ``segment_slots``.
    """
    active = streams.where("weight > 0").select("stream", "weight")
    stream_count, period = active.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))
    ).first()
    slots = min(period, slots or period)
    # With a slot per stream, every whole segment sees a release and carries over no more blocks than it has slots.
    length = max(segment_slots, stream_count)
    released = materialize(_get_released_blocks(active, period, slots, length))
    blocks = released.select("start", "block").union(
        _get_pending_blocks(released, slots, length, stream_count)
    )
    services = streams.sparkSession.range(slots).selectExpr(
        f"id - id % {length} as start", "id as time"
    )
    events = blocks.withColumn("time", F.col("block.release")).unionByName(
        services, allowMissingColumns=True
    )
    return (
        _simulate_queue(events, length + stream_count)
        .where("served is not null")
        .selectExpr("block.*", "served as slot")
    )


def _assign_source_streams(
    documents: DataFrame, weights: Weights | DataFrame
) -> DataFrame:
    """Each ``source`` that has documents, with their ``count``, its ``stream`` and that one's ``weight``."""
    sizes = documents.groupBy("source").count()
    if isinstance(weights, DataFrame):
        given = weights.groupBy("source").agg(
            F.sum("weight").cast("bigint").alias("weight")
        )
        weighed = materialize(join_results(sizes, given, source=F.col("source")))
        return _with_row_number(weighed, [F.asc_nulls_last("source")], "stream")
    *own, others = weights.reduced()
    rows = [
        {"source": source, "stream": at, "weight": own[at]}
        for at, source in enumerate(weights.named)
    ]
    named = create_literal_df(
        documents.sparkSession, rows, "source string, stream bigint, weight bigint"
    )
    return join_results(sizes, named, source=F.col("source")).fillna(
        {"stream": len(own), "weight": others}
    )


def _number_stream_documents(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Each whole ``document`` with its stream's columns and its ``number`` there, from 0 in a random order.

    The draws of a stream of ``size`` rows are cut into ``sqrt(size)`` ranges that are numbered apart.
    """
    lane = F.floor((F.col("draw") / 2.0**64 + 0.5) * F.ceil(F.sqrt("size")))
    laned = documents.join(
        broadcast_if_small(sources), F.expr("document.source <=> source")
    ).withColumn("lane", lane)
    before = F.sum("count").over(Window.partitionBy("stream").orderBy("lane")) - F.col(
        "count"
    )
    lanes = materialize(
        laned.groupBy("stream", "lane")
        .count()
        .select("stream", "lane", before.alias("before"))
    )
    in_lane = F.row_number().over(
        Window.partitionBy("stream", "lane").orderBy(
            "draw", F.xxhash64("document.text")
        )
    )
    return laned.join(lanes, ["stream", "lane"]).withColumn(
        "number", F.col("before") + in_lane - 1
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with their ``block``, its ``release``, ``deadline`` and ``slot``, ``position`` and ``selected``.

    ``weights`` may be rows of ``source`` and ``weight``. Each source is shuffled by a hash of ``doc_id`` and cut into
    blocks of ``block_size`` documents, of which the last may be short. The mixture ends at the first slot whose
    source has no block left, and the documents before it are ``selected``; sort them by ``position`` to read it. No
    document is used twice. The others have the places that they would get, or nulls if their source has no
    positive weight or their turn comes later in the period than the corpus is long.

    Sources without documents are left out of the schedule. Texts that are null, empty or very long, null ids and
    repeated rows are documents like any other, and an empty table stays empty.
    """
    sources = materialize(
        _assign_source_streams(documents, weights).withColumn(
            "weight", F.expr("if(weight > 0, weight, null)")
        )
    )
    streams = materialize(
        sources.groupBy("stream", "weight").agg(F.sum("count").alias("size"))
    )
    period, total = (
        value or 0 for value in streams.agg(F.sum("weight"), F.sum("size")).first()
    )
    # No mixture has more slots than there are documents, however long the period is.
    slots = materialize(build_schedule(streams, total + 1))

    def placed(rows: DataFrame, block: str) -> DataFrame:
        turned = rows.withColumn("block", F.expr(block)).withColumn(
            "turn", F.col("block") % F.col("weight")
        )
        times = {
            name: F.expr(f"(block div weight) * {period} + {name}")
            for name in ("release", "deadline", "slot")
        }
        return turned.join(slots, ["stream", "turn"], "left").withColumns(times)

    end = (
        placed(streams, f"(size + {block_size - 1}) div {block_size}")
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    drawn = documents.select(
        F.struct("*").alias("document"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    )
    rows = _number_stream_documents(
        drawn, sources.select("source", "stream").join(streams, "stream")
    )
    rows = placed(rows, f"if(weight is null, null, number div {block_size})")
    added = {
        **{name: F.col(name) for name in ("block", "release", "deadline", "slot")},
        "position": F.col("slot") * block_size + F.col("number") % block_size,
        "selected": F.coalesce(F.col("slot") < end, F.lit(False)),
    }
    kept = [
        F.col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added
    ]
    return rows.select(*kept, *(value.alias(name) for name, value in added.items()))
