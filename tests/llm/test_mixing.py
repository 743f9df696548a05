"""Tests for the fairness of schedules and the source mixtures built from them."""

import heapq
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callweave.llm.mixing import (
    Weights,
    compute_capped_weights,
    mix_sources,
    build_schedule,
)
from tests.compare import collect_tuples
from tests.llm import corpus


def _largest_deviation(source_order, weights):
    slot_counts = Counter()
    total_weight = sum(weights.values())
    max_deviation = 0
    for n_slots, source in enumerate(source_order, 1):
        slot_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(slot_counts[key] - Fraction(weights[key] * n_slots, total_weight))
                for key in weights
            ),
        )
    return max_deviation


def _schedule_naive(weights):
    period = sum(weights)
    blocks_by_release = defaultdict(list)
    ready_queue = []
    for stream, weight in enumerate(weights):
        for block_index in range(weight):
            release = block_index * period // weight
            blocks_by_release[release].append(
                (-(-(block_index + 1) * period // weight), stream, block_index, release)
            )
    for slot in range(period):
        for block in blocks_by_release[slot]:
            heapq.heappush(ready_queue, block)
        yield *heapq.heappop(ready_queue), slot


def _collect_schedule_period(spark, weights, segment_slots):
    streams_df = spark.range(1).select(
        F.posexplode(F.lit(weights).cast("array<bigint>")).alias("stream", "weight")
    )
    return sorted(
        build_schedule(streams_df, None, segment_slots).collect(),
        key=lambda row: row["slot"],
    )


def test_schedule_respects_windows_and_deviates_less_than_one_block(spark):
    cases = []

    @settings(database=None)
    @given(st.lists(st.integers(0, 60), min_size=1, max_size=9), st.integers(1, 40))
    def collect_cases(weights, segment_slots):
        cases.append((weights, segment_slots))

    collect_cases()
    # Run cases concurrently: small schedules spend most of their time in single-threaded query planning.
    with ThreadPoolExecutor(6) as pool:
        periods = pool.map(lambda case: _collect_schedule_period(spark, *case), cases)
    for (weights, _), period in zip(cases, periods, strict=True):
        assert period == list(_schedule_naive(weights))
        assert len(period) == sum(weights)
        assert all(row["release"] <= row["slot"] < row["deadline"] for row in period)
        assert (
            _largest_deviation(
                [row["stream"] for row in period], dict(enumerate(weights))
            )
            < 1
        )


@pytest.mark.parametrize("segment_slots", [1, 1024])
def test_long_period_with_skewed_weights_matches_naive_schedule(spark, segment_slots):
    rng = random.Random(segment_slots)
    weights = [20_011, 1, 1, 2, *(int(2 ** rng.uniform(0, 11)) for _ in range(40))]
    assert _collect_schedule_period(spark, weights, segment_slots) == list(
        _schedule_naive(weights)
    )


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    sources = (
        ["web"] * 900 + ["books"] * 200 + [None] * 150 + ["a", "b"] * 23 + ["spam"] * 5
    )
    docs_df = corpus.documents(spark, [None] * len(sources), sources=sources)
    weights = Weights(
        {"web": 14, "books": 4, None: 2, "spam": 0, "absent": 6}, others=2
    )
    result_df = mix_sources(
        corpus.with_conflicting_columns(docs_df, "slot"), weights, block_size=4
    )
    columns = (
        "position",
        "slot",
        "release",
        "deadline",
        "source",
        "selected",
        "doc_id",
    )
    scheduled_rows = sorted(
        collect_tuples(result_df.where("slot is not null"), *columns)
    )

    assert len({row[0] for row in scheduled_rows}) == len(sources) - 5
    assert all(
        release <= slot < deadline for _, slot, release, deadline, *_ in scheduled_rows
    )
    source_by_slot = {
        slot: "a" if source == "b" else source
        for _, slot, _, _, source, selected, _ in scheduled_rows
        if selected
    }
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert Counter(source_by_slot.values())["a"] == 12
    assert (
        _largest_deviation(
            source_by_slot.values(), {"web": 7, "books": 2, None: 1, "a": 1}
        )
        < 1
    )
    assert (
        collect_tuples(result_df.where("slot is null"), "source", "selected")
        == [("spam", False)] * 5
    )
    assert corpus.preserves_conflicting_columns(result_df)

    repartitioned_result_df = mix_sources(docs_df.repartition(7), weights, block_size=4)
    assert (
        sorted(
            collect_tuples(repartitioned_result_df.where("slot is not null"), *columns)
        )
        == scheduled_rows
    )


def test_capped_weights_downsample_only_hot_source(spark):
    sources = ["hot"] * 700 + ["a", "b", "c", None] * 70
    docs_df = corpus.documents(
        spark, ["long " * 10**6, *[""] * 979], ids=[1] * 980, sources=sources
    )
    weights_df = compute_capped_weights(docs_df)
    assert dict(collect_tuples(weights_df)) == {
        "a": 70,
        "b": 70,
        "c": 70,
        "hot": 392,
        None: 70,
    }
    selected_counts = Counter(
        source
        for (source,) in collect_tuples(
            mix_sources(docs_df, weights_df).where("selected"), "source"
        )
    )
    # The hot source also fills the first two slots of the next period, before another source is scheduled.
    assert selected_counts == Counter(sources) - Counter(hot=700 - 394)


def test_many_small_sources_stay_within_one_block_of_target_share(spark):
    sizes = Counter(
        {"web": 20_000, "books": 13_000} | {f"site {n}": 1 + n % 5 for n in range(500)}
    )
    docs_df = corpus.documents(
        spark, [""] * sizes.total(), sources=list(sizes.elements())
    )
    slot_counts = Counter()
    for slot, source in sorted(
        collect_tuples(
            mix_sources(docs_df, compute_capped_weights(docs_df, None)),
            "slot",
            "source",
        )
    ):
        share = Fraction(sizes[source], sizes.total())
        assert share * slot - 1 < slot_counts[source] < share * (slot + 1)
        slot_counts[source] += 1
    assert slot_counts == sizes


def test_supports_period_much_longer_than_corpus(spark):
    docs_df = corpus.documents(spark, [""] * 9, sources=["a"] * 7 + ["b"] * 2)
    mixed_df = mix_sources(docs_df, Weights({"a": 10**15, "b": 1})).where("selected")
    assert sorted(collect_tuples(mixed_df, "slot", "source")) == [
        (slot, "a") for slot in range(7)
    ]


@pytest.mark.parametrize("hot", [0, 40_000])
def test_sources_within_cap_are_fully_selected_in_large_corpus(spark, hot):
    uncapped_counts = Counter(
        {f"large {n}": 5000 + n for n in range(21)} | {"small": 19, "tiny": 7, None: 1}
    )
    sources = [*uncapped_counts.elements(), *["hot"] * hot]
    docs_df = corpus.documents(spark, [""] * len(sources), sources=sources)
    weights_df = compute_capped_weights(docs_df)
    selected_rows = collect_tuples(
        mix_sources(docs_df, weights_df).where("selected"),
        "source",
        "release",
        "slot",
        "deadline",
    )
    selected_counts = Counter(source for source, *_ in selected_rows)
    assert (
        0
        <= selected_counts.pop("hot", 0)
        - dict(collect_tuples(weights_df)).get("hot", 0)
        <= 2
    )
    assert selected_counts == uncapped_counts
    assert sorted(slot for _, _, slot, _ in selected_rows) == list(
        range(len(selected_rows))
    )
    assert all(
        release <= slot < deadline for _, release, slot, deadline in selected_rows
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty_df = corpus.documents(spark, [])
    assert mix_sources(empty_df, compute_capped_weights(empty_df)).isEmpty()
    for weights in (Weights({"a": 0}), Weights({"a": -1, "b": 2})):
        with pytest.raises(ValueError, match="Weights"):
            mix_sources(empty_df, weights)
