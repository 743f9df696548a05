"""Tests for union-find and candidate pair generation from buckets."""

import random

from pyspark.sql import functions as F

from callweave.llm import buckets
from callweave.llm.components import union_find
from tests.compare import collect_tuples
from tests.llm.corpus import create_df

EDGE_SCHEMA = "a bigint, b bigint"


def test_union_find_uses_smallest_node_as_root_for_chains_stars_and_cycles(spark):
    shuffled = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *((n, n + 1) for n in range(40)),
        *zip(shuffled, shuffled[1:], strict=False),
        *((299, n) for n in range(200, 230)),
        *[(-5, -7), (-7, -5), (500, 500), (501, None)],
    ]
    expected = {
        **dict.fromkeys(range(1, 41), 0),
        **dict.fromkeys(range(101, 130), 100),
        -5: -7,
    }
    expected |= dict.fromkeys([*range(201, 230), 299], 200)
    forest_df = union_find(create_df(spark, edges, EDGE_SCHEMA))
    assert sorted(collect_tuples(forest_df)) == sorted(expected.items())

    merged_roots = dict(
        collect_tuples(
            union_find(create_df(spark, [(229, 40)], EDGE_SCHEMA), forest_df)
        )
    )
    assert merged_roots == expected | dict.fromkeys([*range(200, 230), 299], 0)


def test_skips_candidate_pairs_within_largest_component(spark):
    postings_df = spark.range(1003).selectExpr("7L as bucket", "id as node")
    forest_df = spark.range(4, 1003).selectExpr("id as node", "3L as root")
    pairs = collect_tuples(
        buckets.generate_cross_component_pairs(
            buckets.filter_unresolved_buckets(postings_df, forest_df), F.lit(True)
        )
    )
    assert sorted(map(sorted, pairs)) == [
        [low, high] for low in range(3) for high in range(low + 1, 1003)
    ]
