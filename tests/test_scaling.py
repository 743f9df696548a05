"""Tests for the correctness of skew-handling operators and the shape of physical plans."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callweave.operators import daily, documents, scaling
from callweave.operators.billing import filter_current_period
from callweave.operators.tiles import TileInput, map_tiles
from callweave.plans import (
    agents,
    billing,
    campaigns,
    conversations,
    documentation,
    reports,
    telephony,
)
from callweave.sources.tables import DOCUMENTS, ORGANIZATIONS, RUNS, WORKFLOWS
from callweave.sources.warehouse import Warehouse
from tests.builders import at
from tests.compare import assert_rows_equal, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and many duplicate timestamps."""
    return spark.range(4000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 37) as key",
        "pmod(hash(id), 300) * 17000000L - 999 as at",
        "id % 5 - 2 as amount",
    )


def _explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_numbering_matches_row_number_when_group_spans_range_partitions(cluster_like):
    df = cluster_like.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 37) as key", "nullif(id % 3, 0) as tied"
    )
    order_by = [F.desc_nulls_last("tied"), "id"]
    expected_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    numbered_df = scaling.numbered(df, ["key"], order_by)
    assert len(numbered_df.inputFiles()) > 8
    assert_rows_equal(
        numbered_df.select(expected_df.columns), collect_tuples(expected_df)
    )


def test_running_totals_match_window_sum(skewed):
    total = F.sum("amount").over(Window.partitionBy("key").orderBy("at"))
    assert_rows_equal(
        scaling.compute_running_totals(skewed, ["key"], ["at"], ["amount"]),
        set(collect_tuples(skewed.select("key", "at", total))),
    )


def test_new_ids_are_unique_unused_and_deterministic(skewed):
    def assign_ids(df):
        return dict(
            collect_tuples(
                scaling.with_new_ids(
                    df, "new_id", ["id"], skewed.selectExpr("id as new_id")
                ),
                "id",
                "new_id",
            )
        )

    assigned_ids = assign_ids(skewed)
    assert len(set(assigned_ids.values())) == 4000
    assert min(assigned_ids.values()) >= 4000
    assert assign_ids(skewed.repartition(3)) == assigned_ids


def test_row_numbers_and_ids_are_stable_after_shuffle_output_loss(cluster_like):
    df = cluster_like.range(6000).selectExpr("id", "id % 3 as key")
    with_ids_df = scaling.with_new_ids(
        scaling.numbered(df, ["key"], ["id"]),
        "new_id",
        ["id"],
        df.selectExpr("id as new_id"),
    )
    before = sorted(with_ids_df.collect())
    spark_env = cluster_like._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(with_ids_df.collect()) == before


def test_aggregate_join_allows_aqe_to_split_skewed_partitions(cluster_like):
    df = cluster_like.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 997) as key"
    )
    joined_df = (
        scaling.join_skewed_aggregate(df, df.groupBy("key").count(), ["key"])
        .groupBy()
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    joined_df.collect()
    assert "skew=true" in _explain_plan(joined_df)


def test_dimension_is_broadcast_only_within_threshold(cluster_like, samples):
    warehouse = Warehouse(cluster_like, str(samples / "sf0.001"))
    runs_df = warehouse.read(RUNS)
    workflows_df = warehouse.read(WORKFLOWS)
    for threshold, is_broadcast in ((None, False), (1000, False), (1_000_000, True)):
        joined_df = runs_df.join(
            scaling.broadcast_if_small(workflows_df, threshold), "workflow_id"
        )
        assert ("Broadcast" in _explain_plan(joined_df)) == is_broadcast


def test_tiles_are_bounded_and_cover_each_pair_once(skewed):
    def get_tile_sizes(requests, items):
        return (
            requests.slice(0, 1)
            .append_column("left", [[requests.num_rows]])
            .append_column("right", [[items.num_rows]])
        )

    tile_input = TileInput(skewed.where("key < 3"), ["id"], 500)
    tiles = collect_tuples(
        map_tiles(
            tile_input,
            tile_input,
            ["key"],
            get_tile_sizes,
            "key bigint, left int, right int",
        )
    )
    assert max(max(left, right) for _, left, right in tiles) < 600
    assert (
        sum(left * right for key, left, right in tiles if key == 0)
        == skewed.where("key = 0").count() ** 2
    )


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (reports.filter_runs, 0),
        (agents.validate_graphs, 0),
        (agents.audit_graph_edges, 0),
        (campaigns.stuck_batches, 0),
        (telephony.normalize_addresses, 0),
        (conversations.chat_session_events, 1),
        (reports.latest_run_per_call, 1),
        (conversations.conversation_timeline, 2),
        (conversations.conversation_history, 2),
        (conversations.node_segments, 2),
        (conversations.pair_tool_calls, 2),
        (billing.usage_rollup, 2),
    ],
)
def test_plans_use_native_operators_within_shuffle_limit(
    job, most_shuffles, cluster_like, samples
):
    plan = _explain_plan(job(cluster_like, str(samples / "sf0.001")))
    assert len(re.findall(r"- Exchange ", plan)) <= most_shuffles
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_page_limit_is_applied_before_shuffle(cluster_like, samples):
    plan = _explain_plan(
        reports.page_runs_by_duration(cluster_like, str(samples / "sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .*100, Partial", plan)


def test_vector_search_prunes_text_columns(spark, samples):
    documents_df = Warehouse(spark, str(samples / "sf0.001")).read(DOCUMENTS)
    (read_schema,) = re.findall(
        "ReadSchema: .*",
        _explain_plan(
            documents.stored_chunks(documents_df, fields=documents.VECTOR_FIELDS),
            "formatted",
        ),
    )
    assert "embedding:" in read_schema
    assert not re.search("text|content", read_schema)


def test_daily_report_pushes_down_filter_prunes_columns_and_parses_json_once(
    spark, samples
):
    warehouse = Warehouse(spark, str(samples / "sf0.001"))
    tables = (warehouse.read(table) for table in (RUNS, WORKFLOWS, ORGANIZATIONS))
    plan = _explain_plan(
        daily.build_report(
            daily.runs_with_report_date(*tables, report_date="2024-03-01")
        ),
        "formatted",
    )
    assert "GreaterThanOrEqual(created_at," in plan
    assert (
        "struct<workflow_id:bigint,created_at:timestamp,gathered_context:string,usage_info:string>"
        in plan
    )
    assert plan.count("parseJson") == 2


def test_python_udfs_are_absent_from_help_search_and_limited_to_greeting_templates(
    cluster_like, samples
):
    assert not re.search(
        "Python|Arrow",
        _explain_plan(
            documentation.search_help_pages(cluster_like, str(samples / "sf0.001"))
        ),
    )
    plan = _explain_plan(
        conversations.render_greetings(cluster_like, str(samples / "sf0.001"))
    )
    assert "workflow_runs" not in plan.partition("ArrowEvalPython")[2]


def test_quota_includes_only_calls_in_current_billing_period(platform):
    env = platform(
        workflow_runs=[{"created_at": at(days * 86_400)} for days in (-1, 0, 30, 31)]
    )
    tables = (env.warehouse.read(table) for table in (RUNS, WORKFLOWS, ORGANIZATIONS))
    assert sorted(collect_tuples(filter_current_period(*tables, at(0)), "run_id")) == [
        (2,),
        (3,),
    ]
