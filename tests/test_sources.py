"""Tests for warehouse tables, file I/O, scratch directories and the CLI."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from callweave import views
from callweave.__main__ import main
from callweave.plans import campaigns, names
from callweave.sources import files, folders
from callweave.sources.results import (
    LOAD_OUTCOMES,
    RUN_COSTS,
    RUN_REVIEWS,
    RUN_STATUSES,
)
from callweave.sources.tables import (
    CAMPAIGNS,
    PRICES,
    QUEUE,
    RUNS,
    AppendOnlyTable,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, collect_tuples

NOTES = Table("notes", ("owner", "line"), "owner bigint, line bigint, text string")


def test_upsert_appends_only_changed_rows(spark, platform):
    env, large_id = platform(), 10**6

    def make_statuses(count, *run_ids):
        return spark.createDataFrame(
            [(run_id, count) for run_id in run_ids],
            "run_id bigint, callback_count bigint",
        )

    env.warehouse.upsert(RUN_STATUSES, make_statuses(1, 1, 2, large_id, 2 * large_id))
    env.warehouse.upsert(
        RUN_STATUSES,
        make_statuses(2, 2),
        replacing=make_statuses(0, large_id).select("run_id"),
    )
    env.warehouse.upsert(RUN_STATUSES, make_statuses(1, 1, 2 * large_id))
    assert collect_tuples(
        env.warehouse.insert_absent(RUN_STATUSES, make_statuses(4, 2, 3)), "run_id"
    ) == [(3,)]
    assert env.rows(RUN_STATUSES, "run_id", "callback_count") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (2 * large_id, 1),
    ]
    assert env.load_sizes(RUN_STATUSES) == [4, 2, 1]

    duckdb_query = f"""select run_id, callback_count from (
        from read_parquet('{env.target}/run_statuses/*/*.parquet', union_by_name = true)
        qualify load_id = max(load_id) over (partition by run_id)) where withdrawn is null order by run_id"""
    assert duckdb.sql(duckdb_query).fetchall() == env.rows(
        RUN_STATUSES, "run_id", "callback_count"
    )


def test_retry_completes_partial_load_and_ignores_uncommitted_files(spark, platform):
    env = platform()
    table = AppendOnlyTable("numbers", ("id",), "id bigint")
    # Simulate a job commit that was killed after publishing only one of two task output files.
    load_dir = env.target / "numbers" / "load_id=7"
    staging_dir = load_dir / "_temporary" / "0" / "task_202403011200_0001_m_000001"
    staging_dir.mkdir(parents=True)
    for index, directory in enumerate((load_dir, staging_dir)):
        pq.write_table(pa.table({"id": [index]}), directory / f"part-{index}.parquet")
    env.warehouse.for_load(7).append(table, spark.range(3))
    assert env.rows(table) == [(0,), (1,), (2,)]


def test_concurrent_upserts_preserve_all_rows(spark, platform):
    env = platform()

    def upsert_notes(owner):
        env.warehouse.upsert(
            NOTES, spark.range(3).selectExpr(f"{owner}L as owner", "id as line")
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert_notes, range(8)))
    assert env.rows(NOTES, "owner", "line") == [
        (owner, line) for owner in range(8) for line in range(3)
    ]


def test_view_reads_only_its_declared_result_tables(spark, platform):
    env = platform(workflow_runs=[{}])
    for table in (RUN_STATUSES, RUN_REVIEWS, RUN_COSTS):
        env.warehouse.append(table, spark.sql("select 1L as run_id"))

    def get_input_tables(view):
        return {
            Path(name).parts[len(env.target.parts)]
            for name in env.warehouse.read(view).inputFiles()
        }

    assert (
        get_input_tables(RUNS)
        == get_input_tables(views.runs)
        == {"workflow_runs.parquet"}
    )
    assert get_input_tables(views.metered_runs) == {
        "workflow_runs.parquet",
        "run_reviews",
    }


def test_changed_export_value_overrides_column_edit(platform):
    env = platform(campaigns=[{"state": "created"}] * 2)
    edited_df = (
        env.warehouse.read(CAMPAIGNS)
        .replace("created", "running")
        .fillna(5, "total_rows")
    )
    views.store_edits(env.warehouse, LOAD_OUTCOMES, edited_df, CAMPAIGNS)
    env.export_again(
        CAMPAIGNS, [{"state": "created", "name": "Renamed"}, {"state": "completed"}]
    )
    actual = env.rows(CAMPAIGNS, "name", "state", "total_rows")
    assert actual == [("Renamed", "running", 5), ("Example", "completed", 5)]
    with pytest.raises(ValueError, match="exported"):
        env.warehouse.replace(CAMPAIGNS, edited_df)


def test_failed_write_leaves_table_unchanged(spark, platform):
    env = platform()
    notes_df = spark.range(2).selectExpr("id as owner", "0 as line", "'kept' as text")
    env.warehouse.upsert(NOTES, notes_df)
    with pytest.raises(PySparkException):
        env.warehouse.append(
            NOTES,
            notes_df.selectExpr(
                "owner", "line", "if(owner = 1, raise_error('lost'), 'half') as text"
            ),
        )
    env.warehouse.upsert(
        NOTES,
        notes_df.where("owner = 1").selectExpr("owner", "7 as line"),
        replacing=spark.sql("select 1L as owner"),
    )
    assert env.rows(NOTES) == [(0, 0, "kept"), (1, 7, None)]


@pytest.mark.parametrize("export_format", ["orc", "json"])
def test_reads_non_parquet_exports(export_format, spark, samples, tmp_path):
    prices_df = Warehouse(spark, str(samples / "sf0.001")).read(PRICES)
    prices_df.write.save(str(tmp_path / f"model_prices.{export_format}"), export_format)
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).read(PRICES), collect_tuples(prices_df)
    )
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(QUEUE)


def _get_write_errors(directory, keys):
    (results,) = files._write_batches(
        directory.as_uri(), True, [pa.record_batch({"file_key": keys, "content": keys})]
    )
    return results["write_error"].to_pylist()


@pytest.mark.parametrize(("lag_seconds", "by_threads"), [(600, 0), (-600, 29)])
def test_threaded_writes_are_used_only_on_slow_mounts(
    tmp_path, monkeypatch, lag_seconds, by_threads
):
    write_spy = Mock(wraps=files._write_file)
    monkeypatch.setattr(files, "_write_file", write_spy)
    monkeypatch.setattr(files, "_LAG_SECONDS", lag_seconds)
    keys = [f"{n // 20}/{n}.txt" for n in range(30)]
    assert _get_write_errors(tmp_path, keys) == [None] * 30
    assert len(write_spy.call_args_list) == by_threads
    assert [(tmp_path / key).read_text() for key in keys] == keys
    assert {str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*")} == {
        "0",
        "1",
        *keys,
    }


def test_file_write_error_does_not_abort_batch(tmp_path):
    (tmp_path / "a").write_text("stale")
    (tmp_path / "b").mkdir()
    assert [
        error is None for error in _get_write_errors(tmp_path, ["a", "b", "c"])
    ] == [True, False, True]
    assert [(tmp_path / key).read_text() for key in "ac"] == ["a", "c"]


def test_text_files_round_trip_by_file_key(spark, platform, tmp_path):
    directory = str(tmp_path / "with space é")
    files_df = spark.sql(
        "select * from values ('a/b c/page.md', 'é\\r\\n'), ('top.md', '#'), ('x.txt', 'x') as t(file_key, content)"
    )
    assert files.write_text_files(files_df, directory).count() == 3
    env = platform(
        stored_files=[
            {
                "file_key": "top.md",
                "kind": "help_page",
                "organization_id": 7,
                "content": "stale",
            }
        ]
    )
    assert_rows_equal(
        files.load_text_files(env.warehouse, "help_page", f"{directory}/*.md"),
        [("a/b c/page.md", None, "é\r\n"), ("top.md", 7, "#")],
    )


def test_reads_all_files_in_directory_regardless_of_name_or_size(platform, tmp_path):
    # The contact lists and name counts are synthetic.
    contents = {
        "lists/UP.CSV": "phone_number\n555",
        "lists/_a/_b.csv": "phone_number\n555",
        "lists/empty.csv": "",
    }
    contents |= {
        "names/yob1990.txt": f"Ann,F,7\nBig,M,{10**30}",
        "names/overrides.txt": "Ann,M",
    }
    for key, content in contents.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(content)
    env = platform()
    validation_df = env.run(
        campaigns.validate_contact_lists, folder=str(tmp_path / "lists")
    )
    violations = dict(collect_tuples(validation_df, "file_key", "reason"))
    assert (set(violations), violations["empty.csv"]) == (
        {"UP.CSV", "_a/_b.csv", "empty.csv"},
        "no_rows",
    )
    model_df = env.run(names.build_name_model, folder=str(tmp_path / "names"))
    assert sorted(collect_tuples(model_df)) == [
        ("ann", 0, 7, 0),
        ("big", 2**63 - 1, 0, 1),
    ]
    overrides_df = files.load_text_files(
        env.warehouse, "name_overrides", f"{tmp_path}/names/yob*"
    )
    assert collect_tuples(overrides_df, "content") == [("Ann,M",)]


def test_each_partition_reads_latest_write_even_if_empty(spark, platform):
    env = platform()
    table = SnapshotTable("days", ("day",), "day date, id bigint", partition_by="day")
    df = spark.range(3).selectExpr("id", "date'2024-03-01' + int(id) as day")
    env.warehouse.replace(table, df)
    env.warehouse.replace(table, df.where("id = 2").selectExpr("7 as id", "day"))
    assert env.warehouse.replace(table, df.where("id > 0"), only="2024-03-01").isEmpty()
    assert env.rows(table) == [(date(2024, 3, 2), 1), (date(2024, 3, 3), 7)]


def test_snapshot_reads_latest_load_even_if_empty(spark, platform):
    env = platform()
    table = SnapshotTable("numbers", ("id",), "id bigint")
    for count in (3, 2, 0):
        env.warehouse.replace(table, spark.range(count))
        assert env.rows(table) == [(number,) for number in range(count)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = folders.materialize(spark.range(3))
    with folders.scratch_scope(spark):
        scoped_path = Path(
            urlparse(folders.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_path.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_path.is_relative_to(urlparse(checkpoint_dir).path)
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_cli_lists_and_runs_jobs(platform, tmp_path, capsys):
    main(["list"])
    assert "claim_next_batch(as_of, size, seed)" in capsys.readouterr().out
    env = platform(workflow_runs=[{}, {}, {}])
    main(
        [
            "run",
            "page_runs",
            str(env.source),
            "-o",
            "limit=2",
            "-o",
            "sort_by=created_at",
            "--result",
            str(tmp_path / "page"),
        ]
    )
    assert pq.read_table(tmp_path / "page")["total_count"].to_pylist() == [3, 3]
