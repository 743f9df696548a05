"""Tests for run ingestion, reporting, search and export. All call data is synthetic."""

import csv
from datetime import UTC, date, datetime
from functools import partial

import pytest

from callweave.plans import reports
from callweave.sources.tables import RUNS
from tests.bruteforce import reports as plain
from tests.builders import at
from tests.compare import assert_rows_equal, collect_tuples


def _make_call(outcome=None, seconds=None, **columns):
    return {
        "gathered_context": {"mapped_call_disposition": outcome},
        "usage_info": {"call_duration_seconds": seconds},
        **columns,
    }


def _read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_daily_report_buckets_and_top_outcomes(platform):
    outcomes = ['"XFER"', "XFER", "e", "d", "c", "b", None, "a"]
    durations = [None, -1, "9.99", 10, 179.9, 180, "n/a", True]
    env = platform(workflow_runs=list(map(_make_call, outcomes, durations)))
    report_rows = sorted(row[2:] for row in env.check(reports.daily_report))
    assert [row[2:] for row in report_rows] == [
        *[
            ("XFER", 2, 25.0),
            ("UNKNOWN", 1, 12.5),
            ("a", 1, 12.5),
            ("b", 1, 12.5),
            ("c", 1, 12.5),
            ("Other", 2, 25.0),
        ],
        *[
            ("0-10", 3, 50.0),
            ("10-30", 1, 16.67),
            ("30-60", 0, 0.0),
            ("60-120", 0, 0.0),
        ],
        *[
            ("120-180", 1, 16.67),
            (">180", 1, 16.67),
            ("runs", 8, 100.0),
            ("transfers", 2, 25.0),
        ],
    ]


def test_daily_report_filters_by_local_date_and_workflow_at_dst_start(platform):
    times = [(10, 4, 59), (10, 5, 0), (11, 3, 59), (11, 4, 0)]
    calls = [
        _make_call(created_at=datetime(2024, 3, *time, tzinfo=UTC)) for time in times
    ]
    env = platform(
        workflows=[{}, {}], workflow_runs=[*calls, {**calls[1], "workflow_id": 2}]
    )
    report_df = env.run(
        reports.daily_report,
        report_date="2024-03-10",
        timezone="America/New_York",
        workflow_id=1,
    )
    assert collect_tuples(
        report_df.where("label = 'runs'"), "report_date", "run_count"
    ) == [(date(2024, 3, 10), 2)]


def test_reingesting_one_date_preserves_other_partitions(platform):
    env = platform(
        workflow_runs=[
            _make_call(seconds="n/a"),
            _make_call(state="lost", call_type="sideways", created_at=at(86_400)),
        ]
    )
    env.run(reports.ingest_runs)
    assert env.rows(reports.RUN_ISSUES, "run_id", "issue") == [
        (1, "bad_duration"),
        (2, "unknown_call_type"),
        (2, "unknown_state"),
    ]

    first_run, *other_runs = env.warehouse.read(RUNS).toArrow().to_pylist()
    env.export_again(
        RUNS, [first_run | {"usage_info": {"call_duration_seconds": 5}}, *other_runs]
    )
    assert collect_tuples(
        env.run(reports.ingest_runs, run_date="2024-03-01"), "run_id", "usage_seconds"
    ) == [(1, 5.0)]
    _, latest_load_dir = sorted((env.target / "typed_runs").iterdir())
    assert [path.name for path in latest_load_dir.glob("*=*")] == [
        "run_date=2024-03-01"
    ]
    assert env.rows(reports.RUN_ISSUES, "run_id") == [(2,), (2,)]
    assert env.rows(reports.TYPED_RUNS, "usage_info") == env.rows(RUNS, "usage_info")


def test_reports_from_ingested_runs_match_reference(spark, rough, tmp_path):
    reports.ingest_runs(spark, rough.folder, str(tmp_path))
    assert_rows_equal(
        reports.filter_runs(spark, rough.folder, str(tmp_path), ingested=True),
        plain.filter_runs(rough),
    )
    report_df = reports.daily_report(
        spark, rough.folder, str(tmp_path), report_date="2024-03-10", ingested=True
    )
    assert_rows_equal(
        report_df,
        (row for row in plain.daily_report(rough) if row[1] == date(2024, 3, 10)),
    )


def test_daily_detail_rerun_replaces_previous_files(platform):
    env = platform(
        workflow_runs=[
            _make_call("a,b", seconds, initial_context={"phone_number": "+1"})
            for seconds in (1, 2.5, None)
        ]
    )
    partition_dir = (
        env.target / "daily_run_detail" / "organization_id=1" / "report_date=2024-03-01"
    )
    env.run(reports.export_daily_run_detail, rows_per_file=2)
    assert [
        len(_read_csv_records(path)) for path in sorted(partition_dir.iterdir())
    ] == [3, 2]

    env.run(reports.export_daily_run_detail, site_url="https://calls.example")
    assert [
        record
        for path in sorted(partition_dir.iterdir())
        for record in _read_csv_records(path)
    ] == [
        ["Phone Number", "Disposition", "Duration (seconds)", "Workflow Run URL"],
        *(
            ["+1", "a,b", seconds, f"https://calls.example/workflow/1/run/{run_id}"]
            for run_id, seconds in enumerate(("1", "2.5", "0"), 1)
        ),
    ]


def test_run_reports_have_per_workflow_headers_and_round_trip(platform):
    def make_run(workflow_id, seconds, variables):
        gathered_context = (
            f'{{"call_tags": ["a", "a"], "extracted_variables": {variables}}}'
        )
        return {
            "workflow_id": workflow_id,
            "created_at": at(seconds),
            "gathered_context": gathered_context,
            "cost_info": {"call_duration_seconds": 3},
        }

    env = platform(
        workflow_runs=[
            make_run(1, 1, '{"early": 1.50, "zone": null}'),
            make_run(
                1,
                2,
                '{"zone": "say \\"hi\\",\\r\\nthen go", "a,b": {"y": [1], "x": true}}',
            ),
            make_run(2, 3, '{"other": 1}'),
            make_run(1, 99, '{"too_late": 1}'),
        ]
    )
    env.run(reports.export_run_reports, scope="workflow", end=at(3))
    first, second = (
        _read_csv_records(path)
        for path in sorted(env.target.glob("run_reports_selection_*/**/*.csv"))
    )
    assert [[record[0], *record[8:-2]] for record in first] == [
        ["Run ID", "zone", "a,b", "early", "Call Tags"],
        ["2", 'say "hi",\r\nthen go', '{"x":true,"y":[1]}', "", "a, a"],
        ["1", "", "", "1.50", "a, a"],
    ]
    assert second[0][8:-2] == ["other", "Call Tags"]


def test_invalid_filters_are_ignored(platform):
    def make_filter(attribute, filter_type, **value):
        return {"attribute": attribute, "type": filter_type, "value": value}

    env = platform(
        workflow_runs=[
            {"initial_context": {"caller_number": "5%5"}, "campaign_id": 0},
            {"initial_context": {"caller_number": "555"}},
        ]
    )
    searches = {
        "literal": [make_filter("callerNumber", "text", value="5%5")],
        "ids": [
            make_filter("campaignId", "number", value=0),
            make_filter("workflowId", "number", value=1),
        ],
        "run": [make_filter("runId", "number", value=2)],
        "ignored": [
            make_filter("runId", "text", value=1),
            make_filter("callerNumber", "text", value=" "),
            make_filter("dateRange", "dateRange", to="soon"),
            None,
        ],
    }
    matches_df = env.run(reports.filter_runs, searches=searches).select(
        "search_name", "run_id"
    )
    assert_rows_equal(
        matches_df,
        [("literal", 1), ("ids", 1), ("run", 2), ("ignored", 1), ("ignored", 2)],
    )


def test_page_runs_filters_by_tenant_and_sorts_nulls_last(platform):
    calls = [
        {"cost_info": {"call_duration_seconds": seconds}} for seconds in (None, 5, 3, 5)
    ]
    env = platform(
        workflows=[{}, {"organization_id": 2}],
        workflow_runs=[*calls, {"workflow_id": 2}],
    )
    page_df = env.run(reports.page_runs, organization_id=1, descending=False, offset=1)
    assert collect_tuples(page_df, "run_id", "total_count") == [(2, 4), (4, 4), (1, 4)]


def test_exporting_one_filtered_report_or_tenant_preserves_other_files(platform):
    billed = {"cost_info": {"call_duration_seconds": 3}}
    env = platform(
        organizations=[{}, {}],
        workflows=[{}, {"organization_id": 2}],
        workflow_runs=[
            _make_call("XFER", **billed),
            _make_call("NI", **billed),
            _make_call("NI", workflow_id=2, **billed),
        ],
    )
    env.run(reports.export_run_reports, scope="workflow")
    transfer_filters = [
        {
            "attribute": "dispositionCode",
            "type": "multiSelect",
            "value": {"codes": ["XFER"]},
        }
    ]
    exported_df = env.run(
        reports.export_run_reports,
        scope="workflow",
        scope_id=1,
        run_filters=transfer_filters,
    )
    assert collect_tuples(exported_df, "run_id") == [(1,)]
    assert [
        _read_csv_records(path)[1:][-1][0]
        for path in sorted((env.target / "run_reports").rglob("*.csv"))
    ] == ["1", "3"]

    detail_df = env.run(
        reports.export_daily_run_detail, organization_id=2, timezone="Pacific/Auckland"
    )
    assert collect_tuples(detail_df, "run_id", "report_date") == [(3, date(2024, 3, 2))]
    assert (
        len(list(env.target.glob("daily_run_detail_in_*/organization_id=2/*/*.csv")))
        == 1
    )


@pytest.mark.parametrize(
    ("sort_by", "descending"),
    [("duration", True), ("duration", False), ("created_at", True)],
)
def test_cursor_pagination_handles_ties_and_nulls_with_top_k_plan(
    sort_by, descending, platform
):
    durations = [5, None, 5, 1.5, None, 5, 9, None, 5, None]
    env = platform(
        workflow_runs=[
            {"cost_info": {"call_duration_seconds": secs}, "created_at": at(secs or 0)}
            for secs in durations
        ]
    )
    get_page = partial(
        env.run, reports.page_runs, sort_by=sort_by, descending=descending
    )
    cursor_columns = (
        "duration_seconds" if sort_by == "duration" else "created_at"
    ), "run_id"
    paged_rows = collect_tuples(get_page(limit=3), *cursor_columns)
    while rows := collect_tuples(
        get_page(limit=3, after=paged_rows[-1]), *cursor_columns
    ):
        paged_rows += rows
    assert paged_rows == collect_tuples(get_page(), *cursor_columns) and len(
        paged_rows
    ) == len(durations)
    plan = (
        get_page(limit=3, after=paged_rows[5])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "TakeOrderedAndProject(limit=3," in plan


def test_filtered_export_does_not_overwrite_full_export(platform):
    env = platform(workflow_runs=[{"created_at": at(seconds)} for seconds in (0, 100)])

    def count_lines(pattern):
        return sorted(
            len(path.read_text().splitlines())
            for path in env.target.glob(f"{pattern}/**/*.csv")
        )

    for start in (None, at(50)):
        env.run(reports.export_run_reports, scope="organization", start=start)
    assert (count_lines("run_reports"), count_lines("run_reports_selection_*")) == (
        [3],
        [2],
    )
