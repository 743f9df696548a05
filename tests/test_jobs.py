"""Test every job against its documented schema and reference implementation, using edge-case sample data."""

import re
from pathlib import Path

import pytest

from callweave.jobs import discover_jobs
from tests import bruteforce
from tests.compare import assert_rows_equal, collect_tuples

# These jobs are checked against their invariants in the domain-specific test modules.
NONDETERMINISTIC_JOBS = {
    "approximate_vector_search",
    "latency_percentiles",
    "train_vector_index",
    "update_vector_index",
}
DOCUMENTED_RESULTS = dict(
    re.findall(
        r"(?m)^\| `(\w+)` \| (.*) \|$",
        (Path(__file__).parents[1] / "docs/results.md").read_text(),
    )
)


@pytest.fixture(scope="module")
def results(spark, rough, in_parallel):
    """Return a future per job that resolves to its dtypes and its rows as dictionaries."""
    jobs = discover_jobs()

    def run_job(name):
        result_df = jobs[name](spark, rough.folder)
        columns = result_df.columns
        return result_df.dtypes, [
            dict(zip(columns, row, strict=True)) for row in collect_tuples(result_df)
        ]

    return in_parallel(run_job)


@pytest.mark.parametrize("name", sorted(discover_jobs()))
def test_job_output_has_documented_schema_and_unique_keys(name, results):
    dtypes, rows = results[name].result()
    assert dtypes == re.findall(r"`(\w+) (\S+?)`", DOCUMENTED_RESULTS[name])
    key_columns = re.findall(r"\*\*`(\w+)", DOCUMENTED_RESULTS[name])
    assert len({tuple(row[column] for column in key_columns) for row in rows}) == len(
        rows
    )


@pytest.mark.parametrize("name", sorted(set(discover_jobs()) - NONDETERMINISTIC_JOBS))
def test_job_matches_reference_implementation(name, results, rough):
    expected = list(bruteforce.get_reference_implementation(name)(rough))
    ignored_columns = bruteforce.NONDETERMINISTIC_COLUMNS.get(name, [])
    _, rows = results[name].result()
    assert expected
    assert_rows_equal(
        (
            [value for column, value in row.items() if column not in ignored_columns]
            for row in rows
        ),
        expected,
    )
