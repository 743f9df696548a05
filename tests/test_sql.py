"""Compare Spark job results with equivalent SQL queries run in DuckDB."""

from datetime import UTC, datetime

import duckdb
import pytest

from callweave.jobs import discover_jobs
from callweave.plans import sql
from callweave.sources.tables import EXPORTED_TABLES, OPTIONAL_TABLES
from tests.compare import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def results(spark, samples, in_parallel):
    jobs = discover_jobs()

    def collect_job_result(name):
        result_df = jobs[name](spark, str(samples / "sf0.01"))
        return result_df.columns, collect_tuples(result_df)

    return in_parallel(collect_job_result)


@pytest.mark.parametrize("name", sql.load_statements())
def test_job_matches_reference_sql(name, results, samples):
    with duckdb.connect() as conn:
        for table in set(EXPORTED_TABLES) - set(OPTIONAL_TABLES):
            conn.read_parquet(
                str(samples / "sf0.01" / f"{table.name}.parquet")
            ).create_view(table.name)
        expected = conn.sql(sql.load_statements()[name])
        columns, rows = results[name].result()
        assert columns == expected.columns
        assert_rows_equal(
            rows,
            (
                [v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row]
                for row in expected.fetchall()
            ),
        )
