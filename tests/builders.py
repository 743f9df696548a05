"""Builders for small source tables, with defaults for the values a test does not specify."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave import views
from callweave.sources.tables import (
    CAMPAIGNS,
    DEFINITIONS,
    DOCUMENTS,
    EXPORTED_TABLES,
    ORGANIZATIONS,
    PHONE_NUMBERS,
    QUEUE,
    RUNS,
    WORKFLOWS,
    Table,
)
from callweave.sources.warehouse import Warehouse
from tests import bruteforce
from tests.bruteforce.common import InMemoryTables
from tests.compare import assert_rows_equal, collect_tuples

START = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Default column values, which a test can override. Row keys auto-increment from 1.
DEFAULTS = {
    "organization_id": 1,
    "owner_organization_id": 1,
    "workflow_id": 1,
    "definition_id": 1,
    "campaign_id": 1,
    "run_id": 1,
    "user_id": 1,
    "name": "Example",
    "is_active": True,
    "is_current": False,
    "is_completed": True,
    "quota_enabled": True,
    "quota_type": "monthly",
    "quota_credits": 100,
    "quota_reset_day": 1,
    "rate_limit_per_second": 1,
    "retry_count": 0,
    "provider_rank": 1,
    "provider": "twilio",
    "mode": "twilio",
    "call_type": "outbound",
    "state": "completed",
    "status": "published",
    "kind": "status",
    "source_id": "list.csv",
    "filename": "notes.txt",
    "retrieval_mode": "chunked",
    "processing_status": "completed",
    **dict.fromkeys(("created_at", "modified_at", "ts", "received_at"), START),
    **dict.fromkeys(
        ("template_context_variables", "workflow_configurations", "workflow_json"), "{}"
    ),
    **dict.fromkeys(
        (
            "retry_config",
            "orchestrator_metadata",
            "context_variables",
            "initial_context",
        ),
        "{}",
    ),
    **dict.fromkeys(
        ("gathered_context", "usage_info", "cost_info", "annotations"), "{}"
    ),
}
TABLE_DEFAULTS = {
    "campaigns": {"logs": []},
    "workflow_runs": {"logs": "{}"},
    "phone_numbers": {"carrier_config_id": 1},
}

# Views that combine an exported table with the updates from every job.
FULL_VIEWS = {
    RUNS: views.whole_runs,
    QUEUE: views.call_queue,
    CAMPAIGNS: views.campaigns,
    WORKFLOWS: views.workflows,
    DEFINITIONS: views.definitions,
    ORGANIZATIONS: views.organizations,
    PHONE_NUMBERS: views.phone_numbers,
    DOCUMENTS: views.documents,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def node(node_id: str, node_type: str, **data) -> dict:
    """Build an agent graph node."""
    return {"id": node_id, "type": node_type, "data": data}


def graph(*nodes: dict, edges: str = "", **extra_fields) -> dict:
    """Build a workflow definition row; ``edges`` has the format ``"a>b b>c"``."""
    parsed_edges = [
        dict(zip(("source", "target"), edge.split(">"), strict=True))
        for edge in edges.split()
    ]
    return {
        "workflow_json": {"nodes": list(nodes), "edges": parsed_edges, **extra_fields}
    }


def event(kind: str, seconds: float = 0, run_id: int = 1, **payload) -> dict:
    """Build a conversation event row; ``kind`` is the event type without the ``rtf-`` prefix."""
    timestamps = {"ts": at(seconds), "received_at": at(seconds)}
    return {
        "run_id": run_id,
        "event_type": f"rtf-{kind}",
        "payload": payload,
        **timestamps,
    }


def callback(run_id: int, status: str, seconds: float = 0) -> dict:
    """Build a carrier status callback row."""
    return {"run_id": run_id, "ts": at(seconds), "payload": {"CallStatus": status}}


class Platform:
    """Source tables built from partial rows, and a target directory for job output."""

    def __init__(self, spark: SparkSession, folder: Path, **tables: list[dict]):
        self.spark = spark
        self.source = folder / "source"
        self.target = folder / "target"
        self.warehouse = Warehouse(spark, str(self.source), str(self.target))
        self._counts = dict.fromkeys((table.name for table in EXPORTED_TABLES), 0)
        self.add(
            **{table.name: [] for table in EXPORTED_TABLES}
            | {"organizations": [{}], "workflows": [{}]}
            | tables
        )

    def add(self, **tables: list[dict]) -> None:
        """Append rows to each given source table as a new Parquet file."""
        for table in (table for table in EXPORTED_TABLES if table.name in tables):
            table_dir = self.source / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                self._filled(table, tables[table.name]),
                table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
            )

    def export_again(self, table: Table, rows: list[dict]) -> None:
        """Overwrite a single-file source table with a new export."""
        self._counts[table.name] = 0
        pq.write_table(
            self._filled(table, rows),
            self.source / f"{table.name}.parquet" / "000.parquet",
        )

    def _filled(self, table: Table, rows: list[dict]) -> pa.Table:
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        records = []
        for row in rows:
            self._counts[table.name] += 1
            row_id = self._counts[table.name]
            generated_ids = {
                table.key[-1]: row_id,
                "source_uuid": f"contact-{row_id}",
                "document_uuid": f"doc-{row_id}",
            }
            overrides = {
                name: (
                    json.dumps(value)
                    if isinstance(value, dict)
                    and schema.field(name).type == pa.string()
                    else value
                )
                for name, value in row.items()
            }
            records.append(
                DEFAULTS
                | TABLE_DEFAULTS.get(table.name, {})
                | generated_ids
                | overrides
            )
        return pa.Table.from_pylist(records, schema)

    def run(self, job, **options) -> DataFrame:
        """Run a job against the target."""
        return job(self.spark, str(self.source), str(self.target), **options)

    def rows(self, table: Table, *columns: str) -> list[tuple]:
        """Return the selected columns of a table's current rows, sorted by key."""
        current_df = self.warehouse.read(FULL_VIEWS.get(table, table))
        return collect_tuples(
            current_df.coalesce(1).sortWithinPartitions(*table.key), *columns
        )

    def load_sizes(self, table: Table) -> list[int]:
        """Return the row count of each load written to a table, in load order."""
        load_dirs = sorted(
            (self.target / table.name).iterdir(),
            key=lambda path: int(path.name.partition("=")[2]),
        )
        return [
            sum(pq.read_metadata(file).num_rows for file in path.rglob("*.parquet"))
            for path in load_dirs
        ]

    def check(self, job) -> list[tuple]:
        """Assert that a dry run of a job matches its reference implementation, and return its rows."""
        rows = collect_tuples(job(self.spark, str(self.source)))
        assert_rows_equal(
            rows,
            bruteforce.get_reference_implementation(job.__name__)(
                InMemoryTables(self.source)
            ),
        )
        return rows
