"""Generate a fuzzed copy of the sample tables that still satisfies their constraints.

All mutations are synthetic: nulls, dangling foreign keys, tied timestamps, unusual whitespace, JSON
values of the wrong type, truncated JSON and duplicate list elements. Keys stay unique, required
columns stay non-null, and rows that share an event or webhook ID remain exact duplicates.
"""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callweave.sources.tables import EXPORTED_TABLES, OPTIONAL_TABLES
from tests.bruteforce.common import JsonNumber, parse_json

NON_NULLABLE_COLUMNS = {
    "organizations": "quota_credits quota_enabled quota_reset_day quota_type",
    "workflows": "created_at name status template_context_variables workflow_configurations",
    "workflow_definitions": """created_at is_current status template_context_variables workflow_configurations
        workflow_json""",
    "campaigns": """created_at logs name orchestrator_metadata organization_id rate_limit_per_second retry_config
        source_id state workflow_id""",
    "queued_runs": "context_variables created_at state",
    "workflow_runs": """annotations call_type cost_info created_at gathered_context initial_context logs mode state
        usage_info workflow_id""",
    "run_events": "received_at ts workflow_id",
    "carrier_webhooks": "kind provider received_at ts",
    "phone_numbers": "address carrier_config_id created_at is_active organization_id provider",
    "model_prices": "input_price provider_rank",
    "kb_documents": "created_at filename is_active organization_id processing_status retrieval_mode",
    "kb_document_revisions": """created_at filename is_active organization_id processing_status retrieval_mode
        revised_at document_id document_uuid""",
    "stored_files": "content modified_at",
}
PRESERVED_COLUMNS = {
    "queued_runs": "campaign_id source_uuid retry_count",
    "run_events": "event_type",
    "model_prices": "per_units",
    "kb_documents": "document_uuid",
    "stored_files": "kind",
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\u00a0\t",
    'say "hi", then\nleave',
    "back\\nslash\\",
    "ÉTÉ 😀",
    "{{first_name}}",
    "null",
    "0",
]
EDGE_CASE_NUMBERS = [
    JsonNumber(text)
    for text in ("0", "-3", "2.5", "1.50", "10.0", "180", "0.125", "1e-5", "0.00005")
]
EDGE_CASE_VALUES = [
    None,
    None,
    True,
    False,
    "12.5",
    "n/a",
    [],
    {},
    [None],
    ["x", 1],
    {"b": None, "a": [{}]},
]


def _serialize_json(value) -> str:
    """Serialize to JSON, preserving key order and mimicking another serializer's whitespace and escaping."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {_serialize_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + " ,".join(map(_serialize_json, value)) + " ]"
    return value.text if isinstance(value, JsonNumber) else json.dumps(value)


class _Fuzzer:
    def __init__(self, seed: int, rate: float):
        self.random, self.rate = random.Random(seed), rate

    def strikes(self, weight: float = 1) -> bool:
        return self.random.random() < self.rate * weight

    def text(self, text: str) -> str:
        return self.random.choice(
            [*EDGE_CASE_TEXTS, text.upper(), f"\u2003{text} ", f'"{text}"', text + "\n"]
        )

    def elements(self, elements: list, mutate) -> list:
        elements = [mutate(element) for element in elements]
        if elements and self.strikes(2):
            extra = self.random.choice(
                [
                    None,
                    self.random.choice(elements),
                    mutate(self.random.choice(elements)),
                ]
            )
            elements.insert(self.random.randrange(len(elements) + 1), extra)
        return elements

    def json_value(self, value):
        if self.strikes():
            type_mutations = [self.text(value)] * 8 if isinstance(value, str) else []
            type_mutations = (
                [value.text, *EDGE_CASE_NUMBERS]
                if isinstance(value, JsonNumber)
                else type_mutations
            )
            return self.random.choice(
                [*EDGE_CASE_VALUES, *EDGE_CASE_NUMBERS[:4], *type_mutations]
            )
        if isinstance(value, dict):
            return {
                key: self.json_value(item)
                for key, item in value.items()
                if not self.strikes(0.3)
            }
        return (
            self.elements(value, self.json_value) if isinstance(value, list) else value
        )

    def json_text(self, text: str) -> str:
        if self.strikes(0.5):
            return self.random.choice(
                [
                    text[:-1],
                    text + "}",
                    text + text,
                    f"[{text}]",
                    text + " ok",
                    "",
                    "{'a': 1}",
                ]
            )
        return (
            _serialize_json(self.json_value(parse_json(text)))
            if self.strikes(20)
            else text
        )

    def value(self, value, nullable: bool = True, value_pool: tuple = ()):
        if value is None or (nullable and self.strikes()):
            return None
        if value_pool and self.strikes():
            value = self.random.choice(value_pool)
        if isinstance(value, str) and isinstance(parse_json(value), dict):
            return self.json_text(value)
        if isinstance(value, dict):
            return {key: self.value(item) for key, item in value.items()}
        if isinstance(value, list) and value and isinstance(value[0], float):
            mutations = [
                [None, *value[1:]],
                [float("nan"), *value[1:]],
                value[1:],
                [],
                [2 * item for item in value],
            ]
            return self.random.choice(mutations) if self.strikes() else value
        if isinstance(value, list):
            return self.elements(value, self.value)
        if isinstance(value, datetime) and self.strikes(3):
            return value.replace(second=value.second // 20 * 20, microsecond=0)
        if isinstance(value, float) and self.strikes(3):
            return self.random.choice([0.0, 0.125, 2.675, 0.005, -0.5])
        is_single_line = isinstance(value, str) and "\n" not in value
        return self.text(value) if is_single_line and self.strikes() else value


def write_fuzzed_tables(
    sample_dir: Path, output_dir: Path, seed: int = 0, rate: float = 0.03
) -> None:
    """Write a fuzzed copy of the tables in ``sample_dir`` to ``output_dir``."""
    fuzzer = _Fuzzer(seed, rate)
    for table in (
        exported for exported in EXPORTED_TABLES if exported not in OPTIONAL_TABLES
    ):
        source = pq.read_table(sample_dir / f"{table.name}.parquet")
        rows, fuzzed_by_key = source.to_pylist(), {}
        preserved_columns = {*table.key, *PRESERVED_COLUMNS.get(table.name, "").split()}
        value_pools = {
            name: tuple(row[name] for row in rows if row[name] is not None)
            for name in source.column_names
        }
        for name in value_pools:
            if name.endswith("_id") and pa.types.is_integer(
                source.schema.field(name).type
            ):
                value_pools[name] += (987_654_321,) * (len(rows) // 4)
        if table.name == "stored_files":
            value_pools["content"] = ()
        keys = [tuple(row[name] for name in table.key) for row in rows]
        for key, row in zip(keys, rows, strict=True):
            fuzzed_by_key[key] = {
                name: (
                    value
                    if name in preserved_columns
                    else fuzzer.value(
                        value,
                        name not in NON_NULLABLE_COLUMNS[table.name].split(),
                        value_pools[name],
                    )
                )
                for name, value in row.items()
            }
        pq.write_table(
            pa.Table.from_pylist([fuzzed_by_key[key] for key in keys], source.schema),
            output_dir / f"{table.name}.parquet",
        )
