"""Fault injection helpers that simulate a cluster failure between a job's writes."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from callweave.sources.tables import Table
from callweave.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised in place of a write to simulate a job failure."""


@contextmanager
def crashes(plan: Mapping[str, Table]) -> Iterator[None]:
    """Fail writes to the table that ``plan`` maps each target to; ``plan`` may change while the patch is active."""
    original_write = Warehouse._write

    def write_or_crash(warehouse, table, *args, **kwargs):
        if plan.get(warehouse.target) == table:
            raise SimulatedCrash(table.name)
        return original_write(warehouse, table, *args, **kwargs)

    with patch.object(Warehouse, "_write", write_or_crash):
        yield


def crash_before_write(target: Path, table: Table):
    """Make writes to one table under ``target`` fail."""
    return crashes({str(target): table})
