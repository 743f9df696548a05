"""Job discovery and lookup by name."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from callweave import plans, streaming


def _import_job_modules() -> list[ModuleType]:
    return [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name from the ``__all__`` of each module in ``callweave.plans`` and ``callweave.streaming``."""
    return {
        name: getattr(module, name)
        for module in _import_job_modules()
        for name in getattr(module, "__all__", ())
    }
