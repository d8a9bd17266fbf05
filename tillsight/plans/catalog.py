"""Discovery of built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.queries"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs
