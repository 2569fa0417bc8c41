"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``wardlight.queries``, keyed and sorted by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
