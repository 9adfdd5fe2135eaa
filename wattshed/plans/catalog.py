"""Discovery of runnable plans by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattshed import plans


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))
