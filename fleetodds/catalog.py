"""Discovery of the jobs that run on a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from fleetodds import plans, streaming
from fleetodds.plans import inputs


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in plans and streaming, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        if module is not inputs
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
