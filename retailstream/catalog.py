"""Discovery of entry points: public functions whose first two parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "streaming", "models")


def discover_entry_points(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the entry points in ``packages`` (all of ``PACKAGES`` by default), keyed by name."""
    entry_points = {}
    for package_name in packages or PACKAGES:
        package = importlib.import_module(f"retailstream.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            entry_points |= get_module_entry_points(
                importlib.import_module(module_info.name)
            )
    return entry_points


def get_module_entry_points(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the entry points defined in ``module``, keyed by name. Imported functions are excluded."""
    entry_points = {}
    for name, func in inspect.getmembers(module, inspect.isfunction):
        leading_params = list(inspect.signature(func).parameters)[:2]
        if (
            func.__module__ == module.__name__
            and not name.startswith("_")
            and leading_params == ["spark", "data_dir"]
        ):
            entry_points[name] = func
    return entry_points
