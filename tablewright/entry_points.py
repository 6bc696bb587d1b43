"""Discover entry points: functions that build a DataFrame from a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright import plans, streaming


def _is_entry_point(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_expected_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not func.__name__.startswith("_")
    return (
        is_public and has_expected_params and signature.return_annotation == "DataFrame"
    )


def discover_entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map ``<subject>.<name>`` to each entry point in ``queries`` and ``inspection`` modules."""
    entry_points = {}
    modules = (
        module
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    for module in modules:
        *_, subject, basename = module.name.split(".")
        if basename in ("queries", "inspection"):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            entry_points |= {
                f"{subject}.{name}": func
                for name, func in members
                if func.__module__ == module.name and _is_entry_point(func)
            }
    return entry_points
