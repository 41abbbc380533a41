"""Discovers the jobs in `rollbook.plans` for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if is_module_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs
