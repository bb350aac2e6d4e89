"""Every report and job by name: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "log",
    "diagnostics",
    "plans",
    "workload",
    "traces",
    "fleet",
    "sharing",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each function takes a session and a data folder, and has defaults for everything else."""
    modules = [import_module(f"maintlens.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
