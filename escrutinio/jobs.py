"""Discover the package's jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from escrutinio import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions whose first parameters are `spark, data_dir`, excluding `read_*`."""
    return dict(inspect.getmembers(module, _is_job))


def all_jobs() -> Jobs:
    """Return all jobs in the `plans` and `streaming` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(discover_jobs(import_module(module.name)))
    return jobs
