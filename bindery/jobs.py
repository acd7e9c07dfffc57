"""Registry of the jobs that can be run from the command line.

A job is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains the input
tables. Jobs that write tables take a third argument, ``target``: the warehouse directory to
write to. If omitted, they use a temporary warehouse scoped to the Spark application.
Reports that can also read a warehouse's tables take its directory as ``stored_in``. Any other
arguments have defaults.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("bindery.plans", "bindery.streaming")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def writes_tables(function: Callable[..., DataFrame]) -> bool:
    """Return True if the job writes tables, as indicated by a ``target`` parameter."""
    return "target" in inspect.signature(function).parameters


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
