"""Discovers the jobs in this package and indexes them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimdesk import jobs, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function whose parameters start with ``spark, input_dir``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, jobs, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "input_dir",
                ]
                if is_job and not name.startswith("_"):
                    jobs_by_name[name] = function
    return jobs_by_name
