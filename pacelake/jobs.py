"""Discover the built-in jobs: public functions whose only required parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("analytics", "audits", "models", "operators", "plans", "streaming")


def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the fitness tables, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"pacelake.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                {name: function for name, function in functions if _is_job(function)}
            )
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    required_params = [
        name
        for name, p in inspect.signature(function).parameters.items()
        if p.default is p.empty
    ]
    is_reader = function.__module__.startswith("pacelake.sources.")
    return (
        required_params == ["spark", "data_dir"]
        and not is_reader
        and not function.__name__.startswith("_")
    )
