"""Job discovery. A job is a function that requires only `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from barsmith import analytics, audits, models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (plans, streaming, audits, analytics, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                {
                    name: job
                    for name, job in members
                    if job.__module__ == module_info.name and _is_job(job)
                }
            )
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"]
        and function.__annotations__.get("return") is DataFrame
    )
