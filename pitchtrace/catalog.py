"""Job discovery. A job is a public function whose required parameters are ``spark, folder``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from pitchtrace import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and _is_job(function)
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_job(function: Callable) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]
