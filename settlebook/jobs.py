"""Job discovery. A job is a public function `(spark, data_dir, ...) -> DataFrame`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from settlebook import (
    audits,
    incremental,
    learning,
    models,
    plans,
    quality,
    reports,
    streaming,
)

Job = Callable[..., DataFrame]

_PACKAGES = (plans, models, quality, incremental, streaming, audits, reports, learning)


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _iter_modules() -> Iterator[ModuleType]:
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
