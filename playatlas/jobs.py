"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from playatlas import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return discover_jobs(*modules)
