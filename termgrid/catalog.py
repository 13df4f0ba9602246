"""Query registry: discovers public functions in the job modules whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from termgrid import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in vars(importlib.import_module(module.name)).items():
                is_public = (
                    inspect.isfunction(func)
                    and func.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public and list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = func
    return queries
