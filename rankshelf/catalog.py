"""Discovery of named queries: the public functions of the `queries` modules in `plans` and `streaming`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from rankshelf import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name. Each takes a session and a data directory."""
    queries = {}
    module_iterators = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    for module in chain.from_iterable(module_iterators):
        if module.name.endswith(".queries"):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    queries[name] = function
    return queries
