"""All jobs and reports, exposed as functions of `(spark, data_dir)`, where `data_dir` holds the input tables.

Inputs are never modified. A query that writes output uses a new folder under `spark.checkpoint.dir`
and returns rows read back from there. Queries that can be expressed in SQL have an equivalent in `sql/`.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "files",
    "merges",
    "fire_index",
    "features",
    "requests",
    "dashboards",
    "audits",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
