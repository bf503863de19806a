"""Discover queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starstream.queries import (
    governance,
    loads,
    log,
    monitoring,
    quality,
    recovery,
    reports,
    streams,
    transform,
)

QUERY_MODULES = (
    loads,
    streams,
    transform,
    reports,
    quality,
    recovery,
    governance,
    log,
    monitoring,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
