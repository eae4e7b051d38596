"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridframe.queries import (
    adequacy,
    dispatch,
    fleet,
    learning,
    network,
    raw_cases,
    results,
    schedules,
    series,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    raw_cases,
    validation,
    network,
    fleet,
    series,
    dispatch,
    adequacy,
    schedules,
    results,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
