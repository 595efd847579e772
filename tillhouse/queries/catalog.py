"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    increments,
    marts,
    models,
    publishing,
    quality,
    reports,
    snowflake,
    staging,
    star,
    streams,
)

_MODULES = (
    staging,
    snowflake,
    star,
    marts,
    publishing,
    reports,
    quality,
    increments,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
