"""The built-in queries indexed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from garimpo.queries import (
    campaigns,
    features,
    ingestion,
    learning,
    monthly,
    ownership,
    publishing,
    registry,
    reports,
    streams,
    views,
)

_QUERY_MODULES = (
    ingestion,
    registry,
    features,
    ownership,
    views,
    reports,
    publishing,
    campaigns,
    monthly,
    streams,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
