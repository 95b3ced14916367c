"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slateworks.plans import (
    evaluation,
    features,
    ingestion,
    monitoring,
    quality,
    serving,
    streams,
    training,
    training_data,
)

_MODULES = (
    ingestion,
    quality,
    features,
    streams,
    training_data,
    training,
    evaluation,
    serving,
    monitoring,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
