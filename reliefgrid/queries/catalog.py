"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.queries import (
    dashboards,
    drive,
    lake,
    mappings,
    models,
    places,
    reports,
    sheets,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' functions that take ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            sheets,
            mappings,
            places,
            drive,
            lake,
            dashboards,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
