"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailtrail.plans import (
    audits,
    deliverability,
    engagement,
    feed,
    funnels,
    journeys,
    learned,
    live,
    upkeep,
)

_QUERY_MODULES = (
    feed,
    funnels,
    journeys,
    engagement,
    deliverability,
    audits,
    upkeep,
    live,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
