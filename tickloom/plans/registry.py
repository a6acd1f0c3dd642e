"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom.plans import (
    audits,
    backtests,
    bars,
    catalogue,
    derivatives,
    instruments,
    orders,
    reports,
    responses,
    streams,
)

QUERY_MODULES = (
    instruments,
    bars,
    derivatives,
    responses,
    orders,
    catalogue,
    audits,
    backtests,
    reports,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each module, keyed by name and in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
