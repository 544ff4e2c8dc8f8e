"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwatch.plans import (
    alerts,
    drift,
    health,
    ingest,
    load_tables,
    metrics,
    models,
    monitor,
    outliers,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    load_tables,
    monitor,
    alerts,
    outliers,
    drift,
    health,
    metrics,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
