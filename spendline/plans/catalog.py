"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendline.plans import (
    distributions,
    ingest,
    maintenance,
    messaging,
    models,
    monitoring,
    rollups,
    serving,
    store,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    messaging,
    serving,
    store,
    maintenance,
    rollups,
    monitoring,
    streams,
    distributions,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
