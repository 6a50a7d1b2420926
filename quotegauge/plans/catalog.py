"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotegauge.plans import (
    audits,
    charts,
    delivery,
    market,
    monitors,
    research,
    spreads,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name, in pipeline order."""
    return {
        name: value
        for module in (
            delivery,
            upkeep,
            charts,
            audits,
            spreads,
            market,
            monitors,
            research,
        )
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
