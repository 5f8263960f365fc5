"""Ready-to-run plans: functions that take a SparkSession and the input data directory.

A plan only wires inputs to the library's jobs and reports. Plans that write output use a new
workspace under ``spark.checkpoint.dir``, then read the output back and return it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platerun.plans import (
    customers,
    history,
    live,
    maps,
    producer,
    recovery,
    sales,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (recovery, producer, history, live, maps, sales, customers)


def catalog() -> dict[str, Plan]:
    """Return all plans keyed by name. Plans are the public functions of the plan modules."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
