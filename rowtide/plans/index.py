"""Plan lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import (
    audits,
    columns,
    feeds,
    mirrors,
    monitoring,
    past_states,
    restarts,
    sessions,
    wide_tables,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            mirrors,
            restarts,
            wide_tables,
            sessions,
            feeds,
            columns,
            past_states,
            audits,
            monitoring,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
