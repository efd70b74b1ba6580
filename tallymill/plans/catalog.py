"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.plans import (
    analytics,
    audits,
    counter,
    files,
    models,
    rules,
    sales,
    text,
)

_MODULES = (sales, files, audits, analytics, counter, text, rules, models)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_description(plan: Callable[..., DataFrame]) -> str:
    """Return the first line of a plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]
