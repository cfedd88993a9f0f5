"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    changes,
    customers,
    deliveries,
    estimates,
    ledger,
    live,
    messages,
    reports,
    upkeep,
)


class QuerySpec(NamedTuple):
    """A query function and its reference SQL, or None if the result can't be expressed in SQL."""

    function: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: QuerySpec(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        ledger,
        deliveries,
        messages,
        changes,
        upkeep,
        reports,
        customers,
        live,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
