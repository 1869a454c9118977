"""Registry of named queries. Each takes a SparkSession and a folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental import queries as incremental
from starmill.learning import queries as learning
from starmill.loads import queries as loads
from starmill.mining import queries as mining
from starmill.plans import queries as plans
from starmill.previews import rules, steps
from starmill.quality import queries as quality
from starmill.reports import queries as reports
from starmill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    plans,
    quality,
    reports,
    incremental,
    streaming,
    mining,
    learning,
    rules,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
