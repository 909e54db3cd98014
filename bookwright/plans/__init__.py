"""Job and report entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables.

A plan only wires tables to library functions. Plans that write data use a new scratch directory and return the
stored results. To persist the output, call the job directly with your own target.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookwright.plans import audits, book, collectors, feeds, loaders, market, streams

Plan = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (feeds, collectors, loaders, book, audits, market, streams)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
