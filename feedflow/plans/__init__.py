"""Named queries. Each takes ``(spark, data_dir)``, runs a job or report on the tables in that
directory and returns the result.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. For queries expressible in SQL, ``sql/`` holds the reference SQL used by tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedflow.plans import calendar, coins, delivery, feeds, news, posts, subscribers


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (feeds, calendar, news, posts, coins, delivery, subscribers)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
