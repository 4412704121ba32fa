"""Catalog of built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from queuetally.models import queries as models
from queuetally.plans import queries as plans
from queuetally.quality import queries as quality
from queuetally.reports import queries as reports
from queuetally.streaming import queries as streaming
from queuetally.tracing import conversions, measures, steps


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: query_fn
        for module in (
            plans,
            quality,
            reports,
            streaming,
            models,
            steps,
            measures,
            conversions,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }
