"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from apronlog.queries import (
    analyses,
    flights,
    orders,
    raw_logs,
    read_model,
    services,
    updates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            flights,
            orders,
            updates,
            read_model,
            raw_logs,
            analyses,
            services,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query against the tables in ``data_dir``."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"no query is named {name}; there are {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
