"""Registry for looking up predefined queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tomelens.plans import (
    categories,
    dump,
    edits,
    graph,
    pages,
    service,
    streams,
    topics,
    trends,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        dump,
        pages,
        service,
        trends,
        views,
        edits,
        categories,
        graph,
        topics,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(query_name: str) -> str | None:
    """Return the query's equivalent DuckDB statement, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
