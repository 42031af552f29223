"""Registry of all named queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    customers,
    estimates,
    predictions,
    products,
    quality,
    reports,
    sales,
    storage,
    streams,
)

QUERY_MODULES = (
    reports,
    sales,
    customers,
    products,
    quality,
    storage,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
