"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wavetally.queries import (
    benchmarks,
    disclosure,
    groups,
    ingestion,
    models,
    quality,
    reports,
    revisions,
    tables,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            tables,
            reports,
            quality,
            groups,
            benchmarks,
            models,
            revisions,
            disclosure,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
