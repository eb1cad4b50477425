"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cratebook.plans import (
    billing,
    changes,
    commissions,
    companies,
    contacts,
    crates,
    estimates,
    performance,
    predictions,
    preparation,
    quality,
    streams,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    preparation,
    contacts,
    crates,
    commissions,
    billing,
    performance,
    companies,
    quality,
    changes,
    streams,
    estimates,
    predictions,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
