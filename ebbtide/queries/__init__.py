"""Built-in queries over a directory of tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` contains the tables as ``<name>.parquet``. Any files a query writes go to a new scratch directory.
If a query can be expressed in plain SQL, a ``<QUERY>_SQL`` constant next to it holds the DuckDB reference SQL. That
SQL uses brute-force joins: it documents and tests the query on small datasets, and is not meant for large ones.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.queries import models, records, reports, rolling, streams, tables, windows

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: member
        for module in (rolling, windows, records, reports, tables, streams, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
