"""Reference SQL defining the expected result of each named query.

The statements target DuckDB and favor readability over performance. They document the queries, and
the tests run them as an independent check.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_query_sql(query: Callable) -> str | None:
    """Read ``sql/<name>.sql`` from the query's package, or return ``None`` if it does not exist."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
