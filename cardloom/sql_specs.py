"""Reference SQL that specifies the expected result of each query.

A query function ``f`` may have an ``f.sql`` file next to its module. The SQL runs on DuckDB against
views named after the input tables and is not optimized for scale. Tests compare the two results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_spec(query_fn: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    spec_path = Path(inspect.getfile(query_fn)).with_name(f"{query_fn.__name__}.sql")
    return spec_path.read_text(encoding="utf-8") if spec_path.is_file() else None
