"""Reference SQL definitions of the expected query results.

Each query's definition is a ``.sql`` file of the same name next to its module. The definitions
target DuckDB and favor clarity over scalability: the tests compare the Spark jobs against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("shared_terms.sql")


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL over the input tables, or None if its result is not exact."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    shared_sql, query_sql = (
        file.read_text(encoding="utf-8") for file in (_SHARED_SQL_PATH, path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
