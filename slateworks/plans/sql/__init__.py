"""Reference implementations of the queries in plain DuckDB SQL over the same tables, not optimized for scale.

``NAME.sql`` defines the query of that name, and ``parts/`` holds shared fragments. Inside a file, ``$name`` expands
to another definition as a subquery. The tests compare every query with its reference SQL.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Load the SQL for a query or shared fragment, recursively inlining ``$name`` references."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"({load_query_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
