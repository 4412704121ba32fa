"""Independent DuckDB SQL implementations of the queries, used by the tests to cross-check Spark's results.

Each query's SQL lives in ``sql/<query>.sql`` in its own package and reads views named after the input
tables. A ``$name`` placeholder expands to the shared fragment ``name.sql`` in ``operators`` or ``plans``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("operators", "plans")
]


def has_crosscheck_sql(query: Callable) -> bool:
    """Return whether ``query`` has a cross-check SQL file. Estimates and trained models have none."""
    return _get_sql_path(query).is_file()


def render_crosscheck_sql(query: Callable) -> str:
    """Return the fully expanded SQL for ``query`` with its default settings."""
    return expand_sql_fragments(_get_sql_path(query).read_text(encoding="utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder in ``sql`` with its shared fragment."""
    fragment_paths = {
        path.stem: path
        for sql_dir in _SHARED_SQL_DIRS
        for path in sql_dir.glob("*.sql")
    }
    while (
        expanded := re.sub(
            r"\$([a-z_]+)",
            lambda match: fragment_paths[match[1]].read_text(encoding="utf-8"),
            sql,
        )
    ) != sql:
        sql = expanded
    return sql


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
