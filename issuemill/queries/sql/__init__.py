"""Independent reference implementations of the built-in queries, in plain DuckDB SQL.

There is one file per query. They are not optimized for scale, so they serve as a readable
specification of each result and as an oracle for the tests. `shared/views.sql` holds the
common table expressions, and `{{name}}` expands to the fragment `shared/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _expand_fragments(sql: str) -> str:
    def load_fragment(match: re.Match[str]) -> str:
        return _expand_fragments(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have an exact SQL reference implementation."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def build_sql_with_views(query_sql: str) -> str:
    """Build one statement over the tracker's tables from a query on shared views and fragments."""
    return _expand_fragments("{{views}}" + f"SELECT * FROM (\n{query_sql})")


def get_duckdb_sql(query_name: str) -> str:
    """Return the reference SQL statement for a built-in query."""
    return build_sql_with_views(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )
