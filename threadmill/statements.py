"""Reference SQL for the queries, to run in DuckDB over views of the same tables.

The statements favor clarity over speed, and the tests compare each query with its reference SQL where available. Each
is stored as ``sql/<query>.sql`` next to the query's module and may use the CTEs in ``operators/sql/shared_views.sql``.
"""

from collections.abc import Callable
from importlib import resources


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT statement."""
    shared_views_file = (
        resources.files("threadmill.operators") / "sql" / "shared_views.sql"
    )
    return f"{shared_views_file.read_text('utf-8')}SELECT * FROM (\n{select_sql})"


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if the query has no SQL equivalent."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
