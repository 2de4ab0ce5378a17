"""Reference SQL (DuckDB dialect) that defines each job's expected output. It is not optimized for scale.

The queries are in the ``sql`` directory of each job's package, and tests validate the jobs against them.
"""

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load a job's reference SQL as a self-contained query over the raw tables."""
    return with_current_views(_read_sql(package, name))


def with_current_views(query: str) -> str:
    """Prepend the latest-record-per-key views (``current_orders``, ``current_lines``, ...) if ``query`` uses them."""
    return (
        f"{_read_sql('sources', 'current_rows')}SELECT * FROM (\n{query})"
        if "current_" in query
        else query
    )


def _read_sql(package: str, name: str) -> str:
    return (
        files("cratebook")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
