"""DuckDB reference SQL for the exact corpus queries, used to compute expected results in tests."""

from __future__ import annotations

from importlib.resources import files


def load_query_sql(name: str) -> str:
    """Load the named query's SQL, which expects each table registered as a view of that name."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
