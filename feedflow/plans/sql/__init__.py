"""DuckDB reference SQL for the named queries, run against views named after the input tables.

The SQL is written independently of the Spark code and serves as its test oracle. A file starting
with ``-- uses: a, b`` depends on the CTEs with those names in ``shared/``. The time zone is UTC.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read_sql_file(path: Path) -> tuple[str, list[str]]:
    sql = path.read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return sql, [name.strip() for name in dependencies]


def prepend_ctes(body: str, *cte_names: str) -> str:
    """Prepend the named shared CTEs and their transitive dependencies to ``body``."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql, dependencies = _read_sql_file(_SQL_DIR / "shared" / f"{name}.sql")
        for dependency in dependencies:
            add_cte(dependency)
        ctes[name] = sql

    for name in cte_names:
        add_cte(name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if cte_sql else body


def relation(name: str) -> str:
    """Return SQL that selects all rows from a shared CTE."""
    return prepend_ctes(f"FROM {name}", name)


def load_query_sql(name: str) -> str:
    """Load a query's SQL, including the shared CTEs it depends on."""
    body, dependencies = _read_sql_file(_SQL_DIR / f"{name}.sql")
    return prepend_ctes(body, *dependencies)
