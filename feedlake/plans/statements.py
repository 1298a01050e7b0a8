"""DuckDB SQL equivalents of the queries, used as an independent reference implementation in tests.

``sql/<query>.sql`` references the input tables by name. A ``-- uses: a, b`` directive includes other files as CTEs,
either queries or shared steps under ``sql/steps/``. Use ``a as b`` to alias a dependency.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def has_statement(query: str) -> bool:
    """Return whether the query has reference SQL. Estimates, models and JSON with unspecified formatting have none."""
    return (_SQL_DIR / f"{query}.sql").exists()


def _load_with_dependencies(name: str, alias: str | None = None) -> dict[str, str]:
    sql = (
        (_SQL_DIR / ("" if has_statement(name) else "steps") / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _load_with_dependencies(*dependency.split(" as "))
    return {**ctes, alias or name: sql}


def build_statement(query: str) -> str:
    """Build a self-contained SELECT statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)" for name, sql in _load_with_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query}"
