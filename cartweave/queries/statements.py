"""Load the reference SQL statements that define each query's expected result."""

import inspect
from collections.abc import Callable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def get_statement_path(query: Callable) -> Path:
    """Return the path of a query's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_statement(query: Callable) -> str:
    """Return a query's SQL with its dependencies inlined, ready to run on the base tables.

    A ``-- uses: a, b`` directive includes the sibling files ``a.sql`` and ``b.sql`` as CTEs
    named ``a`` and ``b``. Files in other directories are referenced by relative path.
    """
    path = get_statement_path(query)
    ctes = _resolve_dependencies(path, {})
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {path.stem}"


def _resolve_dependencies(path: Path, ctes: dict[str, str]) -> dict[str, str]:
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).split(","):
                _resolve_dependencies(path.parent / f"{name.strip()}.sql", ctes)
    ctes[path.stem] = sql
    return ctes
