"""Reference SQL statements that define the expected query results.

Each package stores them in its ``sql`` folder. They use the DuckDB dialect and read views named
after the raw extracts. They favor clarity over speed, and tests check the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL statement named {name}")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, statements)
    statements.setdefault(name, sql)


def with_ctes(query: str, *names: str) -> str:
    """Prepend the named statements and their transitive dependencies to ``query`` as CTEs."""
    statements: dict[str, str] = {}
    for name in names:
        _collect_dependencies(name, statements)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query, including its ``-- uses:`` dependencies."""
    return with_ctes(f"SELECT * FROM {name}", name)
