"""Reference DuckDB SQL definitions over the input tables, used to cross-check job results.

Each definition is a ``.sql`` file next to its job. A ``-- uses: a, b`` line declares the other
definitions it depends on.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained query."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, flags=re.MULTILINE):
            for name in line.split(", "):
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies.setdefault(name, dependency_sql)

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
