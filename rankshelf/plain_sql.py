"""Loader for the `.sql` files next to the queries: independent reference implementations in DuckDB SQL.

A statement refers to the input tables by name. It declares dependencies on other statements with a
`-- uses: a, b` directive.
"""

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that `sql` depends on as CTEs."""
    dependencies = [
        name
        for line in USES_DIRECTIVE_PATTERN.findall(sql)
        for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement(name)})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Models and sketches have none."""
    return name in _files()
