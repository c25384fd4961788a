"""Reference SQL definitions of the queries, for validating results with an independent engine.

Each package stores them in a `sql` directory next to its code, in DuckDB's dialect. A definition reads the
tables of a data directory and can reference other definitions by file name, without the extension.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement with the named definition and its dependencies as ordered CTEs."""
    statements, ctes = _load_sql_statements(), {}

    def visit(current: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current]):
            if dependency in statements and dependency not in ctes:
                visit(dependency)
        ctes[current] = f"{current} AS MATERIALIZED (\n{statements[current]})"

    visit(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
