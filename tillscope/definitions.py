"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a report's output without regard
to scalability, and the tests validate the Spark code against them. A definition may reference another by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the definitions that a statement transitively depends on, in topological order."""
    direct_deps = filter(has_definition, _TABLE_REFERENCE_PATTERN.findall(statement))
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_definitions()[name]), name]
        )
    )


def has_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _load_definitions()


def with_definitions(statement: str) -> str:
    """Prepend the referenced definitions as CTEs, so that the statement depends only on the source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]}\n)"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\n{statement}" if ctes else statement


def definition_sql(name: str) -> str:
    """Return a self-contained SQL query that computes the named result."""
    return with_definitions(f"SELECT * FROM {name}")
