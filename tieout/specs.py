"""Reference SQL (DuckDB dialect) specifying each command's output, used for testing and documentation.

Each spec lives in the ``sql`` folder next to the code it describes. It references the input tables by
name and can query other specs as tables. Specs favour readability over scalability.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def spec_names() -> list[str]:
    return list(_load_statements())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the specs that ``sql`` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def with_spec_ctes(sql: str) -> str:
    """Build a runnable query from ``sql`` by prepending the specs it depends on as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def get_spec_query(name: str) -> str:
    """Return the runnable reference query for a command."""
    return with_spec_ctes(_load_statements()[name])
