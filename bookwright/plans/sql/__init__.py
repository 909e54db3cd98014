"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

The queries are written for clarity and share no logic with the library; the tests compare their results. Each file
contains one query and can reference any other file by name. Timestamps are timezone-naive and in UTC.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named query with its dependencies included as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = (files(__name__) / f"{name}.sql").read_text()
    dependencies: dict[str, str] = {}
    for table_name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)):
        if has_statement(table_name):
            dependencies |= _resolve_dependencies(table_name)
    return dependencies | {name: query}
