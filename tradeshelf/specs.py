"""Reference SQL for validating job output on sample data with DuckDB.

Each query is stored as ``sql/NAME.sql`` next to its job's code and reads from the input tables. The directive
``-- uses: a, b`` exposes other queries as tables, and ``-- given: a = b`` substitutes ``b`` for ``a`` in the
query and its dependencies. The jobs themselves never run this SQL.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_spec(name: str) -> bool:
    """Return whether the job has reference SQL. Estimates and models have no exact result to compare against."""
    return name in _load_statements()


def spec_sql(name: str) -> str:
    """Build a self-contained DuckDB query for the named spec, with its dependencies as CTEs."""
    overrides = dict(entry.split(" = ") for entry in _parse_directive(name, "given"))
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        nested_overrides = current != name and _parse_directive(current, "given")
        queries[current] = (
            spec_sql(current) if nested_overrides else _load_statements()[current]
        )
        dependencies[current] = (
            []
            if nested_overrides
            else [
                dep for dep in _parse_directive(current, "uses") if dep not in overrides
            ]
        )
        pending += dependencies[current]
    ctes = [
        f"given_{table} AS MATERIALIZED ({spec_sql(replacement)})"
        for table, replacement in overrides.items()
    ]
    ctes += [f"{table} AS (FROM given_{table})" for table in overrides]
    ctes += [
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _parse_directive(name: str, directive: str) -> list[str]:
    lines = re.findall(
        rf"^-- {directive}: (.*)$", _load_statements()[name], re.MULTILINE
    )
    return [entry for line in lines for entry in line.split(", ")]
