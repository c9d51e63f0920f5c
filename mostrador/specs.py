"""Reference SQL that specifies each query's result, used to verify the Spark plans on an independent engine.

Each statement is stored as ``sql/NAME.sql`` in its query's package and is written in the DuckDB dialect. It reads the
source tables and may reference the result of any other statement by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def list_spec_names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_statements())


def build_spec_sql(name: str, statement: str | None = None) -> str:
    """Build a single query for spec ``name``, or for ``statement`` if given, with its dependencies as CTEs."""
    statements = _load_statements() | ({name: statement} if statement else {})
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = sorted(set(referenced_tables) & set(statements))
        pending.extend(set(dependencies[current]) - set(dependencies))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
