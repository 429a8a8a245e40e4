"""Reference SQL implementations of the jobs, used to validate their output with DuckDB.

Each package keeps its statements in a ``sql`` folder, one ``SELECT`` per file. A file may read the extracts
and any other statements that it declares as dependencies in a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def plain_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = [
            dep.strip()
            for line in _USES_PATTERN.findall(statements()[cte_name])
            for dep in line.split(",")
        ]
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
