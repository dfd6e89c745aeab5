"""Independent DuckDB SQL reference implementations of each query.

Every package keeps these statements in its `sql` folder, one file per result. A statement may read
the feeds, registered as views under their file names, and any other statement by its name. The
tests compare each query with its reference SQL; production jobs do not depend on it.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every statement, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(name: str) -> str:
    """Inline a statement's transitive dependencies as CTEs, so it needs only the feed views."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced = dict.fromkeys(
            _TABLE_REFERENCE_PATTERN.findall(statements()[current])
        )
        dependencies[current] = [
            relation for relation in referenced if relation in statements()
        ]
        pending += [
            relation
            for relation in dependencies[current]
            if relation not in dependencies
        ]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
