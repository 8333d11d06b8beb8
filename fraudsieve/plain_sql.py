"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify job output.

The queries are stored in ``sql`` directories next to the jobs and are written for clarity, not for scale.
A ``-- uses: a, b`` line makes the queries ``a`` and ``b`` available as CTEs with those names.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def plain_sql(name: str) -> str:
    """Build a self-contained query over the input tables, which must be registered under their own names."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        queries[cte_name] = next(_PACKAGE.glob(f"*/sql/**/{cte_name}.sql")).read_text(
            encoding="utf-8"
        )
        dependencies[cte_name] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", queries[cte_name], re.MULTILINE)),
        )
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in queries
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
