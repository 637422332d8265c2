"""Reference SQL for the models and jobs, used to cross-check the Spark code in DuckDB.

Each package keeps its statements in its ``sql`` directory. A statement can reference the extract's tables and any
other statement by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def build_standalone_query(name: str) -> str:
    """Build a query for the statement ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
