"""Single-node DuckDB SQL reference implementations of the reports, used for comparison in tests.

Each package keeps its statements in a ``sql`` folder, one file per result. A file may select from the
input tables and from any other file by name. The statements treat an XML document as well-formed if it
ends with its root's closing tag, which is enough to detect truncation.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# Comment prefix that marks a statement covering only some of its report's columns.
_PARTIAL_MARKER = "-- Leaves out"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _find_dependencies(sql: str) -> list[str]:
    return [
        name for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql) if name in _files()
    ]


def inline_dependencies(sql: str) -> str:
    """Build a self-contained statement by inlining every file that ``sql`` depends on as a CTE."""
    graph, pending = {}, _find_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _find_dependencies(_files()[name])
            pending += graph[name]
    ctes = [
        f"{name} AS (\n{_files()[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def load_statements(complete_only: bool = False) -> dict[str, str]:
    """Load each SQL file as a self-contained statement, keyed by result name."""
    return {
        name: inline_dependencies(sql)
        for name, sql in _files().items()
        if not (complete_only and _PARTIAL_MARKER in sql)
    }
