"""Reference SQL for the jobs' results, in DuckDB's dialect.

Each ``.sql`` file in this package defines one result over the input tables as simply as possible,
without optimizing for scale. The tests compare job output against these queries. A file may depend
on others, which it declares in a line such as ``-- uses: kept_sales, tract_routes``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def has_statement(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _load_sql_definitions()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = [
        f"{n} AS (\n{_load_sql_definitions()[n]})"
        for n in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
