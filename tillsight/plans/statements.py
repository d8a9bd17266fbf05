"""DuckDB reference queries that independently validate the Spark job results.

A SQL file declares its dependencies in lines of the form ``-- uses: a, b``. The SQL represents money
as integer ``ticks`` (1/10000) and ``cents``: dividing two integers produces a rounding tie only if
the true quotient is a tie, which makes ``round_even`` exact.
"""

from __future__ import annotations

import re
from collections.abc import KeysView
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> KeysView[str]:
    """Return the names of the available reference queries."""
    return _load_sql_files().keys()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
