"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory, one file per query or shared CTE. They specify
query semantics without regard to scale, and the tests validate the Spark jobs against them. A line
such as ``-- uses: fact_rows, dim_seller`` declares a file's dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    definitions = _steps(name)
    body = definitions.pop(name)
    if not definitions:
        return body
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _steps(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    definitions = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            definitions |= _steps(dependency)
    return definitions | {name: _USES_PATTERN.sub("", sql)}
