"""Reference definitions of job outputs in DuckDB SQL, which the tests use as expected results.

Each definition is stored as ``sql/NAME.sql`` next to its job. It references input tables by name and other
definitions as ``{{NAME}}``.
"""

import functools
import re
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_find_sql_files())


def build_query(name: str) -> str:
    """Build a single SQL statement for a definition, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            for dependency in _REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = _REFERENCE_PATTERN.sub(r"\1", sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
