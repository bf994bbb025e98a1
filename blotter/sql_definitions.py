"""Reference implementations of the jobs, written as DuckDB queries over the raw input tables.

Each definition is stored in ``sql/<name>.sql`` next to the job's code. It declares dependencies on
other definitions with a line such as ``-- uses: crime_star, dim_calendar``, and ``$name`` expands
to a shared SQL fragment. Tests compare every job's output with its definition, and analysts can
use the queries to verify a metric without Spark.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _FILES


def build_query(name: str) -> str:
    """Build a self-contained query for a definition, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _expand_sql(cte_name)
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _expand_sql(name: str) -> str:
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{_expand_sql(match[1])})", sql)
