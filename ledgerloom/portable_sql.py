"""Reference implementations of the jobs in plain SQL for DuckDB.

Each package keeps these queries in its ``sql`` folder, named after the job. They are written for
clarity rather than for scale, and the tests compare job output against them. A query that starts
with ``-- uses: a, b as c`` depends on the shared CTEs in ``_a.sql`` and ``_b.sql``, with the second
substituted for ``c``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(name for name in _files() if not name.startswith("_"))


def portable_sql(job_name: str) -> str:
    """Return the job's self-contained query over views named after the input tables."""
    return prepend_ctes(_files()[job_name].read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Prepend all shared CTEs that the query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        if uses_match := re.match(r"-- uses: (.+)", sql):
            for dependency in uses_match[1].split(", "):
                source, _, alias = dependency.partition(" as ")
                if (alias or source) not in ctes:
                    cte_sql = _files()[f"_{source}"].read_text(encoding="utf-8")
                    ctes[alias or source] = resolve_dependencies(cte_sql)
        return sql

    resolve_dependencies(query)
    if not ctes:
        return query
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{query})"
