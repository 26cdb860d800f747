"""Load the reference SQL queries stored next to the jobs. They define expected output and are not tuned for speed.

The queries run in DuckDB over views named after the landing tables, and the tests compare each job
with its query. Shared CTEs are defined once, in `plans/definitions`.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent / "plans" / "definitions"


@cache
def _load_definitions() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in sorted(_DEFINITIONS_DIR.glob("*.sql"))
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the shared CTEs that `sql` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in _load_definitions()
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql)
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_load_definitions()[dep]), dep]
        )
    )


def with_definitions(sql: str) -> str:
    """Prepend the shared CTEs that a query depends on."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_job_sql(job: Callable) -> str | None:
    """Load `<job name>.sql` from the job's directory and prepend its CTEs. Return None if the file is missing."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_definitions(sql_path.read_text("utf-8")) if sql_path.exists() else None
