"""Reference SQL queries for validating job results with DuckDB.

A job's query is in `sql/<job>.sql` next to its module. Queries are written for clarity rather than
scale, and may reference the relations defined in `plans/sql` and the results of other jobs.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path


def _definition(name: str) -> str | None:
    plans = resources.files("loanloom.plans")
    candidates = (
        folder / "sql" / f"{name}.sql" for folder in (plans, *plans.iterdir())
    )
    return next((file.read_text() for file in candidates if file.is_file()), None)


def _resolve_shared_relations(query: str) -> dict[str, str]:
    """Return the definitions of a query's transitive dependencies, in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if definition := _definition(name):
            dependencies |= _resolve_shared_relations(definition) | {name: definition}
    return dependencies


def with_shared_ctes(query: str) -> str:
    """Return the query with the shared relations it references prepended as CTEs."""
    relations = _resolve_shared_relations(query) | {"result": query}
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM result"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query over the input tables, or None if it has no SQL version."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None
