"""Job discovery and DuckDB reference queries, which define results but aren't meant to scale.

Each query is stored in ``sql/<job>.sql`` and reads from views named after the input tables.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from tapeworks import jobs

_SQL_DIR = Path(__file__).with_name("sql")


def all_jobs() -> dict[str, Callable]:
    """Return the public functions defined in sibling modules, keyed by name."""
    modules = [
        info.name for info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if job.__module__ == module != __name__ and not name.startswith("_")
    }


def list_sql_jobs() -> list[str]:
    """List jobs that have reference SQL; estimate and model results can't be expressed that way."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_job_sql(job_name: str) -> str:
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the query's dependencies from ``sql/shared`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        path = _SQL_DIR / "shared" / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            dependencies |= {**_resolve_dependencies(sql), name: sql}
    return dependencies
