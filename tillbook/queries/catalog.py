"""Registry of all reports and jobs, with reference SQL for those that have exact results.

`sql/<name>.sql` defines a query's expected result in DuckDB SQL, using its default parameters and
ignoring scalability. The tests compare the two results. In these files, `{name}` expands to another
file's query, and a CTE named after an input overrides that input.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillbook.queries import (
    cleaning,
    customers,
    incremental,
    ingest,
    learned,
    monitoring,
    profiles,
    rates,
    refresh,
    revenue,
    streams,
)

TOPICS = (
    ingest,
    profiles,
    cleaning,
    rates,
    customers,
    revenue,
    refresh,
    incremental,
    monitoring,
    streams,
    learned,
)

_SQL = files("tillbook.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_specification(name: str) -> bool:
    """Return whether the query has reference SQL. Sketches, samples and models have none."""
    return (_SQL / f"{name}.sql").is_file()


def specification(name: str) -> str:
    """Return the reference SQL as a standalone DuckDB statement over views named after inputs."""
    sql_dir = _SQL if has_specification(name) else _SQL / "shared"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{specification(match[1])})", template
    )
