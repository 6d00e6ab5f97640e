"""Look up query entry points and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

import porchlight
from porchlight import plans, streaming

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the outage jobs' ``queries`` modules. Each takes a session and data directory."""
    module_names = [
        module.name
        for pkg in (plans, streaming)
        for module in walk_packages(pkg.__path__, f"{pkg.__name__}.")
    ]
    return {
        name: function
        for module in map(
            import_module, (name for name in module_names if name.endswith(".queries"))
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in Path(porchlight.__file__).parent.rglob("*.sql")}


def sql(name: str) -> str:
    """Build the named DuckDB query over the input tables, including the ``.sql`` files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(table: str) -> None:
        if table in sql_files() and table not in ctes:
            query = sql_files()[table].read_text(encoding="utf-8")
            for dependency in _TABLE_NAME_PATTERN.findall(query):
                collect_ctes(dependency)
            ctes[table] = query

    collect_ctes(sql_files()[name].stem)
    cte_definitions = ",\n".join(
        f"{table} AS (\n{query})" for table, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
