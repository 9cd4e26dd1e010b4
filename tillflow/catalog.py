"""Catalog of named queries and their reference SQL definitions.

A query is a function ``query_<name>(spark, data_dir)``. If it can be expressed in plain SQL, its definition is
in ``sql/<name>.sql`` next to its module. The SQL targets DuckDB and favors clarity over scalability, and the
tests compare the Spark output against it. In these files, ``$other`` expands to the query in ``other.sql``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

import tillflow

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PREFIX = "query_"
_PACKAGES = ("layers", "learning", "plans", "quality", "reports", "streaming")
_ROOT = Path(tillflow.__file__).parent
_SQL_FILES = {
    path.stem: path
    for package in _PACKAGES
    for path in _ROOT.glob(f"{package}/sql/*.sql")
}


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name without the ``query_`` prefix."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_ROOT / package)], f"{tillflow.__name__}.{package}."
        ):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix(_QUERY_PREFIX): query
                for name, query in members.items()
                if name.startswith(_QUERY_PREFIX)
            }
    return dict(sorted(queries.items()))


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the queries it references."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
