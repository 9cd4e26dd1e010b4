"""Load data quality checks from a TOML file, so teams can add checks without changing code."""

from __future__ import annotations

import tomllib
from collections import Counter
from importlib.resources import files as package_files
from typing import Any

from pyspark.sql import SparkSession

from tillflow.layers.staging import STAGING_VIEWS
from tillflow.quality.checks import Check
from tillflow.schemas import MARTS
from tillflow.sources import files

# Required settings for each kind of check.
_SETTINGS_BY_KIND = {
    "not_null": set(),
    "unique": set(),
    "accepted_values": {"values"},
    "relationships": {"to", "field"},
}


class InvalidChecksError(ValueError):
    """A file of data tests names something that does not exist."""


def read_checks(spark: SparkSession, path: str) -> list[Check]:
    """Read a checks file such as ``shop_checks.toml`` from any file system that Spark supports."""
    return parse_checks(files.read_text(spark, path))


def shop_checks() -> list[Check]:
    """Load the checks in the bundled ``shop_checks.toml``, which also serves as a template."""
    return parse_checks(
        package_files(__package__)
        .joinpath("shop_checks.toml")
        .read_text(encoding="utf-8")
    )


def parse_checks(text: str) -> list[Check]:
    """Parse checks from TOML. Unknown names raise an error, so a misspelled check is never silently skipped."""
    checks = []
    for relation, columns in tomllib.loads(text).items():
        if not isinstance(columns, dict) or not all(
            isinstance(specs, list) for specs in columns.values()
        ):
            raise InvalidChecksError(
                f"[{relation}] must give a list of tests for each column"
            )
        _require_columns(relation, *columns)
        checks += [
            _parse_check(relation, column, spec)
            for column, specs in columns.items()
            for spec in specs
        ]
    if duplicates := [
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    ]:
        raise InvalidChecksError(
            f"These tests are declared twice: {', '.join(duplicates)}"
        )
    return checks


def _parse_check(relation: str, column: str, spec: str | dict[str, Any]) -> Check:
    settings = dict(spec) if isinstance(spec, dict) else {"kind": spec}
    kind = settings.pop("kind", None)
    severity = settings.pop("severity", "error")
    error_context = f"on {relation}.{column}"
    if kind not in _SETTINGS_BY_KIND:
        raise InvalidChecksError(
            f"Unknown kind of test {kind!r} {error_context}; the kinds are {', '.join(_SETTINGS_BY_KIND)}"
        )
    if severity not in ("error", "warn"):
        raise InvalidChecksError(
            f"Unknown severity {severity!r} {error_context}; use 'error' or 'warn'"
        )
    if settings.keys() != _SETTINGS_BY_KIND[kind]:
        raise InvalidChecksError(
            f"The test {kind} {error_context} takes the settings {sorted(_SETTINGS_BY_KIND[kind])}"
        )
    target = (settings["to"], settings["field"]) if "to" in settings else None
    if target:
        _require_columns(*target)
    return Check(
        relation, column, kind, severity, tuple(settings.get("values", ())), target
    )


def _require_columns(relation: str, *columns: str) -> None:
    columns_by_relation = {view.name: view.columns for view in STAGING_VIEWS} | {
        mart.name: mart.schema.names for mart in MARTS
    }
    if relation not in columns_by_relation:
        raise InvalidChecksError(
            f"Unknown relation {relation!r}; the relations are {', '.join(columns_by_relation)}"
        )
    for column in columns:
        if column not in columns_by_relation[relation]:
            raise InvalidChecksError(
                f"Unknown column {column!r}; {relation} has {', '.join(columns_by_relation[relation])}"
            )
