"""Helpers for building Spark SQL expressions safely."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: str | float | bool | date | None) -> str:
    """Render a Python value as a SQL literal, escaping strings against injection and ``${variable}`` substitution."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case datetime():
            return f"TIMESTAMP '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def identifier(name: str) -> str:
    """Quote an arbitrary string as a column identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if there are no values."""
    in_list = ", ".join(sorted({literal(value) for value in values}))
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def choose(selector: str, results: Mapping, otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that looks up the selector's value in ``results``. Equal results share a branch."""
    values_by_result: dict[str, list] = {}
    for value, result in results.items():
        values_by_result.setdefault(result, []).append(value)
    branches = [
        f"WHEN {is_in(selector, values)} THEN {result}"
        for result, values in values_by_result.items()
    ]
    return f"CASE {' '.join(branches)} ELSE {otherwise} END" if branches else otherwise


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def map_without_nulls(entries: Mapping[str, str], value_type: str) -> str:
    """Build a map from literal string keys to expressions, dropping entries with null values."""
    pairs = ", ".join(f"{literal(key)}, {value}" for key, value in entries.items())
    return f"map_filter(CAST(map({pairs}) AS MAP<STRING, {value_type}>), (_key, _entry) -> _entry IS NOT NULL)"
