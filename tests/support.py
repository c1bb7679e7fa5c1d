"""Test helpers for building small input DataFrames and comparing results as plain Python values."""

import math
from collections import defaultdict
from datetime import datetime

from tallywire.session import create_small_df
from tallywire.sources.schemas import SCHEMAS


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def arrow_to_dicts(table):
    """Convert an Arrow table to a list of dicts, with maps as dicts and timestamps in naive UTC."""
    return [
        {key: _strip_timezone(value) for key, value in row.items()}
        for row in table.to_pylist(maps_as_pydicts="strict")
    ]


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in arrow_to_dicts(df.toArrow())]


def evaluate(spark, expression, values, kind="string"):
    """Evaluate a SQL expression over column ``x`` for each input value."""
    df = create_small_df(spark, ({"x": x} for x in values), f"x {kind}")
    return [result for (result,) in collect_tuples(df.selectExpr(expression))]


def table(spark, name, *rows):
    """Create a DataFrame from dicts using the named input schema. Omitted columns are null."""
    return create_small_df(spark, rows, SCHEMAS[name])


def list_data_files(folder):
    """Recursively find the data files in a directory, skipping hidden and metadata files."""
    return {
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    }


def _extract_floats(value, floats):
    """Append the value's floats to ``floats`` and return a hashable key with placeholders for them."""
    match value:
        case float():
            floats.append(value)
            return float
        case dict():
            return tuple(
                (key, _extract_floats(value[key], floats)) for key in sorted(value)
            )
        case list() | tuple():
            return tuple(_extract_floats(item, floats) for item in value)
    return value


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order can affect the result.
    """
    unmatched_by_key = defaultdict(list)
    unexpected = []
    for row in expected:
        unmatched_by_key[_extract_floats(row, floats := [])].append((floats, row))
    for row in actual:
        candidates = unmatched_by_key[_extract_floats(row, floats := [])]
        for candidate in candidates:
            if all(
                math.isclose(*pair, abs_tol=tolerance)
                for pair in zip(floats, candidate[0], strict=True)
            ):
                candidates.remove(candidate)
                break
        else:
            unexpected.append(row)
    missing = [row for candidates in unmatched_by_key.values() for _, row in candidates]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
        )
