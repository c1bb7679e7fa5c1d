"""Parse the ``configuration`` column of rules and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import extend_with_barrier
from tallywire.functions.packed import parse_json_object


def with_parsed_settings(definitions_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Add a ``settings`` struct parsed from single-quoted JSON, which may be wrapped in double quotes.

    The struct is null if the configuration is missing or truncated.
    """
    json_expr = """trim(BOTH '"' FROM trim(configuration))"""
    return extend_with_barrier(
        definitions_df,
        settings=parse_json_object(json_expr, schema_ddl, single_quotes=True),
    )
