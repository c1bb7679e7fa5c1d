"""Helpers for common DataFrame transformations that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.periods import TimeRange
from tallywire.functions.sql import identifier, named_struct


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def extend(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using the named expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def extend_with_barrier(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns that will be filtered on, behind a predicate pushdown barrier.

    Spark pushes a filter below a projection by inlining the projected expressions, which re-parses
    each row once per reference. It does not push through a generator, even a single-row one.
    """
    return explode_variants(df, [expressions])


def filter_with_barrier(df: DataFrame, condition: str) -> DataFrame:
    """Filter on a condition over many computed columns, using the barrier from :func:`extend_with_barrier`.

    Otherwise the optimizer would also infer a constraint for every combination of their aliases.
    """
    return extend_with_barrier(df, _passes=condition).where("_passes").drop("_passes")


def explode_variants(df: DataFrame, variants: Iterable[Mapping[str, str]]) -> DataFrame:
    """Explode each row into one row per variant, adding that variant's columns."""
    return df.selectExpr(
        "*",
        f"inline(array({', '.join(named_struct(**variant) for variant in variants)}))",
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, or return the distinct keys if none are given."""
    if not aggregates:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def prepare_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance the smaller side of a join whose other side may be skewed.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle. A side
    that was just grouped by the join key skips that shuffle unless its partitioning is reset.
    """
    return df.hint("rebalance")


def estimate_partition_count(
    df: DataFrame, max_per_partition: int, weight: str = "1"
) -> int:
    """Estimate how many partitions keep the row count, or total ``weight``, within ``max_per_partition``.

    The result is at least the default parallelism, so no core is idle. Spark sizes partitions by
    compressed bytes, which is a poor estimate for repetitive rows or rows that will be exploded.
    """
    total = df.selectExpr(f"sum({weight})").first()[0] or 0
    return max(
        ceil(total / max_per_partition), df.sparkSession.sparkContext.defaultParallelism
    )


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``position``.

    Spark also applies a row number limit before the shuffle, so each task sends few rows for a hot key.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return extend(df, position=row_number_expr).where(f"position <= {n:d}")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, keys, order, 1).drop("position")


def get_time_range(df: DataFrame, time_col: str) -> TimeRange | None:
    """Return the smallest range covering all timestamps in ``time_col``, or None if there are none."""
    min_us, max_us = df.selectExpr(
        f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
    ).first()
    if min_us is None:
        return None
    return TimeRange(
        *(
            datetime(1970, 1, 1) + timedelta(microseconds=micros)
            for micros in (min_us, max_us + 1)
        )
    )
