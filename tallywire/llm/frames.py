"""Skew-aware joins and other DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.session import generate_run_name, get_shared_dir

# Maximum number of rows to broadcast. Callers only pass tables with a few fixed-width columns.
BROADCAST_ROWS = 200_000

_HOT_KEYS = 20_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch directory path that all executors can access."""
    return f"{get_shared_dir(spark)}/{purpose}/{generate_run_name()}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it differs from every lowercased column name."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table so that joining it to documents never sorts them.

    A small table is broadcast to avoid shuffling the documents. A larger one uses a shuffle hash join.
    """
    return (
        F.broadcast(table)
        if table.count() <= BROADCAST_ROWS
        else table.hint("shuffle_hash")
    )


def look_up(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    *,
    weight: str,
    spread: Column,
) -> DataFrame:
    """Left-join a narrow, materialized lookup table with unique keys, handling key skew in ``df``.

    The table's ``weight`` column holds the row count per key in ``df``. If the table is too large to
    broadcast, only its hot keys are broadcast. Their rows are salted by ``spread`` for the shuffle,
    and no other key can account for more than ``1 / _HOT_KEYS`` of the rows.
    """
    if table.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(join_keys), "left")
    value_cols = [name for name in table.columns if name not in join_keys]
    top_keys_df = table.orderBy(F.desc(weight), *join_keys).limit(
        min(_HOT_KEYS, BROADCAST_ROWS)
    )
    hot_df = top_keys_df.select(*join_keys, F.struct(*value_cols).alias("_hot"))
    # Derive the salt from the keys, because the optimizer would drop a constant salt from the join keys.
    cold_df = table.select(
        *join_keys,
        F.hash(*join_keys).alias("_salt"),
        F.struct(*value_cols).alias("_cold"),
    )
    salt = F.when(F.col("_hot").isNull(), F.hash(*join_keys)).otherwise(F.hash(spread))
    return (
        df.join(F.broadcast(hot_df), list(join_keys), "left")
        .withColumn("_salt", salt)
        .join(cold_df.hint("shuffle_hash"), [*join_keys, "_salt"], "left")
        .select(
            *df.columns,
            *(F.coalesce("_hot", "_cold")[name].alias(name) for name in value_cols),
        )
    )


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hash, so the result is deterministic regardless of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)
