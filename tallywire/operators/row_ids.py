"""Generate surrogate ids for rows inserted into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywire.frames import extend

_NUM_BUCKETS = 1024


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in use, or 0 if the table is empty."""
    return df.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, max_id: int
) -> DataFrame:
    """Assign unique ids greater than ``max_id`` to rows with distinct keys.

    Rows are hash-bucketed by key and numbered within each bucket, with ids interleaved across buckets.
    This avoids a global sort and is deterministic, so a retried task assigns the same ids.
    """
    keys_sql = ", ".join(keys)
    bucket = f"pmod(hash({keys_sql}), {_NUM_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {keys_sql})"
    return extend(
        df,
        **{id_col: f"{max_id + 1}L + {bucket} + ({row_number} - 1L) * {_NUM_BUCKETS}"},
    )
