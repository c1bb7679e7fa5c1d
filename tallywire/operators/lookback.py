"""Window aggregates over preceding slots, framed by time range rather than row count."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywire.frames import extend

# Each series is partitioned into blocks of this many slots, so a long series is not windowed in a single task.
BLOCK_SLOTS = 4096


class LookbackAggregate(NamedTuple):
    """An aggregate over the rows from ``oldest`` to ``newest`` slots back, where 0 is the current row."""

    aggregate: str
    oldest: int
    newest: int


def look_back(
    df: DataFrame,
    series_keys: Sequence[str],
    slot_seconds: int | str,
    num_partitions: int | None = None,
    /,
    **lookbacks: LookbackAggregate,
) -> DataFrame:
    """Add window aggregates over each row's preceding slots. A series must have at most one row per ``slot_ts``.

    Only rows a whole number of slots apart share a window. Rows near the end of a block are replicated
    into the next block as lookback history. All aggregates share one shuffle and one sort, using
    ``num_partitions`` partitions if given, or Spark's default otherwise.
    """
    if not lookbacks:
        return df
    max_lookback = max(lookback.oldest for lookback in lookbacks.values())
    block_size = max(BLOCK_SLOTS, max_lookback)
    slot_micros = f"({slot_seconds} * 1000000L)"
    offset = f"pmod(unix_micros(slot_ts), {slot_micros})"
    indexed = extend(
        df, _phase=offset, _slot=f"(unix_micros(slot_ts) - {offset}) DIV {slot_micros}"
    )
    replicated = extend(indexed, _home=f"_slot - pmod(_slot, {block_size})").selectExpr(
        "*",
        f"explode(IF(_slot + {max_lookback} < _home + {block_size}, array(_home), array(_home, _home + {block_size}))) AS _block",
    )
    if num_partitions:
        replicated = replicated.repartition(
            num_partitions, *series_keys, "_phase", "_block"
        )
    window = f"PARTITION BY {', '.join(series_keys)}, _phase, _block ORDER BY _slot"
    window_exprs = {
        name: f"{agg_expr} OVER ({window} RANGE BETWEEN {oldest} PRECEDING AND {newest} PRECEDING)"
        for name, (agg_expr, oldest, newest) in lookbacks.items()
    }
    return (
        extend(replicated, **window_exprs)
        .where("_block = _home")
        .drop("_phase", "_slot", "_home", "_block")
    )
