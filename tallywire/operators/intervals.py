"""Merge overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend
from tallywire.functions.periods import slot_start

_BUCKET_SECONDS = 60


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals (``since`` to ``until``) per key, summing ``sum_cols``.

    Intervals that start in the same minute are merged first to reduce the rows a hot key sends to a single task.
    """
    premerged = _merge_overlapping(
        extend(intervals, _block=slot_start("since", _BUCKET_SECONDS)),
        [*keys, "_block"],
        sum_cols,
    )
    return _merge_overlapping(premerged, keys, sum_cols)


def _merge_overlapping(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    sums = {name: f"sum({name})" for name in sum_cols}
    window = f"PARTITION BY {', '.join(keys)} ORDER BY since"
    prev_max_end = (
        f"max(until) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = extend(
        aggregate(intervals, [*keys, "since"], until="max(until)", **sums),
        _after_gap=f"since > {prev_max_end}",
    )
    islands = extend(flagged, _stretch=f"count_if(_after_gap) OVER ({window})")
    return aggregate(
        islands, [*keys, "_stretch"], since="min(since)", until="max(until)", **sums
    ).drop("_stretch")
