"""Data quality checks for KPI store rows and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, extend_with_barrier, project
from tallywire.functions.numbers import number
from tallywire.functions.periods import slot_seconds, slot_start
from tallywire.functions.sql import all_of
from tallywire.functions.text import is_filled
from tallywire.operators.lookback import BLOCK_SLOTS
from tallywire.session import resolve_output_dir
from tallywire.sinks.kpi_store import copy_to_store
from tallywire.sources.schemas import FEED_KEY, SCOPE_KEY, SERIES_KEY
from tallywire.sources.tables import Inputs, open_tables

_IS_COMPLETE = all_of(
    map(is_filled, ("nodename", *FEED_KEY, "datalevel", "networktype"))
)


def kpi_store_validation(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the rows with a complete key, and count rejected rows and invalid values per feed and level."""
    store_df = open_tables(spark, inputs).spread("kpi_store")
    valid_df = extend(
        store_df.where(_IS_COMPLETE),
        metajson=f"map_filter(metajson, (key, text) -> {is_filled('text')})",
    )
    copy_to_store(valid_df, f"{resolve_output_dir(spark, out_dir)}/validated_kpi_store")
    row_stats_df = extend_with_barrier(
        extend(
            store_df,
            accepted=_IS_COMPLETE,
            texts="coalesce(map_values(kpijson), array())",
        ),
        numbers=f"size(filter(texts, text -> {number('text')} IS NOT NULL))",
        blanks=f"size(filter(texts, text -> NOT {is_filled('text')}))",
    )
    return aggregate(
        row_stats_df,
        SCOPE_KEY,
        row_count="count(*)",
        rejected_count="count_if(NOT accepted)",
        empty_count="count_if(accepted AND numbers = 0)",
        number_count="sum(IF(accepted, numbers, 0))",
        blank_count="sum(IF(accepted, blanks, 0))",
        junk_count="sum(IF(accepted, size(texts) - numbers - blanks, 0))",
    )


def missing_slot_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find gaps in each series: consecutive slots with no numeric value between two populated slots.

    Populated slots are grouped into blocks of bounded size, so the per-series window only has to sort blocks.
    """
    store_df = extend(
        open_tables(spark, inputs).read("kpi_store"), seconds=slot_seconds("frequency")
    )
    populated_df = store_df.where(
        f"exists(map_values(kpijson), text -> {number('text')} IS NOT NULL)"
    )
    indexed_df = extend(
        populated_df,
        slot=f"unix_seconds({slot_start('slot_ts', 'seconds')}) DIV seconds",
    )
    blocks_df = aggregate(
        extend(indexed_df, block=f"slot DIV {BLOCK_SLOTS}"),
        [*SERIES_KEY, "seconds", "block"],
        slots="sort_array(collect_set(slot))",
    )
    lagged_df = extend(
        blocks_df,
        before=f"lag(element_at(slots, -1)) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY block)",
    )
    slots_df = lagged_df.selectExpr("*", "posexplode(slots) AS (at, slot)")
    return project(
        extend(slots_df, before="coalesce(get(slots, at - 1), before)").where(
            "slot - before > 1"
        ),
        *SERIES_KEY,
        gap_start="timestamp_seconds((before + 1) * seconds)",
        gap_end="timestamp_seconds((slot - 1) * seconds)",
        missing_slots="slot - before - 1",
    )
