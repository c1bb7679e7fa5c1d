"""Roll up counters across nodes and over time, using each counter's aggregation rules from the catalog.

The order is fixed: the node aggregation combines all readings of a group within one slot, and the
time aggregation then combines those results. Rows have one column per counter, as formulas require.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, explode_variants
from tallywire.functions.periods import Period, slot_start
from tallywire.functions.sql import literal, is_in
from tallywire.sources.counters import CounterCatalog

# Period start for a quarter-hour row whose ``slot_seconds`` column holds the period length.
ROW_PERIOD_START = f"IF(slot_seconds > {Period.QUARTER_HOUR.seconds}, {slot_start('slot_ts', 'slot_seconds')}, slot_ts)"


def aggregate_by_slot(
    df: DataFrame, counters: CounterCatalog, keys: Sequence[str]
) -> DataFrame:
    """Apply each counter's node aggregation, returning one row per key and ``slot_ts``."""
    agg_exprs = {
        counter.column: counter.node_aggregation.of(counter.column)
        for counter in counters
    }
    return aggregate(df, [*keys, "slot_ts"], **agg_exprs)


def aggregate_by_period(
    df: DataFrame, counters: CounterCatalog, keys: Sequence[str], *periods: Period
) -> DataFrame:
    """Apply :func:`aggregate_by_slot`, then :func:`over_time`."""
    return over_time(aggregate_by_slot(df, counters, keys), counters, keys, *periods)


def over_time(
    slots: DataFrame,
    counters: CounterCatalog,
    keys: Sequence[str],
    *periods: Period,
    **extra_aggs: str,
) -> DataFrame:
    """Roll up one row per key and slot to one per key and period, identified by ``frequency`` and ``period_start``.

    Every period is aggregated directly from its slots, not from shorter periods. ``extra_aggs`` adds more aggregates.
    """
    exploded = explode_variants(
        slots,
        (
            {
                "frequency": literal(period.frequency),
                "period_start": period_start_expr(period),
            }
            for period in periods
        ),
    )
    if not extra_aggs and not any(map(_spans_multiple_slots, periods)):
        return exploded.drop("slot_ts")
    is_single_slot = is_in(
        "frequency",
        (period.frequency for period in periods if not _spans_multiple_slots(period)),
    )
    return aggregate(
        exploded,
        [*keys, "frequency", "period_start"],
        **_time_aggregates(counters, is_single_slot),
        **extra_aggs,
    )


def _spans_multiple_slots(period: Period) -> bool:
    return period not in (Period.FIVE_MINUTES, Period.QUARTER_HOUR)


def period_start_expr(period: Period) -> str:
    """Return the period start expression for a quarter-hour ``slot_ts``. Slots are never split into shorter periods."""
    return period.start("slot_ts") if _spans_multiple_slots(period) else "slot_ts"


def aggregate_by_row_period(
    slots: DataFrame, counters: CounterCatalog, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate like :func:`over_time`, reading each row's period length from ``slot_seconds``."""
    agg_exprs = (
        _time_aggregates(counters, f"slot_seconds <= {Period.QUARTER_HOUR.seconds}")
        | extra_aggs
    )
    return aggregate(
        extend(slots, period_start=ROW_PERIOD_START),
        [*keys, "slot_seconds", "period_start"],
        **agg_exprs,
    )


def _time_aggregates(
    counters: CounterCatalog, is_single_slot: str = "FALSE"
) -> dict[str, str]:
    """Build each counter's time aggregate. A single-slot period keeps the slot's value, as a count would return 1."""
    return {
        counter.column: f"IF({is_single_slot}, max({counter.column}), {counter.time_aggregation.of(counter.column)})"
        for counter in counters
    }


def add_member_rows(
    df: DataFrame, value_cols: Iterable[str], member_expr: str, period_start: str
) -> DataFrame:
    """Add a marker copy of each row with ``member`` set, ``value_cols`` null and ``slot_ts`` at the period start.

    Adding ``member`` to the grouping keys then yields one row per member and period to count. This shares
    the scan and shuffle of the values, whereas a distinct count would need a second one.
    """
    exploded = df.selectExpr("*", f"explode(array(NULL, {member_expr})) AS member")
    masked_values = {name: f"IF(member IS NULL, {name}, NULL)" for name in value_cols}
    return extend(
        exploded,
        slot_ts=f"IF(member IS NULL, slot_ts, {period_start})",
        **masked_values,
    )


def explode_levels(df: DataFrame, level_exprs: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per ``level`` at which its ``node`` is not null."""
    exploded = explode_variants(
        df,
        (
            {"level": literal(level), "node": node}
            for level, node in level_exprs.items()
        ),
    )
    return exploded.where("node IS NOT NULL")


def aggregate_levels_two_phase(
    df: DataFrame,
    keys: Sequence[str],
    level_exprs: Mapping[str, str],
    partial_exprs: Mapping[str, str],
    merge_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate to one row per key, ``level`` and ``node``. ``level_exprs`` maps each level to its node expression.

    Rows are pre-aggregated at the finest grain with ``partial_exprs``, so only the partials are exploded by level.
    """
    node_cols = {level: f"_node_{index}" for index, level in enumerate(level_exprs)}
    with_nodes = extend(
        df, **{node_cols[level]: node for level, node in level_exprs.items()}
    )
    partials = aggregate(with_nodes, [*keys, *node_cols.values()], **partial_exprs)
    return aggregate(
        explode_levels(partials, node_cols), ["level", "node", *keys], **merge_exprs
    )


def aggregate_by_level(
    df: DataFrame,
    counters: CounterCatalog,
    keys: Sequence[str],
    level_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate counters to one row per key, ``level``, ``node`` and ``slot_ts``."""
    return aggregate_levels_two_phase(
        df,
        [*keys, "slot_ts"],
        level_exprs,
        partial_node_aggregates(counters),
        final_node_aggregates(counters),
    )


def partial_node_aggregates(counters: CounterCatalog) -> dict[str, str]:
    """Build the partial aggregates for each counter's node aggregation, keyed by column name."""
    return {
        part.column(counter.column): part.of(counter.column)
        for counter in counters
        for part in counter.node_aggregation.parts
    }


def final_node_aggregates(counters: CounterCatalog) -> dict[str, str]:
    """Build aggregates that merge :func:`partial_node_aggregates` rows into counter values, keyed by column name."""
    return {
        counter.column: counter.node_aggregation.merged(counter.column)
        for counter in counters
    }
