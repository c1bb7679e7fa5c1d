"""Aggregate sample fields into one row per category, entity and slot, with counters pivoted into lanes.

Deltas are computed without a window or self-join. Cumulative counter readings are copied to the
next slot, so a single aggregation, mostly done before the shuffle, produces both the current and
the previous mean for each slot.
"""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, extend_with_barrier, filter_with_barrier
from tallywire.functions.aggregation import Aggregation
from tallywire.functions.numbers import NULL_DOUBLE, number
from tallywire.functions.periods import Period, add_seconds
from tallywire.functions.sql import any_of, literal
from tallywire.functions.text import NULL_STRING, filled
from tallywire.operators.lanes import Lane, LaneLayout

SLOT_KEY = ("category", "entity", "slot_ts")

# Trimmed text of a field from parse_numeric_fields, or null if it is numeric or a placeholder.
TEXT_VALUE = f"IF(value IS NULL, trim({filled('text')}), NULL)"


def parse_numeric_fields(fields_df: DataFrame, period: Period) -> DataFrame:
    """Add ``slot_ts`` and the parsed ``value`` to each field. ``value`` is null for non-numeric text."""
    return extend(
        extend_with_barrier(fields_df, value=number("text")),
        slot_ts=period.start("sample_ts"),
    )


def map_fields_to_counters(
    fields_df: DataFrame, lanes: LaneLayout, period: Period
) -> DataFrame:
    """Return one :func:`parse_numeric_fields` row per field and mapped counter, with ``counter_id`` and ``lane``.

    A sample's first field is kept even if it is unmapped, and ``opens_sample`` flags one of that field's rows.
    """
    mapped_df = fields_df.join(
        lanes.feeds(fields_df.sparkSession), ["category", "field"], "left"
    )
    filtered_df = mapped_df.where("lane IS NOT NULL OR field_no = 0")
    return parse_numeric_fields(
        extend(filtered_df, opens_sample="field_no = 0 AND repeats_field IS NOT TRUE"),
        period,
    )


def copy_to_next_slot(mapped_df: DataFrame, period: Period) -> DataFrame:
    """Copy each numeric cumulative reading to the next slot. ``own`` is true for originals and false for copies."""
    exploded_df = mapped_df.selectExpr(
        "*",
        "explode(IF(cumulative AND value IS NOT NULL, array(TRUE, FALSE), array(TRUE))) own",
    )
    return extend(
        exploded_df,
        slot_ts=f"IF(own, slot_ts, {add_seconds('slot_ts', period.seconds)})",
    )


def _mean_expr(lane: Lane, origin: str = "own") -> str:
    filter_clause = f"FILTER (WHERE lane = {lane.number} AND {origin})"
    return f"try_divide(sum(value) {filter_clause}, count(value) {filter_clause})"


def _delta_expr(lane: Lane) -> str:
    has_deltas = any(counter.cumulative for counter in lane.counters)
    return (
        f"{_mean_expr(lane)} - {_mean_expr(lane, 'NOT own')}"
        if has_deltas
        else NULL_DOUBLE
    )


def merge_samples(
    fields_df: DataFrame, lanes: LaneLayout, period: Period, with_texts: bool = False
) -> DataFrame:
    """Aggregate samples by :data:`SLOT_KEY`.

    Each row has ``host``, ``sample_count`` and the earliest ``arrived_at``. Each lane has the ``mean`` and
    count (``readings``) of its numeric values and, for a cumulative counter, the ``change`` from the
    immediately preceding slot. With ``with_texts``, it also has the latest non-numeric ``text`` (the
    greatest on ties), and ``mean`` is kept only where ``change`` is null, as slot values need it only then.
    """
    readings_df = copy_to_next_slot(
        map_fields_to_counters(fields_df, lanes, period), period
    )
    sample_aggs = {
        "sample_count": "count_if(own AND opens_sample)",
        "arrived_at": "min(arrived_at) FILTER (WHERE own)",
    }
    numeric_aggs = lanes.each(
        mean=_mean_expr,
        change=_delta_expr,
        readings=lambda lane: f"count(value) FILTER (WHERE lane = {lane.number} AND own)",
    )
    # The host is a prefix of the entity. Aggregating its length instead of the string allows hash aggregation.
    numeric_aggs["host_length"] = (
        "min(length(host)) FILTER (WHERE own AND opens_sample)"
    )
    if with_texts:
        merged_df = _merge_with_texts(readings_df, lanes, sample_aggs, numeric_aggs)
    else:
        merged_df = aggregate(
            readings_df,
            SLOT_KEY,
            **sample_aggs,
            **numeric_aggs,
            **lanes.each(text=lambda _: NULL_STRING),
        )
    return extend(merged_df, host="left(entity, host_length)").drop("host_length")


def _merge_with_texts(
    readings_df: DataFrame,
    lanes: LaneLayout,
    sample_aggs: dict[str, str],
    numeric_aggs: dict[str, str],
) -> DataFrame:
    """Aggregate numeric and text values in two stages.

    The first, larger stage uses text as a grouping key, which allows hash aggregation and keeps a slot's
    numeric values in one row. A second shuffle combines that row with the text rows. Means superseded
    by a delta compress poorly, so they are set to null before that shuffle.
    """
    with_text_df = extend(
        readings_df, word=TEXT_VALUE, word_lane="IF(value IS NULL, lane, NULL)"
    )
    latest_ts_expr = "max(sample_ts) FILTER (WHERE value IS NULL)"
    partial_df = aggregate(
        with_text_df,
        [*SLOT_KEY, "word_lane", "word"],
        **sample_aggs,
        **numeric_aggs,
        latest=latest_ts_expr,
    )
    mean_exprs = lanes.each(
        mean=lambda lane: f"IF({lane['change']} IS NULL, {lane['mean']}, NULL)"
    )
    latest_text_template = "(max(struct(latest, word)) FILTER (WHERE word IS NOT NULL AND word_lane = {})).word"
    return aggregate(
        extend(partial_df, **mean_exprs),
        SLOT_KEY,
        sample_count="sum(sample_count)",
        arrived_at="min(arrived_at)",
        **{name: f"max({name})" for name in numeric_aggs},
        **lanes.each(text=lambda lane: latest_text_template.format(lane.number)),
    )


def with_slot_values(
    merged_df: DataFrame,
    lanes: LaneLayout,
    keep_first: bool = False,
    count_texts: bool = False,
) -> DataFrame:
    """Set either ``value`` or ``text`` for each lane from :func:`merge_samples`, as stored in the lake.

    A cumulative counter yields its increase since the previous slot. A decrease is treated as a reset and
    yields null. A slot with no predecessor also yields null, unless ``keep_first`` retains its reading.
    A ``COUNT`` counter yields 1 if it has a numeric value or, with ``count_texts``, a text value.
    """
    result_exprs = {}
    for lane in lanes:
        change_column = lane["change"]
        text_column = lane["text"]
        value_expr = f"coalesce({change_column}, {lane['mean']})"
        is_cumulative = lane.holds(attrgetter("cumulative"))
        is_count = lane.holds(
            lambda counter: counter.node_aggregation is Aggregation.COUNT
        )
        should_drop = f"{is_cumulative} AND NOT coalesce({change_column} >= 0, {literal(keep_first)})"
        result_exprs[lane["value"]] = f"""CASE
            WHEN {should_drop} OR {value_expr} IS NULL AND {text_column if count_texts else NULL_STRING} IS NULL THEN NULL
            WHEN {is_count} THEN 1D
            ELSE {value_expr} END"""
        result_exprs[text_column] = (
            f"IF({should_drop} OR {is_count} OR {value_expr} IS NOT NULL, NULL, {text_column})"
        )
    return extend(merged_df, **result_exprs)


def slot_values(
    merged_df: DataFrame,
    lanes: LaneLayout,
    keep_first: bool = False,
    count_texts: bool = False,
) -> DataFrame:
    """Return the rows from :func:`with_slot_values` that have at least one non-null value or text."""
    has_data = any_of(
        f"{lane[name]} IS NOT NULL" for lane in lanes for name in ("value", "text")
    )
    return filter_with_barrier(
        with_slot_values(merged_df, lanes, keep_first, count_texts), has_data
    )


def _has_measured_value(lane: Lane) -> str:
    """Build a SQL predicate for whether formulas can use the lane's value: non-null and not an attribute."""
    return f"{lane['value']} IS NOT NULL AND {lane.holds(lambda counter: not counter.attribute)}"


def filter_measured_values(merged_df: DataFrame, lanes: LaneLayout) -> DataFrame:
    """Return the rows from :func:`with_slot_values` that have a value usable in formulas."""
    return filter_with_barrier(
        with_slot_values(merged_df, lanes), any_of(map(_has_measured_value, lanes))
    )
