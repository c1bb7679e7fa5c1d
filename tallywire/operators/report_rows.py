"""Build the rows of saved reports. All reports in a run share one KPI store scan and one join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, extend_with_barrier, project
from tallywire.functions.numbers import NULL_DOUBLE, number, round_half_up
from tallywire.functions.sql import literal
from tallywire.sources.kpi_store import prefilter_by_scope
from tallywire.sources.report_definitions import (
    EXCEPTION,
    TREND,
    Report,
    in_band,
    create_reports_df,
)
from tallywire.sources.schemas import SCOPE_KEY


def select_store_rows(store: DataFrame, reports: list[Report]) -> DataFrame:
    """Select each report's KPI store rows, joined to its definition. ``store`` must have a ``region`` column."""
    prefiltered = prefilter_by_scope(store, reports)
    if reports:
        start = min(report.first_time for report in reports)
        end = max(report.last_time for report in reports)
        prefiltered = prefiltered.where(
            f"slot_ts BETWEEN {literal(start)} AND {literal(end)}"
        )
    in_scope = prefiltered.join(
        create_reports_df(store.sparkSession, reports), list(SCOPE_KEY)
    )
    in_range = in_scope.where("slot_ts BETWEEN first_time AND last_time")
    return in_range.where("size(regions) = 0 OR array_contains(regions, upper(region))")


def build_report_rows(store: DataFrame, reports: list[Report]) -> DataFrame:
    """Return :func:`select_store_rows` output with the rounded ``kpi_values`` of each report's entries."""
    values_expr = f"transform(codes, code -> {round_half_up(number('kpijson[code]'))})"
    return extend_with_barrier(
        select_store_rows(store, reports), kpi_values=values_expr
    )


def apply_exception_filter(df: DataFrame) -> DataFrame:
    """Drop exception report rows that lack a tested value or match none of the alternative condition groups."""
    has_all_values = "forall(conditions, band -> kpi_values[band.entry] IS NOT NULL)"
    matches_any = f"exists(alternatives, bands -> forall(bands, band -> {in_band('kpi_values[band.entry]', 'band')}))"
    return df.where(
        f"report_type <> '{EXCEPTION}' OR {has_all_values} AND {matches_any}"
    )


def assign_cell_colours(df: DataFrame) -> DataFrame:
    """Return one row per non-null KPI value, with the ``colour`` of the first matching rule."""
    cells = df.selectExpr("*", "posexplode(kpi_values) AS (position, value)").where(
        "value IS NOT NULL"
    )
    return project(
        cells,
        *("report_id", "nodename", "slot_ts"),
        entry_no="position + 1",
        kpi_code="codes[position]",
        value="value",
        colour=f"get(filter(colours[position], band -> {in_band('value', 'band')}), 0).colour",
    )


def mask_trend_values(df: DataFrame) -> DataFrame:
    """Null out each trend report value that fails a condition on its KPI code."""
    passes_condition = (
        f"codes[band.entry] IS DISTINCT FROM codes[at] OR {in_band('value', 'band')}"
    )
    masked_value = f"IF(report_type <> '{TREND}' OR forall(conditions, band -> {passes_condition}), value, NULL)"
    return extend(
        df, kpi_values=f"transform(kpi_values, (value, at) -> {masked_value})"
    )


def explode_report_values(df: DataFrame) -> DataFrame:
    """Explode each report row into one row per distinct KPI code, with its ``value``."""
    cells = df.selectExpr("*", "posexplode(codes) AS (position, kpi_code)")
    deduplicated = cells.where("position + 1 = array_position(codes, kpi_code)")
    return project(
        deduplicated,
        "report_id",
        "nodename",
        "slot_ts",
        "kpi_code",
        value="kpi_values[position]",
    )


def build_time_axes(values: DataFrame) -> DataFrame:
    """Return each report's distinct timestamps, with a 1-based ``column_no`` and the axis ``width`` and bounds."""
    full_window = "PARTITION BY report_id ORDER BY slot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return extend(
        values.select("report_id", "slot_ts").distinct(),
        column_no="row_number() OVER (PARTITION BY report_id ORDER BY slot_ts)",
        width=f"CAST(count(*) OVER ({full_window}) AS INT)",
        first_slot=f"min(slot_ts) OVER ({full_window})",
        last_slot=f"max(slot_ts) OVER ({full_window})",
    )


def pivot_by_time(values: DataFrame, axes: DataFrame) -> DataFrame:
    """Pivot :func:`explode_report_values` output to one row per node and code, with ``cells`` aligned to the time axis.

    Only non-null values are collected, at most one per timestamp; gaps are padded with nulls afterwards.
    """
    group_keys = ("report_id", "nodename", "kpi_code", "first_slot", "last_slot")
    grouped = aggregate(
        values.join(axes, ["report_id", "slot_ts"]),
        [*group_keys, "width"],
        shown="sort_array(collect_list(struct(column_no, value)) FILTER (WHERE value IS NOT NULL))",
    )
    pad_before = f"array_repeat({NULL_DOUBLE}, cell.column_no - coalesce(get(shown, at - 1).column_no, 0) - 1)"
    pad_after = f"array_repeat({NULL_DOUBLE}, width - coalesce(try_element_at(shown, -1).column_no, 0))"
    cells_expr = f"concat(flatten(transform(shown, (cell, at) -> array_append({pad_before}, cell.value))), {pad_after})"
    return project(grouped, *group_keys, cells=cells_expr, shown_count="size(shown)")
