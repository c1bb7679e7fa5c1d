"""On-demand reports computed directly from the lake, for selections that no scheduled job precomputes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project, prepare_skew_join
from tallywire.functions.formula_sql import holds
from tallywire.functions.formula_syntax import CounterValue, KpiValue, operands, parse
from tallywire.functions.packed import attribute
from tallywire.functions.periods import (
    Period,
    TimeRange,
    date_key,
    add_seconds,
    format_week_range,
)
from tallywire.functions.sql import all_of, choose, identifier, literal
from tallywire.functions.text import matches_selection, canonical, null_to_dash
from tallywire.operators.kpis import KpiCalculator
from tallywire.operators.rollup import (
    explode_levels,
    partial_node_aggregates,
    final_node_aggregates,
    over_time,
    aggregate_by_period,
    aggregate_by_slot,
    add_member_rows,
)
from tallywire.plans.kpi_steps import evaluate_for_groups, lake_counters, load_kpis
from tallywire.session import resolve_output_dir, create_small_df
from tallywire.sinks.messages import publish
from tallywire.sinks.reports import export_report
from tallywire.sources.element_history import get_daily_locations
from tallywire.sources.inventory import (
    CUSTOM_AREA,
    GEOGRAPHY,
    NODE_AT_LEVEL,
    build_element_lookup,
    read_element_snapshots,
)
from tallywire.sources.lake import lake_days
from tallywire.sources.tables import Inputs, Tables, open_tables

_GEOGRAPHY_COLUMNS_BY_LEVEL = {
    f"L{depth}": GEOGRAPHY[:depth] for depth in range(len(GEOGRAPHY) + 1)
}


def _kpi_columns(kpis: KpiCalculator) -> dict[str, str]:
    return {f"kpi_{code}": kpis.value(code) for code in kpis.codes}


def _has_attributes(filters: Sequence[str]) -> str:
    """Build a SQL predicate for elements that match all ``KEY=value`` filters."""
    parsed_filters = (filter_spec.partition("=") for filter_spec in filters)
    return all_of(
        f"{attribute('attributes', key)} = {literal(value)}"
        for key, _, value in parsed_filters
    )


def _read_counters_with_host(
    tables: Tables, kpis: KpiCalculator, time_range: TimeRange
) -> DataFrame:
    return extend(lake_counters(tables, kpis, time_range), host=canonical("host"))


def _get_host_names(tables: Tables) -> DataFrame:
    return project(build_element_lookup(tables), "ne_name", host="entity")


def _join_daily_geography(
    readings_df: DataFrame, tables: Tables, snapshots: str | None
) -> DataFrame:
    if snapshots:
        dated_df = extend(readings_df, snapshot_date=date_key("slot_ts"))
        return dated_df.join(
            read_element_snapshots(tables.spark, snapshots), ["entity", "snapshot_date"]
        )
    enriched_df = readings_df.join(
        build_element_lookup(tables).select("entity", "created_at", *GEOGRAPHY),
        "entity",
    )
    return enriched_df.where(
        "created_at IS NULL OR to_date(created_at) <= to_date(slot_ts)"
    )


def on_demand_geo_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    level: str = "L2",
    areas: Sequence[str] = ("Norvask", "Ostrell", "Sudmére"),
    area_level: str = "L1",
    kpi_codes: Sequence[str] = ("1003", "1004", "1005", "1006"),
    counter_ids: Sequence[str] = ("105",),
    frequency: str = "PERHOUR",
    start: str | None = None,
    end: str | None = None,
    snapshots: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report KPIs and counters per area at ``level``, filtered to the given ``areas`` at ``area_level``.

    Empty ``areas`` selects all areas. A reading is included only if its element was in the inventory that day.
    Given a directory of daily ``snapshots``, each reading is attributed to its element's area as of that day.
    """
    if level not in _GEOGRAPHY_COLUMNS_BY_LEVEL or area_level.lower() not in GEOGRAPHY:
        raise ValueError("level must be L0 to L4, and area_level L1 to L4")
    tables = open_tables(spark, inputs)
    period = Period.named(frequency)
    group_keys = _GEOGRAPHY_COLUMNS_BY_LEVEL[level]
    kpis = load_kpis(tables, kpi_codes, counter_ids)
    readings_df = _join_daily_geography(
        lake_counters(tables, kpis, TimeRange.of(start, end)), tables, snapshots
    )
    filtered_df = readings_df.where(
        matches_selection(area_level.lower(), areas)
    ).dropna(subset=list(group_keys[-1:]))
    filled_df = extend(
        filtered_df, **{column: null_to_dash(column) for column in GEOGRAPHY}
    )
    report_df = project(
        evaluate_for_groups(filled_df, kpis, group_keys, period, count="entity"),
        *group_keys,
        **{f"{period.name.lower()}_ts": "period_start"},
        entity_count="entity_count",
        **_kpi_columns(kpis),
        **{
            f"counter_{counter_id}": kpis.counter_value(counter_id)
            for counter_id in counter_ids
        },
    )
    return export_report(report_df, out_dir, "geography")


def snapshot_geo_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    levels: Sequence[str] = ("PARENT", "L4", "L3", "L2", "L1", "L0"),
    kpi_codes: Sequence[str] = ("1003", "1004", "1006", "4001", "5001"),
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report hourly KPIs for each day in the range, grouped by each element's parent and areas as of that day.

    Locations come from the inventory history, so moving an element never changes results for earlier days.
    """
    tables = open_tables(spark, inputs)
    date_range = TimeRange.of(start, end).whole(Period.DAY)
    group_keys = ["level", "node"]
    kpis = load_kpis(tables, kpi_codes)
    node_columns = {level: f"node_{level}" for level in levels}
    locations_df = get_daily_locations(tables, lake_days(tables, date_range))
    entity_nodes_df = project(
        locations_df,
        "entity",
        "day",
        **{node_columns[level]: NODE_AT_LEVEL[level] for level in levels},
    )
    readings_df = extend(
        lake_counters(tables, kpis, date_range), day="date(slot_ts)"
    ).join(prepare_skew_join(entity_nodes_df), ["entity", "day"])
    with_members_df = add_member_rows(
        readings_df, kpis.counters.columns(), "entity", Period.HOUR.start("slot_ts")
    )
    partials_df = aggregate(
        with_members_df,
        [*node_columns.values(), "slot_ts", "member"],
        **partial_node_aggregates(kpis.counters),
    )
    final_aggs = final_node_aggregates(kpis.counters) | {"members": "count(member)"}
    per_slot_df = aggregate(
        explode_levels(partials_df, node_columns),
        [*group_keys, "slot_ts"],
        **final_aggs,
    )
    hourly_df = kpis.evaluate(
        over_time(
            per_slot_df,
            kpis.counters,
            group_keys,
            Period.HOUR,
            entity_count="sum(members)",
        )
    )
    report_df = project(
        hourly_df,
        *group_keys,
        "period_start AS hour_ts",
        "entity_count",
        **_kpi_columns(kpis),
    )
    return export_report(report_df, out_dir, "snapshot_geography")


def on_demand_timeshift_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    kpi_codes: Sequence[str] = ("1003", "1030", "1031", "1032"),
    rule: str = "IF(((KPI#1031)) < 60.5 && ((KPI#1030)) < 0, 1, 0)",
    start: str | None = "2024-12-29 19:00",
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report quarter-hour KPIs that compare each node with its history, and publish an alarm for each rule breach.

    The lake read is extended by the formulas' lookback window, so the first slot also has values.
    """
    tables = open_tables(spark, inputs)
    output_dir = resolve_output_dir(spark, out_dir)
    time_range = TimeRange.of(start, end)
    formula = parse(rule)
    rule_kpi_codes = [
        operand.code for operand in operands(formula) if isinstance(operand, KpiValue)
    ]
    rule_counter_ids = [
        operand.code
        for operand in operands(formula)
        if isinstance(operand, CounterValue)
    ]
    kpis = load_kpis(
        tables, [*kpi_codes, *rule_kpi_codes], rule_counter_ids, time_shifts=True
    )
    readings_df = _read_counters_with_host(
        tables,
        kpis,
        time_range.with_history(kpis.slots_back() * Period.QUARTER_HOUR.seconds),
    )
    evaluated_df = kpis.evaluate(
        aggregate_by_slot(readings_df, kpis.counters, ["host"]).join(
            _get_host_names(tables), "host"
        ),
        ["host"],
    )
    report_df = project(
        evaluated_df.where(time_range.contains("slot_ts")),
        *("host", "slot_ts", "ne_name"),
        **{f"kpi_{code}": kpis.value(code) for code in kpi_codes},
        breached=holds(formula, kpis.bind),
    )
    exported_df = export_report(report_df, output_dir, "time_shift")
    breaches_df = extend(
        exported_df.where("breached"),
        event_time="slot_ts",
        probable_cause=literal(rule),
    )
    publish(breaches_df, output_dir, "time_shift_raises")
    return exported_df


def on_demand_interface_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    kpi_codes: Sequence[str] = ("1001", "1005", "3001", "3002"),
    categories: Sequence[str] = ("INTERFACE", "QUEUE"),
    utc_offset_minutes: int = 330,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report quarter-hour KPIs per interface in local time. Only the interface's host must be in the inventory."""
    tables = open_tables(spark, inputs)
    kpis = load_kpis(tables, kpi_codes)
    readings_df = _read_counters_with_host(
        tables, kpis, TimeRange.of(start, end)
    ).where(matches_selection("upper(category)", categories))
    report_df = project(
        kpis.evaluate(
            aggregate_by_slot(readings_df, kpis.counters, ["host", "entity"]).join(
                _get_host_names(tables), "host"
            )
        ),
        *("host", "entity", "slot_ts"),
        display_name="concat(ne_name, substring(entity, length(substring_index(entity, '_', 1)) + 1))",
        local_time=f"date_format({add_seconds('slot_ts', utc_offset_minutes * 60)}, 'yyyy-MM-dd HH:mm')",
        **_kpi_columns(kpis),
    )
    return export_report(report_df, out_dir, "interface")


def on_demand_custom_area_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    members: Sequence[str] | DataFrame | None = None,
    member_filters: Sequence[str] = ("M1=ring-1",),
    kpi_codes: Sequence[str] = ("1003", "1004", "1007", "2001"),
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report quarter-hour KPIs for a set of hosts, aggregated as a single area.

    ``members`` is a list, or a DataFrame with a ``host`` column, of any size. If omitted, it defaults to
    the elements that match the ``KEY=value`` attribute filters.
    """
    tables = open_tables(spark, inputs)
    kpis = load_kpis(tables, kpi_codes)
    if members is None:
        members = project(
            build_element_lookup(tables).where(_has_attributes(member_filters)),
            host="entity",
        )
    elif not isinstance(members, DataFrame):
        members = create_small_df(
            spark, ({"host": host} for host in members), "host string"
        )
    hosts_df = project(members, host=canonical("host"))
    readings_df = _read_counters_with_host(tables, kpis, TimeRange.of(start, end)).join(
        hosts_df, "host", "left_semi"
    )
    report_df = project(
        evaluate_for_groups(readings_df, kpis, [], Period.QUARTER_HOUR, count="host"),
        slot_ts="period_start",
        area=literal(CUSTOM_AREA),
        host_count="host_count",
        **_kpi_columns(kpis),
    )
    return export_report(report_df, out_dir, "custom_area")


def on_demand_period_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    frequencies: Sequence[str] = ("PERWEEK", "PERMONTH", "PERYEAR"),
    kpi_codes: Sequence[str] = ("1003", "1006", "4001", "5001"),
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report KPIs per node by week, month and year, with human-readable period labels."""
    tables = open_tables(spark, inputs)
    periods = list(dict.fromkeys(map(Period.named, frequencies)))
    kpis = load_kpis(tables, kpi_codes)
    counters_df = aggregate_by_period(
        _read_counters_with_host(tables, kpis, TimeRange.of(start, end)),
        kpis.counters,
        ["host"],
        *periods,
    )
    report_df = project(
        kpis.evaluate(counters_df.join(_get_host_names(tables), "host")),
        *("frequency", "host"),
        period_label=choose(
            "frequency",
            {period.frequency: period.label("period_start") for period in periods},
        ),
        period_range=choose(
            "frequency", {Period.WEEK.frequency: format_week_range("period_start")}
        ),
        ne_name="ne_name",
        **_kpi_columns(kpis),
    )
    return export_report(report_df, out_dir, "period")


def on_demand_attribute_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    filters: Sequence[str] = ("M2=gold",),
    group_by: Sequence[str] = ("M1",),
    kpi_codes: Sequence[str] = ("1004", "1006", "1020"),
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report hourly mean KPIs for elements that match the ``KEY=value`` filters, grouped by region and attributes.

    Elements are weighted equally: their KPIs are averaged, not computed from the group's combined counters.
    """
    tables = open_tables(spark, inputs)
    kpis = load_kpis(tables, kpi_codes)
    group_exprs = {"l1": null_to_dash("l1")} | {
        key.lower(): null_to_dash(attribute("attributes", key)) for key in group_by
    }
    elements_df = project(
        build_element_lookup(tables).where(_has_attributes(filters)),
        "entity",
        "attributes",
        **group_exprs,
    )
    readings_df = lake_counters(tables, kpis, TimeRange.of(start, end)).join(
        elements_df, "entity", "left_semi"
    )
    hourly_df = aggregate_by_period(
        readings_df, kpis.counters, ["entity"], Period.HOUR
    ).withColumnRenamed("period_start", "hour_ts")
    report_df = aggregate(
        kpis.evaluate(hourly_df.join(kpis.with_attributes(elements_df), "entity")),
        ["hour_ts", *map(identifier, group_exprs)],
        entity_count="count(*)",
        **{name: f"avg({kpi_expr})" for name, kpi_expr in _kpi_columns(kpis).items()},
    )
    return export_report(report_df, out_dir, "attribute")
