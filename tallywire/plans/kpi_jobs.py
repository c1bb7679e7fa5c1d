"""Scheduled KPI jobs. Each stores one KPI map per node and period, and returns one row per KPI."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, first_row_per_key, project
from tallywire.functions.packed import attribute_map
from tallywire.functions.periods import Period, TimeRange
from tallywire.functions.sql import literal, is_in
from tallywire.functions.text import is_filled
from tallywire.operators.kpis import KpiCalculator
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.rollup import (
    over_time,
    aggregate_by_level,
    aggregate_by_period,
    aggregate_by_slot,
)
from tallywire.operators.slot_values import filter_measured_values, slot_values
from tallywire.plans.audit import record_inputs, record_integrity
from tallywire.plans.kpi_steps import (
    build_element_kpi_maps,
    lake_counters,
    load_kpis,
    compute_slot_counters,
)
from tallywire.plans.loads import landed_files, merge_fields_by_slot, read_polled_fields
from tallywire.session import (
    collect_bounded,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from tallywire.sinks.kpi_store import explode_kpi_map, store_maps
from tallywire.sinks.lake import write_lake
from tallywire.sources.archives import decompress_archives
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.formulas import FormulaCatalog
from tallywire.sources.inventory import (
    NODE_AT_LEVEL,
    LOCATION_COLUMNS,
    build_element_lookup,
    levels,
    get_measured_elements,
    get_element_locations,
)
from tallywire.sources.landing import landed_fields, count_raw_files
from tallywire.sources.tables import Inputs, open_tables


def quarter_hour_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    vendor: str | None = None,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute quarter-hour KPIs from raw polls for every element, parent node and area.

    Also writes the counters to the lake and records each element's delivery status and the input
    sample count. Every level is aggregated directly from element values, never from the
    averages of the level below.
    """
    tables = open_tables(spark, inputs)
    period = Period.QUARTER_HOUR
    out = resolve_output_dir(spark, out_dir)
    time_range = TimeRange.of(start, end).whole(period)
    vendor_filter = f"vendor = {literal(vendor)}" if vendor else "TRUE"
    kpis = load_kpis(tables)
    layout = LaneLayout(kpis.catalog)
    inventory = get_measured_elements(tables, parents=True).select(
        *LOCATION_COLUMNS, "vendor", "ne_name", "ne_type", "attributes"
    )
    polls_by_slot = merge_fields_by_slot(
        read_polled_fields(tables, period, time_range), layout, period, time_range
    )
    reused_dfs = (kpis.with_attributes(inventory.where(vendor_filter)), polls_by_slot)
    elements, merged = run_concurrently(
        spark, [partial(materialize, df) for df in reused_dfs]
    )
    lake_values = slot_values(merged, layout, count_texts=True).join(
        tables.lookup(elements), "entity"
    )
    measured_values = filter_measured_values(merged, layout).join(
        tables.lookup(elements), "entity"
    )
    kpi_maps = _build_kpi_maps_by_level(
        measured_values,
        layout,
        tables.lookup(elements),
        kpis.within(_collect_categories(merged, kpis)),
    )
    stored, *_ = run_concurrently(
        spark,
        [
            partial(
                store_maps,
                kpi_maps,
                ["vendor", "level", "node"],
                period,
                f"{out}/kpis_quarter_hourly",
            ),
            partial(write_lake, lake_values, layout, period, out),
            partial(_track_deliveries, merged.where("sample_count > 0"), elements, out),
        ],
    )
    return stored.where(vendor_filter).selectExpr(
        "vendor", "level", "node", "period_start AS slot_ts", "kpi_code", "value"
    )


def _track_deliveries(deliveries: DataFrame, elements: DataFrame, out: str) -> None:
    statuses = record_integrity(deliveries, elements, out).withColumnRenamed(
        "slot_ts", "audit_time"
    )
    record_inputs(
        aggregate(statuses, ["vendor", "audit_time"], sample_count="sum(sample_count)"),
        f"{out}/poll_audit",
    )


def _collect_categories(df: DataFrame, kpis: KpiCalculator) -> set[str]:
    """Collect the KPI counter categories in ``df``. The catalog covers all feeds, but polls contain only a few categories."""
    matched = df.where(
        is_in("category", (counter.category for counter in kpis.counters))
    )
    return {
        category
        for (category,) in collect_bounded(
            matched.select("category").distinct(), "categories"
        )
    }


def _build_kpi_maps_by_level(
    measured_values: DataFrame,
    layout: LaneLayout,
    elements: DataFrame,
    kpis: KpiCalculator,
) -> DataFrame:
    keys = ["vendor", "level", "node"]
    counters = layout.side_by_side(
        measured_values.where(is_filled("vendor")), kpis.counters
    )
    element_counters = aggregate_by_slot(
        extend(counters, level="'ELEMENT'", node="entity"), kpis.counters, keys
    )
    rollup_levels = {
        level: node_expr
        for level, node_expr in NODE_AT_LEVEL.items()
        if level != "ELEMENT"
    }
    node_counters = element_counters.unionByName(
        aggregate_by_level(counters, kpis.counters, ["vendor"], rollup_levels)
    )
    attributes = project(elements, "attributes", level="'ELEMENT'", node="entity")
    evaluated = kpis.evaluate(node_counters.join(attributes, ["level", "node"], "left"))
    return project(evaluated, *keys, period_start="slot_ts", kpis=kpis.value_map())


def multi_vendor_file_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute quarter-hour KPIs per element from all vendors' landed files, in any of the three supported formats."""
    tables = open_tables(spark, inputs)
    period = Period.QUARTER_HOUR
    out = resolve_output_dir(spark, out_dir)
    time_range = TimeRange.of(start, end).whole(period)
    files = landed_files(tables, time_range)
    decompressed, kpis = run_concurrently(
        spark,
        [partial(materialize, decompress_archives(files)), partial(load_kpis, tables)],
    )
    counters = compute_slot_counters(landed_fields(files, decompressed), kpis).where(
        time_range.contains("slot_ts")
    )
    kpi_maps = build_element_kpi_maps(
        counters.withColumnRenamed("slot_ts", "period_start"), tables, kpis
    )
    write_kpis = partial(
        store_maps, kpi_maps, ["entity"], period, f"{out}/kpis_from_files"
    )
    write_audit = partial(
        record_inputs, count_raw_files(files, decompressed), f"{out}/raw_file_audit"
    )
    stored, _ = run_concurrently(spark, [write_kpis, write_audit])
    return stored.selectExpr(
        "entity", "period_start AS slot_ts", "kpi_code", "vendor", "ne_id", "value"
    )


def five_minute_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute five-minute KPIs per element from the lake's five-minute rows."""
    tables = open_tables(spark, inputs)
    period = Period.FIVE_MINUTES
    kpis = load_kpis(tables)
    time_range = TimeRange.of(start, end).whole(period)
    counters = aggregate_by_period(
        lake_counters(tables, kpis, time_range, period),
        kpis.counters,
        ["entity"],
        period,
    )
    path = f"{resolve_output_dir(spark, out_dir)}/kpis_five_minutes"
    stored = store_maps(
        build_element_kpi_maps(counters, tables, kpis), ["entity"], period, path
    )
    return stored.selectExpr(
        "entity", "period_start AS slot_ts", "kpi_code", "vendor", "ne_id", "value"
    )


def hourly_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute hourly KPIs per element from the lake. Counters are aggregated; KPIs are never averaged."""
    tables = open_tables(spark, inputs)
    period = Period.HOUR
    kpis = load_kpis(tables)
    time_range = TimeRange.of(start, end).whole(period)
    hourly_counters = aggregate_by_period(
        lake_counters(tables, kpis, time_range), kpis.counters, ["entity"], period
    )
    path = f"{resolve_output_dir(spark, out_dir)}/kpis_hourly"
    stored = store_maps(
        build_element_kpi_maps(hourly_counters, tables, kpis), ["entity"], period, path
    )
    return stored.selectExpr(
        "entity", "period_start AS hour_ts", "kpi_code", "vendor", "ne_id", "value"
    )


def daily_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute each vendor's daily KPIs for every parent node and geography level from the lake."""
    tables = open_tables(spark, inputs)
    period = Period.DAY
    keys = ["vendor", "level", "node"]
    kpis = load_kpis(tables)
    time_range = TimeRange.of(start, end).whole(period)
    elements = get_element_locations(tables, "vendor").where(is_filled("vendor"))
    counters = (
        lake_counters(tables, kpis, time_range).drop("vendor").join(elements, "entity")
    )
    node_counters = aggregate_by_level(
        counters,
        kpis.counters,
        ["vendor"],
        levels("PARENT", "L4", "L3", "L2", "L1", "L0"),
    )
    daily_kpis = kpis.evaluate(over_time(node_counters, kpis.counters, keys, period))
    kpi_maps = project(daily_kpis, *keys, "period_start", kpis=kpis.value_map())
    stored = store_maps(
        kpi_maps, keys, period, f"{resolve_output_dir(spark, out_dir)}/kpis_daily"
    )
    return stored.selectExpr(*keys, "to_date(period_start) AS day", "kpi_code", "value")


def weekly_monthly_kpi_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute weekly and monthly KPIs per element in one pass over the lake. Week keys use the ISO year."""
    tables = open_tables(spark, inputs)
    out = resolve_output_dir(spark, out_dir)
    periods = (Period.WEEK, Period.MONTH)
    kpis = load_kpis(tables)
    time_range = TimeRange.of(start, end)
    counters = lake_counters(
        tables, kpis, time_range.whole(Period.MONTH).whole(Period.WEEK)
    )
    period_counters = aggregate_by_period(counters, kpis.counters, ["entity"], *periods)
    kpi_maps = materialize(
        build_element_kpi_maps(period_counters, tables, kpis, "frequency")
    )

    def write_period_kpis(period: Period) -> DataFrame:
        period_maps = kpi_maps.where(
            f"frequency = '{period.frequency}' AND {time_range.whole(period).contains('period_start')}"
        )
        return project(
            store_maps(
                period_maps, ["entity"], period, f"{out}/kpis_{period.job_type.lower()}"
            ),
            job_type=literal(period.job_type),
            entity="entity",
            period_start="to_date(period_start)",
            kpi_code="kpi_code",
            period_key=period.key("period_start"),
            value="value",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(write_period_kpis, period) for period in periods]
        ),
    )


def attribute_level_kpis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    attributes: Sequence[str] = ("M1", "M2", "TAC"),
    frequency: str = "PERHOUR",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute KPIs grouped by inventory attributes, such as ring, controller or tracking area.

    Each attribute is a ``level`` and each of its values is a ``node``. Element counters are aggregated per node.
    """
    tables = open_tables(spark, inputs)
    period = Period.named(frequency)
    keys = ["level", "node"]
    kpis = load_kpis(tables)
    elements = project(
        build_element_lookup(tables),
        "entity",
        nodes=attribute_map("attributes", attributes),
    )
    counters = lake_counters(tables, kpis, TimeRange.of(start, end).whole(period)).join(
        elements, "entity"
    )
    node_counters = aggregate_by_level(
        counters,
        kpis.counters,
        [],
        {key: f"nodes[{literal(key)}]" for key in attributes},
    )
    evaluated = kpis.evaluate(over_time(node_counters, kpis.counters, keys, period))
    return explode_kpi_map(evaluated, kpis.value_map()).select(
        *keys, "period_start", "kpi_code", "value"
    )


def kpi_timeshift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate KPIs that reference a KPI from an earlier quarter-hour. Missing slots are not filled from other slots."""
    tables = open_tables(spark, inputs)
    formulas = FormulaCatalog.load(tables)
    kpis = KpiCalculator(
        CounterCatalog.load(tables), formulas, formulas.shifted_codes()
    )
    slot_kpis = kpis.evaluate(
        aggregate_by_slot(lake_counters(tables, kpis), kpis.counters, ["entity"])
    )
    return explode_kpi_map(slot_kpis, kpis.value_map()).select(
        "entity", "slot_ts", "kpi_code", "value"
    )


def network_busy_hour_kpis(
    spark: SparkSession, inputs: Inputs, *, traffic_counter: str = "101"
) -> DataFrame:
    """Compute regional KPIs for each day's busy hour, the hour with the highest network-wide traffic."""
    tables = open_tables(spark, inputs)
    kpis = load_kpis(tables, counter_ids=[traffic_counter])
    counters = lake_counters(tables, kpis).join(
        build_element_lookup(tables).select("entity", "l1"), "entity"
    )
    agg_exprs = {
        counter.column: counter.node_aggregation.of(counter.column)
        for counter in kpis.counters
    }
    traffic_expr = f"sum({kpis.counter_value(traffic_counter)})"
    slot_counters = materialize(
        aggregate(counters, ["l1", "slot_ts"], traffic=traffic_expr, **agg_exprs)
    )
    slot_traffic = extend(
        slot_counters.where("traffic IS NOT NULL"),
        day="date(slot_ts)",
        period_start=Period.HOUR.start("slot_ts"),
    )
    hourly_traffic = aggregate(
        slot_traffic, ["day", "period_start"], traffic="sum(traffic)"
    )
    region_metrics = over_time(
        slot_counters.where("l1 IS NOT NULL"), kpis.counters, ["l1"], Period.HOUR
    )
    region_metrics = kpis.evaluate(
        region_metrics.join(
            first_row_per_key(hourly_traffic, ["day"], "traffic DESC, period_start"),
            "period_start",
        )
    )
    return explode_kpi_map(region_metrics, kpis.value_map()).selectExpr(
        "day", "l1", "kpi_code", "period_start AS busy_hour", "value"
    )
