"""Views that filter and reshape the KPI store for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import (
    aggregate,
    extend,
    extend_with_barrier,
    first_row_per_key,
    project,
    top_n_per_key,
)
from tallywire.functions.numbers import round_half_up
from tallywire.functions.periods import (
    Period,
    add_seconds,
    slot_seconds,
    slot_start,
    parse_utc_time,
)
from tallywire.functions.sql import choose, literal
from tallywire.functions.text import matches_selection, filled, null_to_dash
from tallywire.sources.formulas import load_generic_aliases
from tallywire.sources.inventory import GEOGRAPHY, live_elements
from tallywire.sources.kpi_store import (
    LEVEL,
    metadata_expr,
    filter_by_frequency,
    rounded_value,
    stored_value,
    explode_stored_values,
)
from tallywire.sources.schemas import SERIES_KEY
from tallywire.sources.tables import Inputs, open_tables

# Maps each KPI column of the flat report layout to its KPI code.
HEADLINE_KPIS = {"traffic_in": "1001", "utilisation": "1004", "availability": "1006"}


def generic_kpi_fanout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every stored KPI value once for each of its vendor-neutral generic codes."""
    tables = open_tables(spark, inputs)
    aliases_df = tables.lookup(load_generic_aliases(tables), "kpi_formulas")
    generic_df = explode_stored_values(tables.spread("kpi_store")).join(
        aliases_df, "kpi_code"
    )
    return generic_df.select(
        *SERIES_KEY, "slot_ts", "kpi_code", "generic_code", "value"
    )


def geography_kpi_selection(
    spark: SparkSession,
    inputs: Inputs,
    *,
    regions: Sequence[str] = ("Norvask", "Ostrell"),
    provinces: Sequence[str] = (),
    cities: Sequence[str] = (),
    clusters: Sequence[str] = (),
    zones: Sequence[str] = ("Metro", "Suburb", "Rural"),
    node_type: str = "ROUTER",
    kpi_codes: Sequence[str] = ("1004", "1006"),
    first_slot: str = "2024-12-20 20:00",
    last_slot: str = "2024-12-21 04:00",
) -> DataFrame:
    """Return quarter-hour KPIs for the nodes matching the geography filters and for their direct children.

    A node must match every non-empty filter, case-insensitively. ``first_slot`` and ``last_slot`` are inclusive.
    """
    tables = open_tables(spark, inputs)
    elements_df = live_elements(tables)
    nodes_df = elements_df.where(f"ne_type = {literal(node_type)}")
    for area, selection in zip(
        (*GEOGRAPHY, "zone_name"),
        (regions, provinces, cities, clusters, zones),
        strict=True,
    ):
        nodes_df = nodes_df.where(matches_selection(area, selection))
    children_df = elements_df.join(
        project(nodes_df, parent_id="element_id"), "parent_id", "left_semi"
    )
    node_names_df = project(
        nodes_df.unionByName(children_df), name="upper(ne_id)"
    ).distinct()
    time_filter = f"slot_ts BETWEEN {literal(parse_utc_time(first_slot))} AND {literal(parse_utc_time(last_slot))}"
    store_df = extend(
        filter_by_frequency(tables.read("kpi_store"), Period.QUARTER_HOUR).where(
            time_filter
        ),
        name="upper(nodename)",
    )
    kpi_columns = {f"kpi_{code}": rounded_value(code) for code in kpi_codes}
    return project(
        store_df.join(tables.lookup(node_names_df), "name", "left_semi"),
        *SERIES_KEY,
        "slot_ts",
        **kpi_columns,
    )


def report_level_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten the store into report columns. Area-level rows show a dash for finer geography levels."""
    depth_by_level = {f"L{depth}": str(depth) for depth in range(len(GEOGRAPHY) + 1)}
    area_exprs = {
        area: f"""CASE WHEN depth = {depth} THEN {filled("nodename")}
                       WHEN depth IS NULL OR depth > {depth} THEN {metadata_expr(f"DL{depth}")} END"""
        for depth, area in enumerate(GEOGRAPHY, 1)
    }
    return project(
        extend(
            open_tables(spark, inputs).read("kpi_store"),
            depth=choose(LEVEL, depth_by_level),
        ),
        *SERIES_KEY,
        "slot_ts",
        **{area: null_to_dash(f"upper({expr})") for area, expr in area_exprs.items()},
        entity_id=null_to_dash(
            f"IF(depth IS NULL, {metadata_expr('ENTITY_ID', 'NEID')}, NULL)"
        ),
        entity_name=null_to_dash(
            f"upper(IF(depth IS NULL, {metadata_expr('ENTITY_NAME', 'NAM')}, {filled('nodename')}))"
        ),
        **{name: rounded_value(code) for name, code in HEADLINE_KPIS.items()},
    )


def hourly_trend_pivot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pivot all hourly KPIs into one row per node, day and KPI, with a column for each hour."""
    values_df = explode_stored_values(
        filter_by_frequency(open_tables(spark, inputs).spread("kpi_store"), Period.HOUR)
    )
    hourly_df = extend_with_barrier(
        values_df, day="to_date(slot_ts)", hour="hour(slot_ts)"
    )
    hour_columns = {
        f"h{hour:02d}": round_half_up(
            f"min_by(value, slot_ts) FILTER (WHERE hour = {hour})"
        )
        for hour in range(24)
    }
    return aggregate(hourly_df, [*SERIES_KEY, "day", "kpi_code"], **hour_columns)


def scheduled_report_window(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: str = "2024-12-21 00:07",
    slot_count: int = 6,
    kpi_code: str = "1004",
) -> DataFrame:
    """Return the last ``slot_count`` completed slots per series for a scheduled report, including missing slots."""
    if slot_count < 1:
        raise ValueError("slot_count must be at least 1")
    store_df = open_tables(spark, inputs).read("kpi_store")
    slot_duration = slot_seconds("frequency")
    current_slot = slot_start(literal(parse_utc_time(as_of)), slot_duration)
    offsets_df = project(
        store_df.select(*SERIES_KEY).distinct(),
        "*",
        slots_back=f"explode(sequence(1, {slot_count:d}))",
    )
    expected_df = extend(
        offsets_df,
        slot_ts=add_seconds(current_slot, f"-1L * slots_back * {slot_duration}"),
    )
    # A constant lower bound, valid for every frequency, lets the scan skip older files.
    lower_bound = add_seconds(
        literal(parse_utc_time(as_of)), -(slot_count + 1) * Period.DAY.seconds
    )
    oldest_slot = add_seconds(current_slot, f"-{slot_count}L * {slot_duration}")
    in_range_df = store_df.where(
        f"slot_ts >= {lower_bound} AND slot_ts >= {oldest_slot} AND slot_ts < {current_slot}"
    )
    actual_df = project(
        in_range_df,
        *SERIES_KEY,
        "slot_ts",
        present="TRUE",
        value=rounded_value(kpi_code),
    )
    window_df = expected_df.join(actual_df, [*SERIES_KEY, "slot_ts"], "left")
    return project(
        window_df,
        *SERIES_KEY,
        "slot_ts",
        "slots_back",
        present="present IS TRUE",
        value="value",
    )


def worst_elements_top_n(
    spark: SparkSession, inputs: Inputs, *, kpi_code: str = "1005", count: int = 10
) -> DataFrame:
    """Return the top ``count`` nodes by quarter-hour peak of a KPI, per vendor, level and day."""
    group_keys = ("vendor", "datalevel", "day")
    store_df = filter_by_frequency(
        open_tables(spark, inputs).read("kpi_store"), Period.QUARTER_HOUR
    )
    peaks_df = aggregate(
        extend_with_barrier(
            store_df, value=rounded_value(kpi_code), day="to_date(slot_ts)"
        ).where("value IS NOT NULL"),
        ["nodename", *group_keys],
        peak_value="max(value)",
        peak_time="min(struct(-value, slot_ts)).slot_ts",
        value_count="count(*)",
    )
    top_n_df = top_n_per_key(peaks_df, group_keys, "peak_value DESC, nodename", count)
    return top_n_df.select(
        *group_keys, "position", "nodename", "peak_value", "peak_time", "value_count"
    )


def busy_hour_kpis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    traffic_codes: Sequence[str] = ("1001", "5003"),
) -> DataFrame:
    """Return each node's KPIs at its daily busy hour. Traffic is the first non-null value among ``traffic_codes``."""
    store_df = filter_by_frequency(
        open_tables(spark, inputs).read("kpi_store"), Period.HOUR
    )
    traffic_df = extend_with_barrier(
        store_df,
        traffic=f"coalesce({', '.join(map(stored_value, traffic_codes))})",
        day="date(slot_ts)",
    )
    busy_hour_df = first_row_per_key(
        traffic_df.where("traffic IS NOT NULL"),
        [*SERIES_KEY, "day"],
        "traffic DESC, slot_ts",
    )
    values_df = explode_stored_values(busy_hour_df)
    return values_df.selectExpr(
        *SERIES_KEY, "date(slot_ts) AS day", "kpi_code", "slot_ts AS busy_hour", "value"
    )
