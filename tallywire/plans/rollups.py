"""Counter rollups by geography, radio band and node hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, explode_variants, project
from tallywire.functions.aggregation import Aggregation, PartialAggregate
from tallywire.functions.periods import Period
from tallywire.functions.sql import literal
from tallywire.functions.text import filled
from tallywire.operators.hierarchy import SubtreeAggregator, resolve_ancestry
from tallywire.operators.lanes import NODE_AGGREGATION, Lane, LaneLayout
from tallywire.operators.readings import counter_lanes
from tallywire.operators.rollup import (
    explode_levels,
    aggregate_levels_two_phase,
    add_member_rows,
)
from tallywire.sources.counters import Counter, CounterCatalog
from tallywire.sources.inventory import (
    IS_HUB,
    IS_NOT_DELETED,
    build_element_lookup,
    levels,
    live_elements,
    get_element_locations,
)
from tallywire.sources.lake import lake_rows
from tallywire.sources.tables import Inputs, open_tables

# Radio rollup groupings, each mapped to a SQL expression for a cell's group, or null if the cell is excluded.
RADIO_GROUPINGS = {
    "ALL": "'ALL'",
    "Band": "band",
    "Status": "on_air",
    "Status_Band": "concat(on_air, '_', band)",
}

_CATEGORY_SLOT_KEY = ("category", "slot_ts")


def _weight_expr(lane: Lane) -> str:
    def get_weight_column(counter: Counter) -> str:
        return lane[
            (
                "nonzero"
                if counter.node_aggregation is Aggregation.EXCLUDE_ZERO_AVG
                else "readings"
            )
        ]

    return lane.pick(get_weight_column, otherwise="0L")


def mergeable_counter_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up counters to parents and areas, including the total and weight needed to merge averages exactly."""
    tables = open_tables(spark, inputs)
    lanes = LaneLayout(catalog := CounterCatalog.load(tables).numeric())
    per_node_df = aggregate_levels_two_phase(
        counter_lanes(
            lake_rows(tables, catalog).join(get_element_locations(tables), "entity"),
            lanes,
        ),
        _CATEGORY_SLOT_KEY,
        levels("PARENT", "L4", "L3", "L2", "L1", "ZONE", "L0"),
        lanes.partial(NODE_AGGREGATION, PartialAggregate.TOTAL),
        lanes.merged(NODE_AGGREGATION, PartialAggregate.TOTAL),
    )
    weighted_df = extend(
        lanes.finish(per_node_df, NODE_AGGREGATION), **lanes.each(weight=_weight_expr)
    )
    counters_df = lanes.unpack(
        weighted_df, "value", "total", "weight", "readings"
    ).where("readings > 0")
    return counters_df.select(
        "level", "node", "slot_ts", "counter_id", "value", "total", "weight"
    )


def band_status_rollup(
    spark: SparkSession, inputs: Inputs, *, domain: str = "RAN"
) -> DataFrame:
    """Roll up radio counters to site, region and network: overall, by band, on-air only, and on-air by band."""
    tables = open_tables(spark, inputs)
    group_keys = ("level", "node", "sub_type", "sub_value")
    lanes = LaneLayout(catalog := CounterCatalog.load(tables).numeric())
    cells_df = extend(
        get_element_locations(tables, "domain", "band", "ne_status").where(
            f"domain = {literal(domain)}"
        ),
        band=f"trim({filled('band')})",
        on_air="IF(upper(ne_status) = 'ONAIR', 'ONAIR', NULL)",
    )
    readings_df = counter_lanes(
        lake_rows(tables, catalog).join(cells_df, "entity"), lanes
    )
    per_cell_df = aggregate(
        readings_df,
        ["entity", "parent_ne_id", "l1", "band", "on_air", *_CATEGORY_SLOT_KEY],
        **lanes.partial(NODE_AGGREGATION),
    )
    groupings = (
        {"sub_type": literal(name), "sub_value": group_expr}
        for name, group_expr in RADIO_GROUPINGS.items()
    )
    merged_df = aggregate(
        explode_variants(
            explode_levels(per_cell_df, levels("PARENT", "L1", "L0")), groupings
        ).where("sub_value IS NOT NULL"),
        [*group_keys, *_CATEGORY_SLOT_KEY],
        **lanes.merged(NODE_AGGREGATION),
        **lanes.each(entity_count=lambda lane: f"count_if({lane['readings']} > 0)"),
    )
    counters_df = lanes.unpack(
        lanes.finish(merged_df, NODE_AGGREGATION), "value", "entity_count"
    ).where("entity_count > 0")
    return counters_df.select(
        *group_keys, "slot_ts", "counter_id", "value", "entity_count"
    )


def hub_subtree_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up daily counters to every hub, across all its descendants at any depth.

    Readings are pre-aggregated by nearest hub, so only partial aggregates propagate up the hierarchy.
    """
    tables = open_tables(spark, inputs)
    lanes = LaneLayout(catalog := CounterCatalog.load(tables).numeric())
    ancestry_df = resolve_ancestry(
        tables.read("network_elements"),
        f"{IS_HUB} AND {IS_NOT_DELETED}",
        stop_at_hub=True,
    )
    hubs_df = project(
        live_elements(tables).where(IS_HUB).join(ancestry_df, "element_id"),
        "l3",
        node="element_id",
        parent="hub_id",
    )
    nearest_hubs_df = project(
        build_element_lookup(tables).join(ancestry_df, "element_id"),
        "entity",
        node=f"IF({IS_HUB}, element_id, hub_id)",
    )
    readings_df = counter_lanes(
        lake_rows(tables, catalog).join(
            tables.lookup(nearest_hubs_df.dropna()), "entity"
        ),
        lanes,
    )
    merge_aggs = lanes.merged(NODE_AGGREGATION) | lanes.each(
        entity_count=lambda lane: f"sum({lane['entity_count']})"
    )
    partials_df = aggregate(
        _compute_hub_partials(readings_df, lanes),
        ["node", *_CATEGORY_SLOT_KEY],
        **merge_aggs,
    )
    daily_df = lanes.over_time(
        SubtreeAggregator(hubs_df).merge(partials_df, _CATEGORY_SLOT_KEY, merge_aggs),
        ["node"],
        Period.DAY,
        "entity_count",
    )
    return daily_df.join(tables.lookup(hubs_df), "node").selectExpr(
        "node AS hub_id",
        "date(period_start) AS day",
        "counter_id",
        "l3",
        "value",
        "entity_count",
    )


def _compute_hub_partials(readings_df: DataFrame, lanes: LaneLayout) -> DataFrame:
    """Compute partial aggregates per hub and slot, plus one row per entity and day for distinct counts.

    Each entity has a single nearest hub, so the counts can be summed across hubs.
    """
    flagged_df = extend(
        readings_df, **lanes.each(seen=lambda lane: f"{lane['value']} IS NOT NULL")
    )
    return aggregate(
        add_member_rows(
            flagged_df,
            [lane["value"] for lane in lanes],
            "entity",
            Period.DAY.start("slot_ts"),
        ),
        ["node", *_CATEGORY_SLOT_KEY, "member"],
        **lanes.partial(NODE_AGGREGATION),
        **lanes.each(
            entity_count=lambda lane: f"max(IF({lane['seen']} AND member IS NOT NULL, 1, 0))"
        ),
    )
