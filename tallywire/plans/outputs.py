"""Expose the outputs of upstream jobs as input tables for downstream jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, project
from tallywire.functions.periods import Period
from tallywire.functions.sql import literal
from tallywire.sinks.kpi_store import read_kpi_store
from tallywire.sinks.lake import loaded_lake
from tallywire.sources.inventory import get_measured_elements
from tallywire.sources.schemas import SERIES_KEY
from tallywire.sources.store_nodes import (
    HEADER_KEY,
    build_store_headers,
    explode_store_nodes,
)
from tallywire.sources.tables import Tables
from tallywire.storage import exists
from tallywire.streaming.landing import landed_messages

# KPI job output tables. For the same node, period and KPI, the table listed first takes precedence.
KPI_TABLES = {
    "kpis_five_minutes": Period.FIVE_MINUTES,
    "kpis_quarter_hourly": Period.QUARTER_HOUR,
    "kpis_from_files": Period.QUARTER_HOUR,
    "kpis_hourly": Period.HOUR,
    "kpis_daily": Period.DAY,
    "kpis_daily_by_element": Period.DAY,
    "kpis_weekly": Period.WEEK,
    "kpis_monthly": Period.MONTH,
}

# Each table identifies its nodes either by entity, or by level and node.
_KPI_MAP_SCHEMA = "entity string, vendor string, level string, node string, period_start timestamp, kpis map<string, double>"
_NODE_KEY = ["vendor", "level", "node"]


def override_with_outputs(tables: Tables, out_dir: str) -> Tables:
    """Return ``tables`` with the raw topic, the lake and the KPI store replaced by the outputs under ``out_dir``.

    Tables with no output there are left unchanged.
    """
    spark, overrides = tables.spark, {}
    if exists(spark, f"{out_dir}/raw_landing"):
        overrides["counter_messages"] = landed_messages(spark, out_dir)
    if exists(spark, f"{out_dir}/counter_lake"):
        overrides["counter_lake"] = loaded_lake(spark, out_dir)
    if any(
        exists(spark, f"{out_dir}/{table_name}")
        for table_name in ("kpi_store", *KPI_TABLES)
    ):
        overrides["kpi_store"] = read_stored_kpis(tables, out_dir)
    return tables.replacing(**overrides)


def read_stored_kpis(tables: Tables, out_dir: str) -> DataFrame:
    """Read all KPIs stored under ``out_dir`` as a ``kpi_store`` table, without recomputing them.

    A parent has the KPIs aggregated over its children, supplemented by its own. Published rows take
    precedence, and are the only rows that also contain counters and generic codes.
    """
    spark = tables.spark
    published_df = read_kpi_store(tables.spark, f"{out_dir}/kpi_store")
    output_dfs = [
        project(
            spark.read.schema(_KPI_MAP_SCHEMA).parquet(f"{out_dir}/{table_name}"),
            *(
                "vendor",
                "coalesce(level, 'ELEMENT') AS level",
                "coalesce(node, entity) AS node",
            ),
            frequency=literal(period.frequency),
            slot_ts="period_start",
            kpijson="CAST(kpis AS MAP<STRING, STRING>)",
            precedence=f"{2 * position} + IF(level = 'PARENT', 0, 1)",
        )
        for position, (table_name, period) in enumerate(KPI_TABLES.items(), 1)
        if exists(spark, f"{out_dir}/{table_name}")
    ]
    if not output_dfs:
        return published_df
    enriched_df = reduce(DataFrame.union, output_dfs).join(
        tables.lookup(_get_node_headers(tables)), _NODE_KEY
    )
    combined_df = project(published_df, "*", precedence="0").union(
        enriched_df.select(*published_df.columns, "precedence")
    )
    sorted_maps_expr = "array_sort(collect_list(struct(precedence, kpijson)), (a, b) -> a.precedence - b.precedence).kpijson"
    merge_maps_expr = "(known, more) -> map_concat(known, map_filter(more, (code, text) -> known[code] IS NULL))"
    return aggregate(
        combined_df,
        [*SERIES_KEY, "slot_ts"],
        networktype="min_by(networktype, precedence)",
        kpijson=f"aggregate({sorted_maps_expr}, CAST(map() AS MAP<STRING, STRING>), {merge_maps_expr})",
        metajson="min_by(metajson, precedence)",
    )


def _get_node_headers(tables: Tables) -> DataFrame:
    """Return the store header for each node key used by the KPI jobs, excluding nodes that span multiple feeds of a vendor."""
    headers_df = build_store_headers(tables).drop("attributes")
    entities_df = (
        explode_store_nodes(get_measured_elements(tables))
        .where("rank < 0")
        .select(*HEADER_KEY, "entity")
    )
    header_expr = (
        "struct(domain, technology, datalevel, nodename, networktype, metajson)"
    )
    element_headers_df = project(
        headers_df.join(entities_df, HEADER_KEY),
        "vendor",
        level="'ELEMENT'",
        node="entity",
        header=header_expr,
    )
    rollup_headers_df = project(
        headers_df,
        "vendor",
        level="IF(rank < 0, 'PARENT', level)",
        node="nodename",
        header=header_expr,
    )
    nodes_df = aggregate(
        element_headers_df.union(rollup_headers_df),
        _NODE_KEY,
        header="first(header)",
        feeds="count(*)",
    )
    return nodes_df.where("feeds = 1").select(*_NODE_KEY, "header.*")
