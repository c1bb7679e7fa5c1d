"""Handover counter reports. Column ``c1`` holds an object path that identifies the neighbour cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, extend_with_barrier, project
from tallywire.functions.numbers import number
from tallywire.functions.packed import cell_identity, cell_name, extract_path_value
from tallywire.functions.text import is_filled
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.lake import filter_lake_rows, filter_valid_rows
from tallywire.sources.tables import Inputs, open_tables

_IS_HANDOVER = "upper(category) = 'HANDOVER'"


def object_path_attributes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract site, cell and neighbour identity from each entity's distinct object paths."""
    handovers = filter_valid_rows(
        open_tables(spark, inputs)
        .read("counter_lake")
        .where(f"{_IS_HANDOVER} AND {is_filled('c1')}")
    )
    return extend(
        project(handovers, "entity", object_path="c1").distinct(),
        site=extract_path_value("object_path", "SITE"),
        cell=extract_path_value("object_path", "CELL"),
        neighbour=extract_path_value("object_path", "NEIGHBOUR"),
        eci=cell_identity("object_path"),
    )


def neighbour_handover_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate handover attempts and successes per cell and neighbour."""
    tables = open_tables(spark, inputs)
    handovers = filter_lake_rows(tables.spread("counter_lake")).where(_IS_HANDOVER)
    parsed = extend_with_barrier(
        handovers, eci=cell_identity("c1"), tries=number("c2"), successes=number("c3")
    )
    pair_totals = aggregate(
        parsed.where("eci IS NOT NULL"),
        ["entity", "eci"],
        row_count="count(*)",
        tries="coalesce(sum(tries) FILTER (WHERE successes IS NOT NULL), 0)",
        successes="coalesce(sum(successes) FILTER (WHERE tries IS NOT NULL), 0)",
    )
    neighbour_lookup = project(
        build_element_lookup(tables), neighbour_id="entity", neighbour_name="ne_name"
    )
    return project(
        extend(pair_totals, neighbour_id=cell_name("eci")).join(
            neighbour_lookup, "neighbour_id", "left"
        ),
        *(
            "entity",
            "neighbour_id",
            "neighbour_name",
            "row_count",
            "tries",
            "successes",
        ),
        success_rate="try_divide(100 * successes, tries)",
    )
