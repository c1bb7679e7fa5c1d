"""Network inventory extracts, dimensions and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, explode_variants, project
from tallywire.functions.packed import attribute, pack_attributes
from tallywire.functions.sql import literal, named_struct
from tallywire.functions.text import (
    NULL_STRING,
    canonical,
    is_filled,
    normalize_text,
    null_to_dash,
    concat_sorted_distinct,
)
from tallywire.operators.hierarchy import resolve_ancestry
from tallywire.session import resolve_output_dir
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.element_history import ELEMENT_HISTORY_WINDOW, get_daily_versions
from tallywire.sources.inventory import (
    GEOGRAPHY,
    IS_HUB,
    IS_NOT_DELETED,
    levels,
    live_elements,
    with_parent,
)
from tallywire.sources.lake import filter_valid_rows
from tallywire.sources.schemas import FEED_KEY
from tallywire.sources.tables import Inputs, open_tables

# Maps each key of the packed element description to its source column, in output order.
DIMENSION_DETAILS = {
    "NEID": "ne_id",
    "NAM": "ne_name",
    "NET": "ne_type",
    "NS": "ne_status",
    "BND": "band",
    "ENB": "parent_name",
    "ENB_NEID": "parent_ne_id",
    "L1": "l1",
    "L2": "l2",
    "L3": "l3",
    "L4": "l4",
    "OG": "zone_name",
}


def element_snapshot_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    day: str = "2025-01-01",
    attributes: Sequence[str] = ("M1", "M2", "M3"),
    out_dir: str | None = None,
) -> DataFrame:
    """Write a flattened inventory snapshot for one day, with a column for each selected attribute.

    The date is the top-level partition, so a rerun overwrites the whole day and removes feeds that no longer exist.
    """
    tables = open_tables(spark, inputs)
    snapshot_day = date.fromisoformat(day)
    existed_at_snapshot = (
        f"created_at IS NULL OR to_date(created_at) <= {literal(snapshot_day)}"
    )
    snapshot = project(
        with_parent(
            live_elements(tables)
            .where(existed_at_snapshot)
            .where(is_filled("pm_ems_id")),
            tables,
        ),
        *(
            "element_id",
            *FEED_KEY,
            "pm_ems_id",
            "ne_id",
            "ne_name",
            "ne_type",
            "parent_ne_id",
            "parent_name",
            *GEOGRAPHY,
        ),
        **{key.lower(): attribute("attributes", key) for key in attributes},
    )
    path = f"{resolve_output_dir(spark, out_dir)}/element_snapshots/snapshot_date={snapshot_day:%Y%m%d}"
    table = PartitionedTable.like(
        snapshot, path, {column: column for column in FEED_KEY}, "orc"
    )
    table.replace_all(snapshot)
    return table.read().selectExpr(
        "element_id",
        f"'{snapshot_day:%Y%m%d}' AS snapshot_date",
        "* EXCEPT (element_id)",
    )


def inventory_extract(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Export non-deleted elements with a ``pm_ems_id``, and return each feed's element count, ID range and types."""
    elements = (
        open_tables(spark, inputs)
        .read("network_elements")
        .where(f"{IS_NOT_DELETED} AND pm_ems_id IS NOT NULL")
    )
    extract = PartitionedTable.like(
        elements,
        f"{resolve_output_dir(spark, out_dir)}/inventory_extract",
        {"domain": "domain"},
    )
    extract.replace_all(elements)
    return aggregate(
        extend(
            extract.read(),
            **{column: null_to_dash(canonical(column)) for column in FEED_KEY},
        ),
        FEED_KEY,
        element_count="count(*)",
        lower_id="min(element_id)",
        upper_id="max(element_id)",
        ne_types=concat_sorted_distinct(canonical("ne_type")),
    )


def element_dimension(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the dimension table of child elements, packing each element's details into a single string."""
    tables = open_tables(spark, inputs)
    children = with_parent(live_elements(tables), tables)
    return project(
        children.dropna(
            subset=["pm_ems_id", "ne_name", "ne_type", "parent_name", "parent_type"]
        ),
        "element_id",
        join_key=normalize_text("pm_ems_id"),
        node_type="upper(parent_type)",
        geo_details=pack_attributes(DIMENSION_DETAILS),
    )


def inventory_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile lake entities with the inventory, flagging unmatched or ambiguous entities and elements with no data."""
    tables = open_tables(spark, inputs)
    lake_counts = aggregate(
        filter_valid_rows(tables.read("counter_lake")), ["entity"], lake_rows="count(*)"
    )
    inventory_counts = aggregate(
        extend(tables.read("network_elements"), entity=canonical("pm_ems_id")).where(
            "entity IS NOT NULL"
        ),
        ["entity"],
        live_count=f"count_if({IS_NOT_DELETED})",
        deleted_count="count_if(deleted)",
        element_id=f"min(element_id) FILTER (WHERE {IS_NOT_DELETED})",
    )
    count_columns = ["lake_rows", "live_count", "deleted_count"]
    joined = (
        lake_counts.join(inventory_counts, "entity", "full")
        .fillna(0, count_columns)
        .where("lake_rows > 0 OR live_count > 0")
    )
    status_expr = """CASE WHEN lake_rows = 0 THEN 'SILENT' WHEN live_count = 1 THEN 'MATCHED'
                     WHEN live_count > 1 THEN 'AMBIGUOUS' WHEN deleted_count > 0 THEN 'DELETED' ELSE 'UNKNOWN' END"""
    return extend(joined, status=status_expr).select(
        "entity", "status", *count_columns, "element_id"
    )


def element_ancestry(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve each element's root and nearest hub in the parent hierarchy, and detect cycles."""
    return resolve_ancestry(open_tables(spark, inputs).read("network_elements"), IS_HUB)


def inventory_change_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the elements added, removed, moved to another area or reparented each day.

    Each day's latest version is compared with the previous day's, so changes reverted on the same day are not reported.
    """
    tracked_exprs = {"PARENT": "string(parent_id)"} | levels(
        "L1", "L2", "L3", "L4", "ZONE"
    )
    states = extend(
        get_daily_versions(open_tables(spark, inputs)),
        now=f"IF({IS_NOT_DELETED}, {named_struct(**tracked_exprs)}, NULL)",
    )
    changed_states = extend(states, before=f"lag(now) {ELEMENT_HISTORY_WINDOW}").where(
        "day IS NOT NULL AND NOT now <=> before"
    )
    lifecycle_expr = (
        "CASE WHEN before IS NULL THEN 'ADDED' WHEN now IS NULL THEN 'REMOVED' END"
    )
    update_exprs = (
        {
            "change_type": f"IF({lifecycle_expr} IS NULL AND NOT before.{field} <=> now.{field}, '{field}', NULL)",
            "old_value": f"before.{field}",
            "new_value": f"now.{field}",
        }
        for field in tracked_exprs
    )
    candidates = explode_variants(
        changed_states,
        [
            {
                "change_type": lifecycle_expr,
                "old_value": NULL_STRING,
                "new_value": NULL_STRING,
            },
            *update_exprs,
        ],
    )
    changes = candidates.where("change_type IS NOT NULL")
    return changes.select(
        "day", "element_id", "change_type", "ne_id", "old_value", "new_value"
    )
