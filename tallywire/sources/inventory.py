"""Readers and lookups for the inventory of hubs, nodes, ports and cells.

The inventory grows with the network, so it is broadcast only through :meth:`Tables.lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import extend, first_row_per_key, project
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical, filled
from tallywire.sources.schemas import string_columns_ddl
from tallywire.sources.tables import Tables

IS_NOT_DELETED = "deleted IS NOT TRUE"
IS_HUB = "ne_type = 'HUB'"
WHOLE_NETWORK = "ALL"
CUSTOM_AREA = "Custom"

# Geographic hierarchy, from region down to cluster.
GEOGRAPHY = ("l1", "l2", "l3", "l4")

# Expressions that canonicalize each area column for matching.
AREA_NAMES = {name: canonical(name) for name in (*GEOGRAPHY, "zone_name")}

# The node that an element is aggregated into at each rollup level.
NODE_AT_LEVEL = {
    "ELEMENT": "entity",
    "PARENT": filled("parent_ne_id"),
    "L4": "l4",
    "L3": "l3",
    "L2": "l2",
    "L1": "l1",
    "ZONE": "zone_name",
    "L0": literal(WHOLE_NETWORK),
}

# Source columns for the NODE_AT_LEVEL expressions.
LOCATION_COLUMNS = ("entity", "parent_ne_id", *GEOGRAPHY, "zone_name")


def levels(*levels: str) -> dict[str, str]:
    """Return the :data:`NODE_AT_LEVEL` expressions for the given levels."""
    return {level: NODE_AT_LEVEL[level] for level in levels}


def live_elements(tables: Tables) -> DataFrame:
    """Read non-deleted network elements and canonicalize their area names."""
    return extend(tables.read("network_elements").where(IS_NOT_DELETED), **AREA_NAMES)


def with_parent(elements_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``parent_...`` columns, which are null if there is no parent. Deleted parents are included."""
    parents_df = project(
        tables.read("network_elements"),
        parent_id="element_id",
        parent_ne_id="ne_id",
        parent_name="ne_name",
        parent_type="ne_type",
        parent_latitude="latitude",
        parent_longitude="longitude",
    )
    return elements_df.join(tables.lookup(parents_df), "parent_id", "left")


def _deduplicate_elements(tables: Tables, key: str, key_expr: str) -> DataFrame:
    """Keep the row with the lowest ``element_id`` per key, since rediscovering an element creates a duplicate."""
    keyed_df = extend(live_elements(tables), **{key: key_expr}).where(
        f"{key} IS NOT NULL"
    )
    return first_row_per_key(keyed_df, [key], "element_id")


def get_measured_elements(tables: Tables, parents: bool = False) -> DataFrame:
    """Return one element per ``entity`` (its name in counter data), applying :func:`with_parent` if ``parents`` is set."""
    elements_df = _deduplicate_elements(tables, "entity", canonical("pm_ems_id"))
    return with_parent(elements_df, tables) if parents else elements_df


def build_element_lookup(tables: Tables, parents: bool = False) -> DataFrame:
    """Prepare the result of :func:`get_measured_elements` as the lookup side of a join."""
    return tables.lookup(get_measured_elements(tables, parents))


def get_element_locations(tables: Tables, *details: str) -> DataFrame:
    """Select :data:`LOCATION_COLUMNS` and the ``details`` columns from :func:`build_element_lookup`."""
    return build_element_lookup(tables, parents=True).select(
        *LOCATION_COLUMNS, *details
    )


def with_element_details(
    df: DataFrame, tables: Tables, ne_id_expr: str, *details: str
) -> DataFrame:
    """Add element columns with a case-insensitive left join on ``ne_id``. The row count is preserved."""
    elements_df = tables.lookup(
        _deduplicate_elements(tables, "_ne_id", "upper(ne_id)").select(
            "_ne_id", *details
        )
    )
    return (
        extend(df, _ne_id=f"upper({ne_id_expr})")
        .join(elements_df, "_ne_id", "left")
        .drop("_ne_id")
    )


def read_element_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the geography of each ``entity`` per ``snapshot_date`` from a directory of daily snapshots."""
    schema = f"element_id bigint, {string_columns_ddl('pm_ems_id', *GEOGRAPHY, 'snapshot_date')}"
    snapshots_df = extend(
        spark.read.schema(schema).orc(snapshot_dir), entity=canonical("pm_ems_id")
    )
    return first_row_per_key(
        snapshots_df, ["entity", "snapshot_date"], "element_id"
    ).select("entity", "snapshot_date", *GEOGRAPHY)
