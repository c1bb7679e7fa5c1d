"""Derive KPI store nodes (network elements and areas) and their headers from the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import extend, explode_variants, first_row_per_key, project
from tallywire.functions.packed import attribute
from tallywire.functions.sql import all_of, choose, literal, map_without_nulls
from tallywire.functions.text import filled, is_filled
from tallywire.sources.inventory import (
    GEOGRAPHY,
    NODE_AT_LEVEL,
    live_elements,
    with_parent,
)
from tallywire.sources.schemas import FEED_KEY
from tallywire.sources.tables import Tables

HEADER_KEY = [*FEED_KEY, "datalevel", "nodename"]

# Maps each element type to its network type, which is the suffix of the data level.
NETWORK_TYPES = {"CELL": "MACRO", "SITE": "MACRO", "PORT": "OTN", "SHELF": "OTN"}
DEFAULT_NETWORK_TYPE = "IP"

# Element attributes included in the metadata of KPI store rows.
DISPLAY_ATTRIBUTES = ("M1", "M2")

_NETWORK_TYPE = choose(
    "ne_type",
    {ne_type: literal(name) for ne_type, name in NETWORK_TYPES.items()},
    literal(DEFAULT_NETWORK_TYPE),
)

# SQL expressions for a node's metadata, evaluated on the row of its first element.
ENTITY_METADATA = {
    "ENTITY_ID": "nodename",
    "ENTITY_NAME": f"IF(rank < 0, {filled('ne_name')}, nodename)",
    "ENTITY_TYPE": f"IF(rank < 0, {filled('ne_type')}, networktype)",
    "PARENT_ENTITY_ID": f"IF(rank < 0, {filled('parent_ne_id')}, NULL)",
    **{
        area.upper(): f"IF(rank < 0 OR rank >= {rank}, {area}, NULL)"
        for rank, area in enumerate(GEOGRAPHY, 1)
    },
}


def explode_store_nodes(
    elements: DataFrame, level: str = "ne_type", network_type: str = _NETWORK_TYPE
) -> DataFrame:
    """Explode each element into one row per store node: the element itself (``rank`` -1) and its areas (0 to 4)."""
    element_node = {"rank": "-1", "level": filled(level), "nodename": filled("ne_id")}
    area_nodes = [
        {
            "rank": str(rank),
            "level": f"'L{rank}'",
            "nodename": NODE_AT_LEVEL[f"L{rank}"],
        }
        for rank in range(5)
    ]
    nodes_df = explode_variants(
        elements.where(all_of(map(is_filled, FEED_KEY))), [element_node, *area_nodes]
    ).dropna(subset=["level", "nodename"])
    return extend(
        nodes_df,
        networktype=network_type,
        datalevel=f"concat_ws('_', level, technology, {network_type})",
    )


def get_first_element_per_node(tables: Tables, **node_options: str) -> DataFrame:
    """Apply :func:`explode_store_nodes` to non-deleted elements and keep each node's row with the lowest ``element_id``."""
    return first_row_per_key(
        explode_store_nodes(with_parent(live_elements(tables), tables), **node_options),
        HEADER_KEY,
        "element_id, rank",
    )


def _full_metadata_exprs() -> dict[str, str]:
    element_exprs = {"NEID": "ne_id", "NAM": filled("ne_name"), "NET": "ne_type"}
    element_exprs |= {key: attribute("attributes", key) for key in DISPLAY_ATTRIBUTES}
    metadata = ENTITY_METADATA | {
        key: f"IF(rank < 0, {expr}, NULL)" for key, expr in element_exprs.items()
    }
    return metadata | {f"D{area}": metadata[area] for area in map(str.upper, GEOGRAPHY)}


def _metadata_column_names() -> dict[str, str]:
    """Map each distinct metadata expression to a column name."""
    return {
        expr: f"_entry_{position}"
        for position, expr in enumerate(_full_metadata_exprs().values())
    }


def build_flat_headers(tables: Tables) -> DataFrame:
    """Build the rows of :func:`build_store_headers` with metadata in flat columns, which are more compact than a map."""
    return project(
        get_first_element_per_node(tables),
        *(*HEADER_KEY, "rank", "level", "networktype"),
        **{column: expr for expr, column in _metadata_column_names().items()},
        attributes="IF(rank < 0, attributes, NULL)",
    )


def with_metajson(headers_df: DataFrame) -> DataFrame:
    """Combine the metadata columns from :func:`build_flat_headers` into the ``metajson`` map."""
    column_by_expr = _metadata_column_names()
    entries = {
        key: column_by_expr[expr] for key, expr in _full_metadata_exprs().items()
    }
    return extend(headers_df, metajson=map_without_nulls(entries, "STRING")).drop(
        *column_by_expr.values()
    )


def build_store_headers(tables: Tables) -> DataFrame:
    """Build one row per node with its key, ``rank``, ``level``, ``networktype``, own ``attributes`` and full ``metajson``."""
    return with_metajson(build_flat_headers(tables))
