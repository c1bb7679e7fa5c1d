"""Read the inventory change history as daily snapshots.

Each snapshot contains the latest version of every element as of the end of that day.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tallywire.frames import extend, first_row_per_key, project, prepare_skew_join
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical
from tallywire.sources.inventory import AREA_NAMES, IS_NOT_DELETED, LOCATION_COLUMNS
from tallywire.sources.tables import Tables

# The window over an element's daily versions.
ELEMENT_HISTORY_WINDOW = "OVER (PARTITION BY element_id ORDER BY day NULLS FIRST)"


def get_daily_versions(tables: Tables) -> DataFrame:
    """Return each element's latest version for every ``day`` it changed. A null day means valid from the start of history."""
    versions_df = extend(
        tables.read("element_history"), day="date(changed_at)", **AREA_NAMES
    )
    return first_row_per_key(
        versions_df, ["element_id", "day"], "changed_at DESC, change_id DESC"
    )


def get_daily_locations(tables: Tables, days: Iterable[date]) -> DataFrame:
    """Return each entity's location as of each requested ``day``."""
    versions_df = extend(
        get_daily_versions(tables), next_day=f"lead(day) {ELEMENT_HISTORY_WINDOW}"
    )
    requested_days_expr = f"CAST(array({', '.join(map(literal, days))}) AS ARRAY<DATE>)"
    valid_days_expr = (
        f"filter({requested_days_expr}, d -> (d < day OR d >= next_day) IS NOT TRUE)"
    )
    snapshots_df = versions_df.selectExpr(
        "* EXCEPT (day)", f"explode({valid_days_expr}) AS day"
    )
    entities_df = extend(
        snapshots_df.where(IS_NOT_DELETED), entity=canonical("pm_ems_id")
    ).where("entity IS NOT NULL")
    parents_df = prepare_skew_join(
        project(snapshots_df, "day", parent_id="element_id", parent_ne_id="ne_id")
    )
    elements_df = first_row_per_key(entities_df, ["entity", "day"], "element_id")
    return elements_df.join(parents_df, ["parent_id", "day"], "left").select(
        "day", *LOCATION_COLUMNS
    )
