"""The KPI store: one row per series and slot, with values and metadata stored as string maps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallywire.frames import extend_with_barrier
from tallywire.functions.numbers import number, round_half_up
from tallywire.functions.periods import Period
from tallywire.functions.sql import all_of, literal, is_in
from tallywire.functions.text import first_non_placeholder
from tallywire.sources.schemas import SCOPE_KEY, SERIES_KEY

LEVEL = "substring_index(datalevel, '_', 1)"


def stored_value(code: str) -> str:
    """Return SQL for the numeric value of a KPI code or counter ID. Placeholders and invalid values become null."""
    return number(f"kpijson[{literal(code)}]")


def rounded_value(code: str) -> str:
    """Return SQL for :func:`stored_value` with the rounding used by reports and rules."""
    return round_half_up(stored_value(code))


def metadata_expr(*keys: str, otherwise: str = "NULL") -> str:
    """Return SQL for the first non-placeholder metadata value among ``keys``."""
    return first_non_placeholder(
        *(f"metajson[{literal(key)}]" for key in keys), otherwise=otherwise
    )


def filter_by_frequency(store_df: DataFrame, period: Period) -> DataFrame:
    """Return the rows that match the period's frequency."""
    return store_df.where(f"frequency = '{period.frequency}'")


def explode_stored_values(store_df: DataFrame) -> DataFrame:
    """Explode the KPI map into one row per series, ``slot_ts`` and ``kpi_code`` with a numeric ``value``."""
    entries_df = store_df.selectExpr(
        *SERIES_KEY, "slot_ts", "explode(kpijson) AS (kpi_code, text)"
    )
    return (
        extend_with_barrier(entries_df, value=number("text"))
        .where("value IS NOT NULL")
        .drop("text")
    )


def prefilter_by_scope(store_df: DataFrame, definitions: Iterable) -> DataFrame:
    """Restrict the scan to the feeds, levels and frequencies referenced by the given rules or reports."""
    definition_list = list(definitions)
    return store_df.where(
        all_of(
            is_in(name, (getattr(definition, name) for definition in definition_list))
            for name in SCOPE_KEY
        )
    )
