"""Counter aggregation and KPI evaluation steps shared by KPI jobs, reports and alarms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tallywire.frames import project
from tallywire.functions.periods import ALL_TIME, Period, TimeRange
from tallywire.operators.kpis import KpiCalculator
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.readings import counter_columns, filter_rows_with_readings
from tallywire.operators.rollup import (
    over_time,
    aggregate_by_slot,
    period_start_expr,
    add_member_rows,
)
from tallywire.operators.slot_values import filter_measured_values, merge_samples
from tallywire.session import run_concurrently
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.formulas import FormulaCatalog
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.lake import lake_rows
from tallywire.sources.tables import Tables


def load_kpis(
    tables: Tables,
    codes: Iterable[str] | None = None,
    counter_ids: Iterable[str] = (),
    time_shifts: bool = False,
) -> KpiCalculator:
    """Load the selected KPIs from the current catalogs. Time-shifted formulas have no value unless ``time_shifts`` is set."""
    catalog, formulas = run_concurrently(
        tables.spark,
        [lambda: CounterCatalog.load(tables), lambda: FormulaCatalog.load(tables)],
    )
    return KpiCalculator(
        catalog, formulas if time_shifts else formulas.unshifted(), codes, counter_ids
    )


def lake_counters(
    tables: Tables,
    kpis: KpiCalculator,
    time_range: TimeRange = ALL_TIME,
    frequency: Period = Period.QUARTER_HOUR,
) -> DataFrame:
    """Read lake rows at ``frequency`` with at least one reading, adding a column for each counter the KPIs need."""
    df = lake_rows(tables, kpis.catalog, time_range, frequency)
    return counter_columns(filter_rows_with_readings(df, kpis.catalog), kpis.counters)


def compute_slot_counters(fields: DataFrame, kpis: KpiCalculator) -> DataFrame:
    """Return one row per entity and quarter-hour with a measured value, with a column for each counter the KPIs need."""
    layout = LaneLayout(kpis.catalog.numeric())
    measured_values = filter_measured_values(
        merge_samples(fields, layout, Period.QUARTER_HOUR), layout
    )
    return aggregate_by_slot(
        layout.side_by_side(measured_values, kpis.counters), kpis.counters, ["entity"]
    )


def evaluate_for_elements(
    counters: DataFrame, tables: Tables, kpis: KpiCalculator, *details: str
) -> DataFrame:
    """Evaluate KPIs for entities found in the inventory, adding element attributes and the ``details`` columns."""
    elements = kpis.with_attributes(build_element_lookup(tables)).select(
        "entity", "attributes", *details
    )
    return kpis.evaluate(counters.join(elements, "entity"))


def build_element_kpi_maps(
    counters: DataFrame, tables: Tables, kpis: KpiCalculator, *extra_columns: str
) -> DataFrame:
    """Build the KPI map rows that element jobs store, from counters keyed by ``entity`` and ``period_start``."""
    evaluated = evaluate_for_elements(counters, tables, kpis, "vendor", "ne_id")
    return project(
        evaluated,
        "entity",
        "period_start",
        "vendor",
        "ne_id",
        *extra_columns,
        kpis=kpis.value_map(),
    )


def evaluate_for_groups(
    counters: DataFrame,
    kpis: KpiCalculator,
    keys: Sequence[str],
    period: Period,
    count: str,
) -> DataFrame:
    """Aggregate :func:`lake_counters` rows by ``keys`` and ``period_start``, then evaluate the KPIs.

    ``count`` names a column whose distinct values per group are counted as ``<column>_count``.
    """
    with_members = add_member_rows(
        counters, kpis.counters.columns(), count, period_start_expr(period)
    )
    slot_counters = aggregate_by_slot(with_members, kpis.counters, [*keys, "member"])
    return kpis.evaluate(
        over_time(
            slot_counters,
            kpis.counters,
            keys,
            period,
            **{f"{count}_count": "count(member)"},
        )
    )
