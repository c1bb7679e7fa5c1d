"""Incremental ingestion of landed files, where each run parses only its own landing folders.

A file can contain samples for any slot, and a delta needs the previous slot, which another run may
have ingested. Parsed fields are therefore staged, partitioned by event-time slot and landing folder.
Each run stages its own fields, then recomputes the lake and the KPIs for the affected slots only.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import extend, project
from tallywire.functions.periods import (
    Period,
    TimeRange,
    date_key,
    add_seconds,
    slot_key,
)
from tallywire.functions.sql import literal, is_in
from tallywire.operators.kpis import KpiCalculator
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.rollup import aggregate_by_period
from tallywire.operators.slot_values import merge_samples, with_slot_values
from tallywire.plans.kpi_steps import build_element_kpi_maps, lake_counters, load_kpis
from tallywire.session import materialize, resolve_output_dir, run_concurrently
from tallywire.sinks.kpi_store import open_kpi_map_table, explode_kpi_map
from tallywire.sinks.lake import loaded_lake, write_lake
from tallywire.sinks.tables import PartitionedTable, upsert_rows
from tallywire.sources.archives import decompress_archives
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.landing import filter_files_by_folder_slot, landed_fields
from tallywire.sources.tables import Inputs, Tables, open_tables

_QUARTER_HOUR = Period.QUARTER_HOUR
_KPI_TABLES = {Period.HOUR: "kpis_hourly", Period.DAY: "kpis_daily_by_element"}
_KPI_KEY = ["entity", "frequency", "period_ts", "kpi_code"]


def _add_adjacent_slots(slots_df: DataFrame, offset: int) -> DataFrame:
    adjacent_slot = add_seconds("slot_ts", offset * _QUARTER_HOUR.seconds)
    return project(
        slots_df, slot_ts=f"explode(array(slot_ts, {adjacent_slot}))"
    ).distinct()


def _reload_slots(
    fields_df: DataFrame, tables: Tables, lanes: LaneLayout, out: str
) -> DataFrame:
    """Stage the parsed fields, rewrite the lake rows for the slots they can affect, and return those slots."""
    binned_df = extend(fields_df, slot_ts=_QUARTER_HOUR.start("sample_ts"))
    slot_partitioning = {"slot": slot_key("slot_ts")}
    staging_table = PartitionedTable.like(
        binned_df,
        f"{out}/landed_fields",
        slot_partitioning | {"folder": slot_key("arrived_at")},
    )
    staging_table.replace_folders(binned_df)
    affected_slots_df = materialize(_add_adjacent_slots(binned_df, 1))
    staged_df = staging_table.read_folders(
        replace(staging_table, folders=slot_partitioning).folders_of(
            _add_adjacent_slots(affected_slots_df, -1)
        )
    )
    merged_df = merge_samples(staged_df, lanes, _QUARTER_HOUR, with_texts=True).where(
        "sample_count > 0"
    )
    # Also write rows with no remaining values, so that their partitions are still overwritten.
    values_df = with_slot_values(
        merged_df.join(affected_slots_df, "slot_ts", "left_semi"), lanes
    )
    matched_df = values_df.join(
        build_element_lookup(tables).select("entity", "vendor"), "entity"
    )
    write_lake(matched_df, lanes, _QUARTER_HOUR, out, by_counter=True)
    return affected_slots_df


def _refresh_periods(
    maps: DataFrame, touched: DataFrame, period: Period, out: str
) -> DataFrame:
    """Overwrite the affected periods and return all KPIs. Entities with no remaining readings get an empty map."""
    period_starts_df = project(touched, period_start=period.start("slot_ts")).distinct()
    updates_df = (
        maps.where(f"frequency = '{period.frequency}'")
        .drop("frequency")
        .join(period_starts_df, "period_start", "left_semi")
    )
    table = open_kpi_map_table(updates_df, period, f"{out}/{_KPI_TABLES[period]}")
    cleared_df = extend(
        table.read_folders(table.folders_of(period_starts_df)),
        kpis="CAST(map() AS MAP<STRING, DOUBLE>)",
    )
    table.replace_folders(
        upsert_rows(cleared_df, updates_df, ["entity", "period_start"])
    )
    current_df = extend(
        explode_kpi_map(table.read()),
        frequency=literal(period.frequency),
        period_ts="period_start",
    )
    return current_df.select(*_KPI_KEY, "vendor", "value")


def _run_incremental_load(
    tables: Tables, kpis: KpiCalculator, files_df: DataFrame, out: str
) -> DataFrame:
    affected_slots_df = _reload_slots(
        materialize(landed_fields(files_df, decompress_archives(files_df))),
        tables,
        LaneLayout(kpis.catalog),
        out,
    )
    affected_days = [
        day
        for (day,) in affected_slots_df.selectExpr(date_key("slot_ts"))
        .distinct()
        .collect()
    ]
    updated_tables = tables.replacing(
        counter_lake=loaded_lake(tables.spark, out).where(
            is_in("left(slot_key, 8)", affected_days)
        )
    )
    counters_df = aggregate_by_period(
        lake_counters(updated_tables, kpis), kpis.counters, ["entity"], *_KPI_TABLES
    )
    kpi_maps_df = materialize(
        build_element_kpi_maps(counters_df, tables, kpis, "frequency")
    )
    refresh_tasks = [
        partial(_refresh_periods, kpi_maps_df, affected_slots_df, period, out)
        for period in _KPI_TABLES
    ]
    return reduce(DataFrame.union, run_concurrently(tables.spark, refresh_tasks))


def landing_kpi_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    slot: str | None = None,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the files for one folder slot or a time range into the lake, and refresh hourly and daily element KPIs.

    Late and redelivered files insert, update or delete values. Runs are idempotent and can execute
    in any order. Returns the current KPIs across all runs so far.
    """
    tables = open_tables(spark, inputs)
    files_df = filter_files_by_folder_slot(
        tables.spread("landing_files"), TimeRange.of(start, end, slot)
    )
    return _run_incremental_load(
        tables, load_kpis(tables), files_df, resolve_output_dir(spark, out_dir)
    )


def landing_to_daily_kpis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    split_at: str = "2025-01-05 23:45",
    slot: str | None = None,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare hourly and daily KPIs before and after loading the folders from ``split_at`` onward.

    The selected folders are ingested in two runs, as in :func:`landing_kpi_run`. ``old_value`` is the KPI
    after loading the folders before ``split_at``, and ``value`` is the KPI after loading the rest.
    """
    tables = open_tables(spark, inputs)
    output_dir = resolve_output_dir(spark, out_dir)
    kpis = load_kpis(tables)
    files_df = filter_files_by_folder_slot(
        tables.spread("landing_files"), TimeRange.of(start, end, slot)
    )
    first_run_df = _run_incremental_load(
        tables,
        kpis,
        filter_files_by_folder_slot(files_df, TimeRange.of(None, split_at)),
        output_dir,
    )
    before_df = materialize(
        project(first_run_df, *_KPI_KEY, old_vendor="vendor", old_value="value")
    )
    after_df = _run_incremental_load(
        tables,
        kpis,
        filter_files_by_folder_slot(files_df, TimeRange.of(split_at, None)),
        output_dir,
    )
    comparison_df = before_df.join(after_df, _KPI_KEY, "full")
    return comparison_df.selectExpr(
        *_KPI_KEY, "coalesce(vendor, old_vendor) AS vendor", "old_value", "value"
    )
