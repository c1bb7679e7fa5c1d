"""Tables derived from the lake alone, and a profile of its cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import (
    aggregate,
    extend,
    extend_with_barrier,
    project,
    prepare_skew_join,
    get_time_range,
)
from tallywire.functions.numbers import NULL_DOUBLE, number
from tallywire.functions.periods import (
    ALL_TIME,
    Period,
    TimeRange,
    compact_time,
    hour_key,
)
from tallywire.functions.sql import any_of
from tallywire.functions.text import canonical, is_filled, null_to_dash
from tallywire.operators.lanes import NODE_AGGREGATION, TIME_AGGREGATION, LaneLayout
from tallywire.operators.readings import (
    counter_columns,
    counter_lanes,
    filter_rows_with_readings,
)
from tallywire.operators.rollup import aggregate_by_slot
from tallywire.operators.slot_values import SLOT_KEY
from tallywire.session import materialize, resolve_output_dir
from tallywire.sinks.lake import write_rolled_up
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.lake import cell_numbers, lake_rows
from tallywire.sources.tables import Inputs, open_tables

_HOURLY_KEY = ["entity", "hour_ts", "counter_id"]


def lake_five_to_fifteen(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll the lake's five-minute readings up to quarter-hours, each counter by its time aggregation.

    The values join the lake's other quarter-hour rows, each as one reading of its own counter.
    """
    tables = open_tables(spark, inputs)
    period = Period.QUARTER_HOUR
    catalog = CounterCatalog.load(tables).numeric()
    lanes = LaneLayout(catalog)
    slots = TimeRange.of(start, end).whole(period)
    rows = counter_lanes(lake_rows(tables, catalog, slots, Period.FIVE_MINUTES), lanes)
    # A bit for each minute of the hour counts the distinct slots without a second shuffle.
    placed = extend(
        rows,
        slot_ts=period.start("slot_ts"),
        minute_bit="shiftleft(1L, minute(slot_ts))",
    )
    slot_counts = lanes.each(
        slots=lambda lane: f"bit_count(bit_or(IF({lane['value']} IS NULL, 0, minute_bit)))"
    )
    header = {
        "vendor": "min(vendor)",
        "host": "min(host)",
        "arrived_at": compact_time("min(ptime)"),
    }
    quarters = aggregate(
        placed, SLOT_KEY, **header, **lanes.partial(TIME_AGGREGATION), **slot_counts
    )
    read = quarters.where(any_of(f"{lane['readings']} > 0" for lane in lanes))
    values = materialize(lanes.finish(read, TIME_AGGREGATION))
    write_rolled_up(values, lanes, period, resolve_output_dir(spark, out_dir))
    return project(
        lanes.unpack(values, "value", "readings", "slots").where("readings > 0"),
        *("entity", "slot_ts", "counter_id", "value"),
        reading_count="readings",
        slot_count="CAST(slots AS BIGINT)",
    )


def defined_counter_table(
    spark: SparkSession,
    inputs: Inputs,
    *,
    counter_ids: Sequence[str] = (
        "101",
        "104",
        "107",
        "108",
        "110",
        "303",
        "311",
        "312",
        "313",
    ),
) -> DataFrame:
    """Turn the lake's numbered cells into one typed column ``ck<id>`` per counter, per entity and quarter-hour."""
    tables = open_tables(spark, inputs)
    counters = CounterCatalog.load(tables).only(counter_ids)
    rows = counter_columns(
        filter_rows_with_readings(lake_rows(tables, counters), counters), counters
    )
    columns = {
        f"ck{counter_id}": counters.column(counter_id) or NULL_DOUBLE
        for counter_id in counter_ids
    }
    return project(
        aggregate_by_slot(rows, counters, ["entity"]), "entity", "slot_ts", **columns
    )


def _aggregate_hourly_counters(rows: DataFrame, lanes: LaneLayout) -> DataFrame:
    late = lanes.each(
        late_count=lambda lane: f"count({lane['value']}) FILTER (WHERE is_late)"
    )
    slots = aggregate(
        counter_lanes(rows, lanes), SLOT_KEY, **lanes.partial(NODE_AGGREGATION), **late
    )
    hours = lanes.over_time(slots, ["entity"], Period.HOUR, "late_count")
    return project(
        hours,
        "entity",
        "counter_id",
        "value",
        "late_count",
        "reading_count",
        hour_ts="period_start",
    )


def late_load_hourly_refresh(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Correct the published hourly counters for lake rows that were loaded, within the range, after their slot.

    Unless the table exists, it is first published from all timely rows. Then only the entities and
    hours with late rows are computed again. ``old_value`` stays what was published first.
    """
    tables = open_tables(spark, inputs)
    entity_hour = ["entity", "hour_ts"]
    catalog = CounterCatalog.load(tables).numeric()
    lanes = LaneLayout(catalog)
    loaded_in_range = TimeRange.of(start, end).contains_key("ptime")

    def rows(slots: TimeRange) -> DataFrame:
        hour = Period.HOUR.start("slot_ts")
        return extend(
            lake_rows(tables, catalog, slots), hour_ts=hour, is_late="ptime <> slot_key"
        )

    timely = extend(
        _aggregate_hourly_counters(rows(ALL_TIME).where("NOT is_late"), lanes),
        old_value="value",
    )
    table = PartitionedTable.like(
        timely,
        f"{resolve_output_dir(spark, out_dir)}/hourly_counters",
        {"hour": hour_key("hour_ts")},
    )
    if not table.exists():
        table.replace_folders(timely)
    late = materialize(
        rows(ALL_TIME)
        .where(f"is_late AND {loaded_in_range}")
        .select(entity_hour)
        .distinct()
    )
    if hours := table.folders_of(late):
        touched = rows(get_time_range(late, "hour_ts").whole(Period.HOUR)).join(
            prepare_skew_join(late), entity_hour, "semi"
        )
        published = table.read_folders(hours).select(*_HOURLY_KEY, "old_value")
        table.upsert(
            _aggregate_hourly_counters(touched, lanes).join(
                published, _HOURLY_KEY, "left"
            ),
            _HOURLY_KEY,
        )
    action = "CASE late_count WHEN 0 THEN 'KEPT' WHEN reading_count THEN 'INSERTED' ELSE 'UPDATED' END"
    return project(
        table.read(), *_HOURLY_KEY, "value", "old_value", "late_count", action=action
    )


def numeric_column_profile(
    spark: SparkSession, inputs: Inputs, *, numeric_percent: int = 80
) -> DataFrame:
    """Tell which cells of each lake category really hold numbers, judged by all rows and not a sample."""
    lake = extend(
        open_tables(spark, inputs).spread("counter_lake"),
        category=null_to_dash(canonical("category")),
    )
    cells = lake.unpivot(
        "category", [f"c{cell}" for cell in cell_numbers(lake)], "column_name", "text"
    )
    filled_count = f"count_if(value IS NOT NULL OR {is_filled('text')})"
    return aggregate(
        extend_with_barrier(cells, value=number("text")),
        ["category", "column_name"],
        filled_count=filled_count,
        number_count="count(value)",
        is_numeric=f"{filled_count} > 0 AND count(value) * 100 >= {filled_count} * {numeric_percent:d}",
        min_value="min(value)",
        max_value="max(value)",
    )
