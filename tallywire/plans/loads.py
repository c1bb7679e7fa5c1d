"""Batch jobs that load raw polls and landed files into the lake. Time ranges filter samples by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project
from tallywire.functions.periods import Period, TimeRange, slot_key
from tallywire.functions.sql import is_in
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.slot_values import (
    SLOT_KEY,
    merge_samples,
    parse_numeric_fields,
    slot_values,
)
from tallywire.session import materialize, resolve_output_dir
from tallywire.sinks.lake import write_by_slot, write_lake
from tallywire.sources.archives import decompress_archives
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.landing import (
    PIPE_VENDOR,
    WIDE_VENDOR,
    parse_archive_fields,
    filter_files_by_sample_time,
    parse_pipe_fields,
    parse_wide_fields,
)
from tallywire.sources.polls import explode_sample_fields, get_samples_in_range
from tallywire.sources.tables import Inputs, Tables, open_tables

_KEY = ("entity", "slot_ts", "counter_id")


def read_polled_fields(
    tables: Tables, period: Period, time_range: TimeRange
) -> DataFrame:
    """Read the raw topic's sample fields for the time range, plus one lookback slot for the first delta."""
    return explode_sample_fields(
        get_samples_in_range(
            tables.spread("counter_messages"), time_range.with_history(period.seconds)
        )
    )


def landed_files(tables: Tables, time_range: TimeRange) -> DataFrame:
    """Read the files that may contain samples in the time range, with a quarter-hour lookback for the first delta."""
    return filter_files_by_sample_time(
        tables.spread("landing_files"),
        time_range.with_history(Period.QUARTER_HOUR.seconds),
    )


def merge_fields_by_slot(
    fields_df: DataFrame, lanes: LaneLayout, period: Period, time_range: TimeRange
) -> DataFrame:
    """Merge the numeric and text fields that the lake stores, for each slot in the time range."""
    return merge_samples(fields_df, lanes, period, with_texts=True).where(
        time_range.contains("slot_ts")
    )


def _load_slot_values(
    values_df: DataFrame,
    tables: Tables,
    lanes: LaneLayout,
    period: Period,
    out_dir: str | None,
    extra_field: str,
) -> DataFrame:
    """Write the slot values of entities found in the inventory, and return them with one row per counter.

    Each row has ``value``, ``text`` and the column named by ``extra_field``. Spark cannot prune columns
    through a checkpoint, so unused columns are dropped beforehand to avoid shuffling them.
    """
    lane_fields = ("value", "text", extra_field)
    pruned_df = values_df.select(
        *SLOT_KEY,
        "host",
        "arrived_at",
        *(lane[name] for name in lane_fields for lane in lanes),
    )
    matched_df = materialize(
        pruned_df.join(
            build_element_lookup(tables).select("entity", "ne_id", "vendor"), "entity"
        )
    )
    write_lake(matched_df, lanes, period, resolve_output_dir(tables.spark, out_dir))
    return lanes.unpack(matched_df, *lane_fields).where(
        "value IS NOT NULL OR text IS NOT NULL"
    )


def _load_polls(
    tables: Tables,
    period: Period,
    time_range: TimeRange,
    out_dir: str | None,
    keep_first: bool,
) -> DataFrame:
    """Load raw polls. Arrival times are truncated before the shuffle, as the lake stores only the arrival slot."""
    lanes = LaneLayout(CounterCatalog.load(tables))
    time_range = time_range.whole(period)
    fields_df = extend(
        read_polled_fields(tables, period, time_range),
        arrived_at=period.start("arrived_at"),
    )
    merged_df = merge_fields_by_slot(fields_df, lanes, period, time_range)
    return _load_slot_values(
        slot_values(merged_df, lanes, keep_first, count_texts=True),
        tables,
        lanes,
        period,
        out_dir,
        "change",
    )


def _load_files(
    fields_df: DataFrame, tables: Tables, time_range: TimeRange, out_dir: str | None
) -> DataFrame:
    """Write complete rows to the lake and return only the numeric counter values."""
    catalog = CounterCatalog.load(tables)
    period = Period.QUARTER_HOUR
    lanes = LaneLayout(catalog)
    is_numeric = is_in(
        "counter_id", (counter.counter_id for counter in catalog.numeric())
    )
    values_df = slot_values(
        merge_fields_by_slot(fields_df, lanes, period, time_range), lanes
    )
    loaded_df = _load_slot_values(values_df, tables, lanes, period, out_dir, "readings")
    return loaded_df.where(f"value IS NOT NULL AND {is_numeric}")


def quarter_hour_lake_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate raw polls into quarter-hour counters and write them to the lake.

    Repeated samples are averaged. Cumulative counters are converted to deltas from the previous
    quarter-hour, and are omitted after a gap or a reset.
    """
    time_range = TimeRange.of(start, end)
    loaded_df = _load_polls(
        open_tables(spark, inputs),
        Period.QUARTER_HOUR,
        time_range,
        out_dir,
        keep_first=False,
    )
    return project(
        loaded_df,
        *_KEY,
        "category",
        "ne_id",
        "sequence_no",
        num_value="value",
        text_value="text",
    )


def five_minute_lake_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate raw polls into five-minute counters and write them to the lake.

    A cumulative counter with no previous reading keeps its raw value; ``differenced`` is true for deltas.
    """
    time_range = TimeRange.of(start, end)
    return project(
        _load_polls(
            open_tables(spark, inputs),
            Period.FIVE_MINUTES,
            time_range,
            out_dir,
            keep_first=True,
        ),
        *_KEY,
        "category",
        quarter_key=slot_key(Period.QUARTER_HOUR.start("slot_ts")),
        num_value="value",
        text_value="text",
        differenced="change IS NOT NULL",
    )


def archive_counter_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract polls from landed zip archives and write their quarter-hour counters to the lake.

    Samples are assigned to slots by event time. ``folder_ts`` is the earliest landing folder with
    data for the row's category, entity and slot.
    """
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end).whole(Period.QUARTER_HOUR)
    loaded_df = _load_files(
        parse_archive_fields(decompress_archives(landed_files(tables, time_range))),
        tables,
        time_range,
        out_dir,
    )
    return project(loaded_df, *_KEY, "ne_id", "value", folder_ts="arrived_at")


def pipe_export_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    vendor: str = PIPE_VENDOR,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load quarter-hour counters from the optical vendor's pipe-delimited exports into the lake."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end).whole(Period.QUARTER_HOUR)
    loaded_df = _load_files(
        parse_pipe_fields(landed_files(tables, time_range), vendor),
        tables,
        time_range,
        out_dir,
    )
    return project(loaded_df, *_KEY, "value", line_count="readings")


def wide_export_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    vendor: str = WIDE_VENDOR,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load quarter-hour counters into the lake from wide CSV exports whose schema varies by file.

    The mean of every column is also written and returned under its source column name, so that counters
    not yet in the catalog are preserved.
    """
    tables = open_tables(spark, inputs)
    output_dir = resolve_output_dir(spark, out_dir)
    period = Period.QUARTER_HOUR
    time_range = TimeRange.of(start, end).whole(period)
    fields_df = materialize(parse_wide_fields(landed_files(tables, time_range), vendor))
    _load_files(fields_df, tables, time_range, output_dir)
    numeric_df = parse_numeric_fields(fields_df, period).where(
        f"value IS NOT NULL AND {time_range.contains('slot_ts')}"
    )
    means_df = aggregate(
        extend(numeric_df, counter_name="field"),
        ["category", "entity", "slot_ts", "counter_name"],
        value="avg(value)",
        cell_count="count(*)",
    )
    return write_by_slot(means_df, f"{output_dir}/named_counter_lake")
