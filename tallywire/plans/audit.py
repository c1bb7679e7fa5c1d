"""Audit jobs that check whether the expected data arrived and was processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project, get_time_range
from tallywire.functions.periods import Period, TimeRange, compact_time, date_key
from tallywire.functions.sql import choose, literal, is_in
from tallywire.operators.row_ids import get_max_id, assign_surrogate_ids
from tallywire.session import materialize, resolve_output_dir
from tallywire.sinks.lake import write_by_slot
from tallywire.sinks.tables import PartitionedTable, CopyOnWriteTable
from tallywire.sources.archives import decompress_archives
from tallywire.sources.inventory import get_measured_elements
from tallywire.sources.lake import filter_lake_rows
from tallywire.sources.landing import filter_files_by_folder_slot, count_raw_files
from tallywire.sources.polls import get_samples_in_range
from tallywire.sources.schemas import FEED_KEY
from tallywire.sources.tables import Inputs, Tables, open_tables

POLLED_TYPES = ("ROUTER", "INTERFACE")
MEASURED_TYPES = (*POLLED_TYPES, "PORT", "CELL")
AUDITED_PERIODS = (
    Period.FIVE_MINUTES,
    Period.QUARTER_HOUR,
    Period.HOUR,
    Period.DAY,
    Period.WEEK,
    Period.MONTH,
)

_AUDIT_KEY = [*FEED_KEY, "data_level", "audit_time"]

# Number of hash buckets used to expand each day's element-time grid.
_GRID_BUCKETS = 64


def _build_element_time_grid(
    elements_df: DataFrame, times_df: DataFrame, time_column: str
) -> DataFrame:
    """Cross join elements with the distinct rows of ``times_df``, joining per day and bucket before exploding each day."""
    days_df = aggregate(
        project(times_df, day=f"date({time_column})", time="struct(*)"),
        ["day"],
        times="collect_set(time)",
    )
    buckets_df = extend(days_df, piece=f"explode(sequence(0, {_GRID_BUCKETS - 1}))")
    joined_df = extend(elements_df, piece=f"pmod(hash(entity), {_GRID_BUCKETS})").join(
        buckets_df, "piece"
    )
    return joined_df.repartition("day", "entity").selectExpr(
        *elements_df.columns, "inline(times)"
    )


def _compute_delivery_statuses(
    deliveries_df: DataFrame, elements_df: DataFrame
) -> DataFrame:
    """Return each element's delivery status for every 15-minute slot in which any data was delivered.

    ``deliveries_df`` must be materialized and contain ``entity``, ``slot_ts``, ``sample_count`` and ``arrived_at``.
    """
    received_df = aggregate(
        deliveries_df,
        ["entity", "slot_ts"],
        sample_count="sum(sample_count)",
        processing_ts=Period.QUARTER_HOUR.start("min(arrived_at)"),
    )
    expected_df = _build_element_time_grid(
        elements_df.select("entity", "vendor", "ne_name"),
        deliveries_df.select("slot_ts"),
        "slot_ts",
    )
    return project(
        expected_df.join(received_df, ["entity", "slot_ts"], "left"),
        "entity",
        "slot_ts",
        row_key=f"concat(entity, {Period.QUARTER_HOUR.key('slot_ts')})",
        vendor="vendor",
        ne_name="ne_name",
        sample_count="coalesce(sample_count, 0)",
        processing_ts="processing_ts",
        status="""CASE WHEN sample_count IS NULL THEN 'NOT_RECEIVED'
                       WHEN processing_ts = slot_ts THEN 'RECEIVED' ELSE 'DELAYED' END""",
    )


def record_integrity(
    deliveries_df: DataFrame, elements_df: DataFrame, out_dir: str
) -> DataFrame:
    """Write and return the delivery statuses of polled elements."""
    statuses_df = _compute_delivery_statuses(
        deliveries_df, elements_df.where(is_in("ne_type", POLLED_TYPES))
    )
    return write_by_slot(statuses_df, f"{out_dir}/data_integrity", "vendor")


def record_inputs(counts: DataFrame, path: str) -> None:
    """Upsert a job's input counts, keyed by ``vendor`` and ``audit_time``."""
    PartitionedTable.like(counts, path, {"audit_date": date_key("audit_time")}).upsert(
        counts, ["vendor", "audit_time"]
    )


def data_integrity_job(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Record whether data was on time, late or missing for each polled element and 15-minute slot."""
    tables = open_tables(spark, inputs)
    period = Period.QUARTER_HOUR
    samples_df = get_samples_in_range(
        tables.spread("counter_messages"), TimeRange.of(start, end).whole(period)
    )
    polls_df = extend(samples_df, slot_ts=period.start("sample_ts"))
    deliveries_df = aggregate(
        polls_df,
        ["entity", "slot_ts"],
        sample_count="count(*)",
        arrived_at="min(arrived_at)",
    )
    return record_integrity(
        materialize(deliveries_df),
        get_measured_elements(tables),
        resolve_output_dir(spark, out_dir),
    )


def _generate_periods(
    spark: SparkSession, time_range: TimeRange, period: Period
) -> DataFrame:
    """Return each ``period_start`` in the range with its count of 15-minute ``slots``. Open-ended ranges yield no rows."""
    bounds = [
        int(bound.replace(tzinfo=UTC).timestamp())
        for bound in (time_range.start, time_range.end)
        if bound
    ]
    epoch_seconds_df = spark.range(
        *bounds if len(bounds) == 2 else (0, 0), Period.QUARTER_HOUR.seconds
    )
    period_starts_df = project(
        epoch_seconds_df, period_start=period.start("timestamp_seconds(id)")
    )
    return aggregate(period_starts_df, ["period_start"], slots="count(*)")


def lake_completeness(
    spark: SparkSession,
    inputs: Inputs,
    *,
    job_type: str = "HOURLY",
    element_types: Sequence[str] = MEASURED_TYPES,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Count the on-time, late and missing 15-minute slots in the lake per element and period.

    This measures the data coverage of hourly, daily, weekly or monthly KPIs. Expected slots are generated
    from the time range, so network-wide outages are detected too. By default, the range runs from the
    period of the lake's earliest row through the period of its latest.
    """
    tables = open_tables(spark, inputs)
    period = Period.named(job_type)
    keys = ["entity", "period_start"]
    requested_range = TimeRange.of(start, end).whole(period).whole(Period.QUARTER_HOUR)
    lake_df = filter_lake_rows(tables.spread("counter_lake"), slots=requested_range)
    slots_df = extend(
        lake_df,
        slot_ts=Period.QUARTER_HOUR.start("slot_ts"),
        arrived_at=compact_time("ptime"),
    )
    is_on_time = f"{Period.QUARTER_HOUR.start('min(arrived_at)')} <=> slot_ts"
    deliveries_df = materialize(
        aggregate(slots_df, ["entity", "slot_ts"], timely=is_on_time)
    )
    delivery_counts_df = aggregate(
        extend(deliveries_df, period_start=period.start("slot_ts")),
        keys,
        received_slots="count_if(timely)",
        delayed_slots="count_if(NOT timely)",
    )
    observed_range = (
        get_time_range(deliveries_df, "slot_ts") or requested_range
    ).whole(period)
    periods_df = _generate_periods(
        spark,
        TimeRange(
            requested_range.start or observed_range.start,
            requested_range.end or observed_range.end,
        ),
        period,
    )
    elements_df = (
        get_measured_elements(tables)
        .where(is_in("ne_type", element_types))
        .select("entity", "vendor")
    )
    return project(
        _build_element_time_grid(elements_df, periods_df, "period_start")
        .join(delivery_counts_df, keys, "left")
        .fillna(0),
        *(*keys, "vendor", f"concat(entity, {period.key('period_start')}) AS row_key"),
        *(
            "received_slots",
            "delayed_slots",
            "slots - received_slots - delayed_slots AS missing_slots",
        ),
    )


def _open_audit_table(tables: Tables, out_dir: str | None) -> CopyOnWriteTable:
    path = f"{resolve_output_dir(tables.spark, out_dir)}/processing_audit"
    return CopyOnWriteTable(
        tables.read("processing_audit"),
        path,
        "audit_id",
        {"audit_date": date_key("audit_time")},
    )


def _merge_into_audit(table: CopyOnWriteTable, slots_df: DataFrame) -> DataFrame:
    """Insert missing slots, update file counts where ``new_count`` is not null, and return all rows with their ``action``."""
    audit_df = table.read()
    existing_df = extend(
        audit_df.join(slots_df, _AUDIT_KEY, "left"),
        raw_file_count="coalesce(new_count, raw_file_count)",
        action="IF(new_count IS NULL, 'KEPT', 'UPDATED')",
    )
    missing_df = slots_df.join(audit_df, _AUDIT_KEY, "left_anti")
    inserted_df = extend(
        assign_surrogate_ids(
            missing_df, _AUDIT_KEY, "audit_id", get_max_id(audit_df, "audit_id")
        ),
        raw_file_count="new_count",
        processed="FALSE",
        action="'INSERTED'",
    )
    merged_df = materialize(existing_df.unionByName(inserted_df))
    table.change(merged_df.where("action <> 'KEPT'"))
    return merged_df.select(*_AUDIT_KEY, "raw_file_count", "processed", "action")


def _expected_times_expr(period: Period, day: date) -> str:
    day_start = f"CAST({literal(day)} AS TIMESTAMP)"
    if period.seconds is None:
        return f"array({period.start(day_start)})"
    return f"sequence({day_start}, {day_start} + INTERVAL 86399 SECONDS, INTERVAL {period.seconds} SECONDS)"


def audit_grid_fill(
    spark: SparkSession,
    inputs: Inputs,
    *,
    day: str = "2025-01-06",
    out_dir: str | None = None,
) -> DataFrame:
    """Insert missing processing audit rows for each feed's expected slots on ``day``. Existing rows are unchanged."""
    table = _open_audit_table(open_tables(spark, inputs), out_dir)
    times_by_level = {
        period.job_type: _expected_times_expr(period, date.fromisoformat(day))
        for period in AUDITED_PERIODS
    }
    feeds_df = table.read().select(*FEED_KEY, "data_level").distinct()
    grid_df = project(
        feeds_df,
        "*",
        audit_time=f"explode({choose('data_level', times_by_level)})",
        new_count="CAST(NULL AS BIGINT)",
    )
    return extend(
        _merge_into_audit(table, grid_df), inserted="action = 'INSERTED'"
    ).drop("action")


def audit_file_count_upsert(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count raw files per vendor and 15-minute folder, and upsert the counts into the processing audit."""
    tables = open_tables(spark, inputs)
    table = _open_audit_table(tables, out_dir)
    feeds_df = (
        table.read()
        .where(f"data_level = '{Period.QUARTER_HOUR.job_type}'")
        .select(*FEED_KEY, "data_level")
        .distinct()
    )
    files_df = filter_files_by_folder_slot(
        tables.spread("landing_files"), TimeRange.of(start, end)
    )
    counts_df = count_raw_files(
        files_df, decompress_archives(files_df)
    ).withColumnRenamed("raw_file_count", "new_count")
    return _merge_into_audit(table, materialize(counts_df.join(feeds_df, "vendor")))
