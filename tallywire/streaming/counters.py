"""Streaming jobs that incrementally update counters and KPIs from input that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project
from tallywire.functions.aggregation import PartialAggregate
from tallywire.functions.numbers import NULL_DOUBLE
from tallywire.functions.periods import Period, add_seconds
from tallywire.functions.sql import choose
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.readings import counter_columns, filter_rows_with_readings
from tallywire.operators.rollup import (
    partial_node_aggregates,
    final_node_aggregates,
    over_time,
)
from tallywire.operators.slot_values import map_fields_to_counters, copy_to_next_slot
from tallywire.plans.kpi_steps import load_kpis
from tallywire.session import materialize, reused
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.inventory import get_measured_elements
from tallywire.sources.lake import filter_lake_rows
from tallywire.sources.polls import explode_sample_fields, samples
from tallywire.sources.tables import Inputs
from tallywire.streaming.journal import HourlyPartialStore
from tallywire.streaming.runner import StreamJob

# Stored partial aggregates are keyed by counter ID rather than lane, so they stay valid when the catalog changes.
_SAMPLE_KEY = ("entity", "slot_ts", "counter_id")


def _extract_counter_values(
    polls: DataFrame, counters: CounterCatalog, period: Period
) -> DataFrame:
    return map_fields_to_counters(
        explode_sample_fields(polls), LaneLayout(counters), period
    ).dropna(subset=["counter_id", "value"])


def stream_slot_rollup(
    spark: SparkSession,
    inputs: Inputs,
    *,
    grace_minutes: int = 30,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate gauge counters by quarter-hour, routing samples past the grace period to a separate table.

    Lateness depends only on a record's own sample and arrival times. A watermark would make it depend
    on other records from earlier batches.
    """
    job = StreamJob.open("slot_rollup", spark, inputs, out_dir, interval)
    period = Period.QUARTER_HOUR
    gauges = (
        CounterCatalog.load(job.tables)
        .numeric()
        .where(lambda counter: not counter.cumulative)
    )
    is_late = f"arrived_at > {add_seconds(period.start('sample_ts'), period.seconds + grace_minutes * 60)}"
    polls = samples(job.read("counter_messages")).drop("payload", "message_key")

    def compute_partials(df: DataFrame) -> DataFrame:
        counter_values = _extract_counter_values(
            df.where(f"NOT {is_late}"), gauges, period
        )
        return aggregate(
            counter_values,
            _SAMPLE_KEY,
            **{agg.column(): agg.of("value") for agg in PartialAggregate},
        )

    def finalize(partials: DataFrame) -> DataFrame:
        agg_exprs = {
            counter.counter_id: counter.time_aggregation.merged() for counter in gauges
        }
        return aggregate(
            partials,
            _SAMPLE_KEY,
            value=choose("counter_id", agg_exprs, NULL_DOUBLE),
            value_count="sum(readings)",
        )

    store = HourlyPartialStore(
        compute_partials(polls), finalize, f"{job.out}/gauge_counters"
    )
    late_samples = PartitionedTable.like(
        extend(polls, batch="''"), f"{job.out}/late_samples", {"batch": "batch"}
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            late_samples.replace_folders(
                extend(batch.where(is_late), batch=f"'{batch_id}'")
            )
            store.add(compute_partials(batch), batch_id)

    job.for_each_batch(polls, process_batch)
    return store.results.read()


def stream_counter_delta(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert cumulative counters to five-minute deltas. A late sample updates its own slot and the next."""
    job = StreamJob.open("counter_delta", spark, inputs, out_dir, interval)
    period = Period.FIVE_MINUTES
    cumulative = CounterCatalog.load(job.tables).where(
        lambda counter: counter.cumulative
    )
    polls = samples(job.read("counter_messages", "payload", "arrived_at")).drop(
        "payload"
    )

    def compute_partials(df: DataFrame) -> DataFrame:
        return aggregate(
            copy_to_next_slot(_extract_counter_values(df, cumulative, period), period),
            _SAMPLE_KEY,
            total="sum(value) FILTER (WHERE own)",
            readings="count_if(own)",
            previous_total="sum(value) FILTER (WHERE NOT own)",
            previous_readings="count_if(NOT own)",
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return aggregate(
            partials,
            _SAMPLE_KEY,
            **{
                name: f"sum({name})"
                for name in partials.columns
                if name not in _SAMPLE_KEY
            },
        )

    def finalize(slots: DataFrame) -> DataFrame:
        """Compute deltas. A counter reset is kept with a null delta to overwrite any delta it invalidates."""
        delta_expr = "try_divide(total, readings) - try_divide(previous_total, previous_readings)"
        deltas = project(slots, *_SAMPLE_KEY, delta=delta_expr).where(
            "delta IS NOT NULL"
        )
        return extend(deltas, delta="IF(delta >= 0, delta, NULL)")

    store = HourlyPartialStore(
        compute_partials(polls), finalize, f"{job.out}/counter_deltas", merge_partials
    )
    job.for_each_batch(
        polls, lambda batch, batch_id: store.add(compute_partials(batch), batch_id)
    )
    return store.results.read().where("delta IS NOT NULL")


def stream_lake_region_kpis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the counter lake and maintain hourly KPIs per region. Hours that receive late rows are recomputed."""
    job = StreamJob.open("region_kpis", spark, inputs, out_dir, interval)
    key_cols = ["l1", "slot_ts"]
    kpis = load_kpis(job.tables)
    regions = job.tables.lookup(
        materialize(get_measured_elements(job.tables).select("entity", "l1").dropna())
    )
    readings = counter_columns(
        filter_rows_with_readings(
            filter_lake_rows(job.read("counter_lake")), kpis.catalog
        ),
        kpis.counters,
    )

    def compute_partials(batch: DataFrame) -> DataFrame:
        return aggregate(
            batch.join(regions, "entity"),
            key_cols,
            **partial_node_aggregates(kpis.counters),
        )

    def finalize(partials: DataFrame) -> DataFrame:
        slots = aggregate(partials, key_cols, **final_node_aggregates(kpis.counters))
        hourly_counters = over_time(slots, kpis.counters, ["l1"], Period.HOUR)
        return project(
            kpis.evaluate(hourly_counters),
            "l1",
            slot_ts="period_start",
            kpis=kpis.value_map(),
        )

    store = HourlyPartialStore(
        compute_partials(readings), finalize, f"{job.out}/region_kpis"
    )
    job.for_each_batch(
        readings, lambda batch, batch_id: store.add(compute_partials(batch), batch_id)
    )
    return store.results.read().selectExpr(
        "l1", "slot_ts AS hour_ts", "explode(kpis) AS (kpi_code, value)"
    )
