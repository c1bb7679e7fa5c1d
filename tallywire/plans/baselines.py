"""KPI baseline jobs: moving averages, anomaly detection, percentiles and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import (
    aggregate,
    extend,
    extend_with_barrier,
    project,
    prepare_skew_join,
    estimate_partition_count,
)
from tallywire.functions.numbers import (
    percent_change,
    round_half_up,
    round_with_tolerance,
)
from tallywire.functions.periods import (
    Period,
    add_seconds,
    slot_seconds,
    parse_utc_time,
)
from tallywire.functions.sql import literal
from tallywire.operators.lookback import LookbackAggregate, look_back
from tallywire.sources.kpi_store import (
    filter_by_frequency,
    stored_value,
    explode_stored_values,
)
from tallywire.sources.schemas import SERIES_KEY
from tallywire.sources.tables import Inputs, open_tables

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Sharpness of the forecast smoothing kernel: the relative weight is 0.6 one hour away and 0.13 two hours away.
BLEND_SHARPNESS = 15

# Each value is sorted with its series key, which is compact in a shuffle but large in memory.
VALUES_PER_TASK = 400_000


def trend_baseline(
    spark: SparkSession, inputs: Inputs, *, buffer_slots: int = 4
) -> DataFrame:
    """Compute each stored value's baseline (the mean of the preceding slots) and its percent change from it."""
    tables = open_tables(spark, inputs)
    values_df = look_back(
        explode_stored_values(tables.spread("kpi_store")),
        [*SERIES_KEY, "kpi_code"],
        slot_seconds("frequency"),
        estimate_partition_count(
            tables.read("kpi_store"), VALUES_PER_TASK, "greatest(size(kpijson), 0)"
        ),
        buffer_count=LookbackAggregate("count(*)", buffer_slots, 1),
        baseline=LookbackAggregate("avg(value)", buffer_slots, 1),
    )
    rounded_df = project(
        values_df,
        *(*SERIES_KEY, "slot_ts", "kpi_code"),
        current_value=round_half_up("value"),
        buffer_count="CAST(buffer_count AS INT)",
        baseline=round_with_tolerance("baseline"),
    )
    return extend(rounded_df, pct_change=percent_change("current_value", "baseline"))


def learned_baseline_breaches(
    spark: SparkSession,
    inputs: Inputs,
    *,
    score_from: str = "2024-12-21",
    min_values: int = 12,
    limit: float = 3.5,
) -> DataFrame:
    """Return 15-minute values more than ``limit`` standard deviations from their series' historical mean."""
    keys = [*SERIES_KEY, "kpi_code"]
    cutoff = literal(parse_utc_time(score_from))
    values_df = explode_stored_values(
        filter_by_frequency(
            open_tables(spark, inputs).spread("kpi_store"), Period.QUARTER_HOUR
        )
    )
    baselines_df = aggregate(
        values_df.where(f"slot_ts < {cutoff}"),
        keys,
        train_count="count(*)",
        baseline="avg(value)",
        spread="stddev_samp(value)",
        varies="min(value) < max(value)",
    ).where(f"varies AND train_count >= {min_values:d}")
    scored_df = project(
        values_df.where(f"slot_ts >= {cutoff}").join(
            prepare_skew_join(baselines_df), keys
        ),
        *(*keys, "slot_ts", "value", "train_count", "baseline", "spread"),
        score="try_divide(value - baseline, spread)",
    )
    return scored_df.where(f"abs(score) > {literal(float(limit))}")


def approx_kpi_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each KPI's distribution per vendor and level, as a basis for thresholds and colour bands."""
    quantiles = ", ".join(map(literal, PERCENTILES.values()))
    percentiles_expr = (
        f"percentile_approx(value, array({quantiles}), {PERCENTILE_ACCURACY})"
    )
    return aggregate(
        explode_stored_values(open_tables(spark, inputs).spread("kpi_store")),
        ["vendor", "datalevel", "frequency", "kpi_code"],
        value_count="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        **{
            name: f"{percentiles_expr}[{index}]"
            for index, name in enumerate(PERCENTILES)
        },
    )


def kpi_traffic_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    day: str = "2024-12-20",
    kpi_code: str = "1001",
    min_values: int = 24,
) -> DataFrame:
    """Forecast each node's hourly traffic for ``day`` from earlier days, and return it with the actual values.

    A series' daily profile is its median per hour of day, which is robust to a single outage or spike.
    The profile is then smoothed with a weighted average of neighbouring hours, wrapping at midnight,
    to reduce noise and fill hours with no measurements.
    """
    day_start = literal(parse_utc_time(day))
    join_keys = [*SERIES_KEY, "hour_ts"]
    store_df = filter_by_frequency(
        open_tables(spark, inputs).read("kpi_store"), Period.HOUR
    )
    values_df = extend_with_barrier(
        store_df, value=stored_value(kpi_code), hour="hour(slot_ts)"
    ).where("value IS NOT NULL")
    hourly_medians_df = aggregate(
        values_df.where(f"slot_ts < {day_start}"),
        [*SERIES_KEY, "hour"],
        typical="median(value)",
        days="count(*)",
    )
    profiles_df = aggregate(
        hourly_medians_df,
        SERIES_KEY,
        train_count="sum(days)",
        profile="sort_array(collect_list(struct(hour, typical, days)))",
    )
    target_hours_df = project(
        profiles_df.where(f"train_count >= {min_values:d}"),
        "*",
        hour="explode(sequence(0, 23))",
    )
    weight_expr = f"known.days * exp({BLEND_SHARPNESS} * (cos((known.hour - hour) * pi() / 12) - 1))"
    weighted_mean_expr = f"""aggregate(profile, 0D, (total, known) -> total + {weight_expr} * known.typical)
                  / aggregate(profile, 0D, (total, known) -> total + {weight_expr})"""
    forecasts_df = extend(
        target_hours_df,
        hour_ts=add_seconds(day_start, "hour * 3600"),
        forecast=f"greatest({weighted_mean_expr}, 0D)",
    )
    target_day_df = values_df.where(
        f"slot_ts >= {day_start} AND slot_ts < {day_start} + INTERVAL 1 DAY"
    )
    actuals_df = project(target_day_df, *SERIES_KEY, hour_ts="slot_ts", actual="value")
    return forecasts_df.join(actuals_df, join_keys, "left").select(
        *join_keys, "train_count", "actual", "forecast"
    )
