"""Alarm jobs for individual ports, cells and custom areas whose KPIs are not in the KPI store.

A job's time range selects periods by start time. Each selected period is computed from all of its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project, filter_with_barrier
from tallywire.functions.formula_syntax import CounterValue, KpiValue, operands
from tallywire.functions.numbers import displayed
from tallywire.functions.periods import Period, TimeRange, slot_partition_columns
from tallywire.functions.sql import choose, literal
from tallywire.functions.text import normalize_text, null_to_dash
from tallywire.operators.alarm_records import clear_records, build_raise_records
from tallywire.operators.kpis import KpiCalculator
from tallywire.operators.rollup import (
    ROW_PERIOD_START,
    aggregate_by_row_period,
    aggregate_by_slot,
    add_member_rows,
)
from tallywire.operators.rule_checks import Triggers, codes_read, rule_match_expr
from tallywire.plans.kpi_steps import (
    evaluate_for_elements,
    lake_counters,
    load_kpis,
    compute_slot_counters,
)
from tallywire.plans.loads import read_polled_fields
from tallywire.session import materialize, resolve_output_dir
from tallywire.sinks.messages import publish
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.inventory import CUSTOM_AREA, build_element_lookup
from tallywire.sources.rules import AREA, LAKE, STATIC, RuleSet
from tallywire.sources.tables import Inputs, Tables, open_tables

# Maximum length of the alarm system's detail field.
MAX_DETAIL_LENGTH = 500


def _load_trigger_kpis(tables: Tables, triggers: Triggers) -> KpiCalculator:
    return load_kpis(
        tables,
        codes_read(triggers.values(), KpiValue),
        codes_read(triggers.values(), CounterValue),
    )


def _filter_rule_matches(
    evaluated: DataFrame, triggers: Triggers, kpis: KpiCalculator
) -> DataFrame:
    return filter_with_barrier(evaluated, rule_match_expr(triggers, kpis.bind))


def _read_period_counters(
    tables: Tables, kpis: KpiCalculator, rules: RuleSet, time_range: TimeRange
) -> DataFrame:
    max_slot_seconds = max(
        (rule.slot_seconds for rule in rules), default=Period.QUARTER_HOUR.seconds
    )
    return lake_counters(
        tables,
        kpis,
        time_range.whole(
            next(period for period in Period if period.seconds == max_slot_seconds)
        ),
    )


def _operand_values_expr(triggers: Triggers, kpis: KpiCalculator) -> str:
    """Build a SQL expression listing ``code=value`` for each KPI and counter in the row's rule formula."""
    detail_exprs = {}
    for alert_id, trigger in triggers.items():
        bound_operands = dict.fromkeys(
            operand for operand in operands(trigger.formula) if kpis.bind(operand)
        )
        pair_exprs = [
            f"{literal(f'{operand.code}=')} || {displayed(kpis.bind(operand))}"
            for operand in bound_operands
        ]
        detail_exprs[alert_id] = f"concat_ws(', ', array({', '.join(pair_exprs)}))"
    return f"left({choose('alert_id', detail_exprs)}, {MAX_DETAIL_LENGTH})"


def _find_element_matches(
    tables: Tables, rules: RuleSet, triggers: Triggers, time_range: TimeRange
) -> DataFrame:
    """Find the periods in which an element matches an applicable rule. Alarms are attributed to the element's parent.

    An element's counters and KPIs are computed once per frequency and reused by all rules with that frequency.
    """
    kpis = _load_trigger_kpis(tables, triggers)
    rule_scopes = rules.frame("vendor", "level AS ne_type", "slot_seconds")
    elements = build_element_lookup(tables, parents=True).dropna(
        subset=["ne_id", "parent_ne_id", "parent_name"]
    )
    slot_durations = (
        elements.join(rule_scopes, ["vendor", "ne_type"])
        .select("entity", "slot_seconds")
        .distinct()
    )
    counters = _read_period_counters(tables, kpis, rules, time_range).join(
        tables.lookup(slot_durations), "entity"
    )
    slot_counters = aggregate_by_slot(
        counters.where(time_range.contains(ROW_PERIOD_START)),
        kpis.counters,
        ["entity", "slot_seconds"],
    )
    period_counters = aggregate_by_row_period(slot_counters, kpis.counters, ["entity"])
    evaluated = kpis.evaluate(
        period_counters.join(kpis.with_attributes(elements), "entity")
    )
    return project(
        _filter_rule_matches(
            evaluated.join(rule_scopes, ["vendor", "ne_type", "slot_seconds"]),
            triggers,
            kpis,
        ),
        *("alert_id", "entity"),
        event_time="period_start",
        entity_id="parent_ne_id",
        entity_name="parent_name",
        subentity="ne_id",
        l1=null_to_dash("l1"),
        latitude="parent_latitude",
        longitude="parent_longitude",
        additional_detail=_operand_values_expr(triggers, kpis),
    )


def on_demand_alarm_open(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise alarms for the interfaces, ports and cells whose lake counters breach a rule."""
    tables = open_tables(spark, inputs)
    rules = RuleSet.load(tables, LAKE, STATIC)
    matches = _find_element_matches(
        tables, rules, rules.opening(), TimeRange.of(start, end)
    )
    published = publish(build_raise_records(matches, rules), out_dir, "element_raises")
    return published.select(
        *("alert_id", "entity", "open_time", "entity_id", "entity_name", "subentity"),
        *("severity", "l1", "latitude", "longitude"),
    )


def on_demand_alarm_clear(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish clear events for the interfaces, ports and cells whose lake counters meet a rule's clear condition."""
    tables = open_tables(spark, inputs)
    rules = RuleSet.load(tables, LAKE, STATIC)
    matches = _find_element_matches(
        tables, rules, rules.closing(), TimeRange.of(start, end)
    )
    published = publish(clear_records(matches, rules), out_dir, "element_clears")
    return published.select(
        "alert_id",
        "entity",
        "clear_time",
        "entity_id",
        "entity_name",
        "subentity",
        "alarm_code",
        "severity",
    )


def custom_area_alarm(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise one alarm for a user-defined group of hosts whenever their aggregated counters breach its rule."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end)
    rules = RuleSet.load(tables, AREA, STATIC)
    kpis = _load_trigger_kpis(tables, rules.opening())
    explode_hosts_expr = (
        "explode(array_distinct(transform(cells, cell -> upper(cell)))) AS host"
    )
    members = rules.frame("vendor", "slot_seconds", explode_hosts_expr)
    host_counters = extend(
        _read_period_counters(tables, kpis, rules, time_range),
        host=normalize_text("host"),
    )
    area_counters = host_counters.join(members, ["vendor", "host"]).where(
        time_range.contains(ROW_PERIOD_START)
    )
    with_members = add_member_rows(
        area_counters, kpis.counters.columns(), "host", ROW_PERIOD_START
    )
    slot_counters = aggregate_by_slot(
        with_members, kpis.counters, ["alert_id", "slot_seconds", "member"]
    )
    period_counters = aggregate_by_row_period(
        slot_counters, kpis.counters, ["alert_id"], host_count="count(member)"
    )
    breaches = _filter_rule_matches(
        kpis.evaluate(period_counters), rules.opening(), kpis
    )
    member_details = rules.frame(
        f"left(concat('Custom Nodes: ', array_join(cells, '|')), {MAX_DETAIL_LENGTH}) AS member_text"
    )
    matches = project(
        breaches.join(member_details, "alert_id"),
        *("alert_id", "host_count", "member_text"),
        event_time="period_start",
        entity_id=literal(CUSTOM_AREA),
        entity_name=literal(CUSTOM_AREA),
        additional_detail="member_text",
    )
    return publish(build_raise_records(matches, rules), out_dir, "area_raises").select(
        "alert_id", "open_time", "entity_id", "severity", "host_count", "member_text"
    )


def raw_to_alarm(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute deltas and KPIs from raw polls, and upsert one alarm per quarter-hour rule and breaching element.

    Breaches are upserted per slot, so alarms accumulate them across runs without double counting.
    """
    tables = open_tables(spark, inputs)
    period = Period.QUARTER_HOUR
    out = resolve_output_dir(spark, out_dir)
    rules = RuleSet.load(tables, LAKE, STATIC, period.frequency)
    time_range = TimeRange.of(start, end).whole(period)
    kpis = _load_trigger_kpis(tables, rules.opening())
    counters = compute_slot_counters(
        read_polled_fields(tables, period, time_range), kpis
    ).where(time_range.contains("slot_ts"))
    evaluated = evaluate_for_elements(
        counters, tables, kpis, "ne_id", "vendor", "ne_type"
    )
    with_rules = evaluated.join(
        rules.frame("vendor", "level AS ne_type", "severity"), ["vendor", "ne_type"]
    )
    alarm_key = ["alert_id", "entity"]
    breaches = materialize(
        _filter_rule_matches(with_rules, rules.opening(), kpis).select(
            *alarm_key, "slot_ts", "ne_id", "severity"
        )
    )
    breach_table = PartitionedTable.like(
        breaches, f"{out}/poll_breaches", slot_partition_columns("slot_ts")
    )
    breach_table.upsert(breaches, [*alarm_key, "slot_ts"])
    alarms = aggregate(
        breach_table.read().join(breaches, alarm_key, "left_semi"),
        alarm_key,
        ne_id="max_by(ne_id, slot_ts)",
        severity="max_by(severity, slot_ts)",
        open_time="min(slot_ts)",
        change_time="max(slot_ts)",
        occurrence="count(*)",
    )
    alarm_table = PartitionedTable.like(
        alarms, f"{out}/poll_alarms", {"alert_id": "alert_id"}
    )
    alarm_table.upsert(alarms, alarm_key)
    return alarm_table.read()
