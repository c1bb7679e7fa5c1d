"""Jobs that evaluate alarm rules on the KPI store: static thresholds and changes against a recent baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.frames import extend, project
from tallywire.functions.numbers import displayed, number, percent_change
from tallywire.functions.periods import ALL_TIME, Period, TimeRange
from tallywire.functions.text import null_to_dash
from tallywire.operators.alarm_records import clear_records, build_raise_records
from tallywire.operators.rule_checks import (
    Triggers,
    codes_read,
    consistent_rows,
    find_rule_matches,
    find_trend_matches,
    filter_monitored_rows,
)
from tallywire.operators.sequences import build_episodes
from tallywire.plans.publishing import in_own_period, publish_periods
from tallywire.session import (
    collect_bounded,
    materialize,
    resolve_output_dir,
    create_small_df,
)
from tallywire.sinks.kpi_store import read_kpi_store
from tallywire.sinks.messages import publish, publish_deduplicated
from tallywire.sources.inventory import GEOGRAPHY, with_element_details
from tallywire.sources.kpi_store import metadata_expr
from tallywire.sources.rules import STATIC, STORE, TREND, RuleSet
from tallywire.sources.tables import Inputs, Tables, open_tables

_ENTITY_COLUMNS = {
    "entity_id": metadata_expr("NEID", "ENTITY_ID", otherwise="nodename"),
    "entity_name": metadata_expr("NAM", "ENTITY_NAME", otherwise="nodename"),
}
_FIRST_TERM_COLUMNS = ("kpi_code", "current_value", "baseline")


def _max_lookback_seconds(rules: RuleSet, triggers: Triggers) -> int:
    """Return the longest lookback window across the rules, in seconds."""
    windows = ((triggers[rule.alert_id], rule.slot_seconds) for rule in rules)
    return max(
        (
            max(trigger.out_of_last, trigger.buffer_window) * seconds
            for trigger, seconds in windows
        ),
        default=0,
    )


def _read_store_with_history(
    tables: Tables, rules: RuleSet, triggers: Triggers, time_range: TimeRange
) -> DataFrame:
    return tables.spread("kpi_store", **_ENTITY_COLUMNS).where(
        time_range.with_history(_max_lookback_seconds(rules, triggers)).contains(
            "slot_ts"
        )
    )


def _select_findings(
    matches_df: DataFrame, time_range: TimeRange, *details: str
) -> DataFrame:
    in_range_df = matches_df.where(time_range.contains("slot_ts"))
    return project(
        in_range_df,
        "alert_id",
        "nodename",
        *_ENTITY_COLUMNS,
        *details,
        event_time="slot_ts",
    )


def _select_trend_findings(matches_df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Select trend findings, flattening the first term into columns and listing all terms in ``additional_detail``."""
    operands = ("term.current_value", "term.baseline")
    format_args = ", ".join(map(displayed, (*operands, percent_change(*operands))))
    detail_expr = f"format_string('KPI %s: value=%s, baseline=%s, change=%s%%', term.kpi_code, {format_args})"
    return extend(
        _select_findings(matches_df, time_range, "terms"),
        additional_detail=f"array_join(transform(terms, term -> {detail_expr}), '; ')",
        **{name: f"get(terms, 0).{name}" for name in _FIRST_TERM_COLUMNS},
    ).drop("terms")


def threshold_alarm_open(
    spark: SparkSession,
    inputs: Inputs,
    *,
    slot: str | None = None,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise an alarm for each row in the given slot or range that breaches a threshold in N of its last M slots."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end, slot)
    rules = RuleSet.load(tables, STORE, STATIC)
    matches_df = consistent_rows(
        _read_store_with_history(tables, rules, rules.opening(), time_range),
        rules,
        breach=rules.opening(),
    )
    records_df = build_raise_records(
        _select_findings(matches_df, time_range, "breach_count"), rules
    )
    return publish(records_df, out_dir, "threshold_raises").select(
        "alert_id",
        "nodename",
        "open_time",
        "alarm_code",
        "severity",
        "entity_id",
        "breach_count",
    )


def threshold_alarm_clear(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a clear for each row that meets a threshold rule's closure condition in N of its last M slots."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end)
    rules = RuleSet.load(tables, STORE, STATIC)
    matches_df = consistent_rows(
        _read_store_with_history(tables, rules, rules.closing(), time_range),
        rules,
        passed=rules.closing(),
    )
    records_df = clear_records(
        _select_findings(matches_df, time_range, "passed_count AS pass_count"), rules
    )
    return publish(records_df, out_dir, "threshold_clears").select(
        "alert_id",
        "nodename",
        "clear_time",
        "alarm_code",
        "severity",
        "entity_id",
        "pass_count",
    )


def trend_alarm_open(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise an alarm for each row whose KPIs changed by the configured percentage relative to the preceding slots."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end)
    rules = RuleSet.load(tables, STORE, TREND)
    matches_df = find_trend_matches(
        _read_store_with_history(tables, rules, rules.opening(), time_range),
        rules,
        rules.opening(),
    )
    published_df = publish(
        build_raise_records(_select_trend_findings(matches_df, time_range), rules),
        out_dir,
        "trend_raises",
    )
    return published_df.select(
        "alert_id", "nodename", "open_time", "severity", *_FIRST_TERM_COLUMNS
    )


def trend_alarm_clear(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a clear for each row that meets a trend rule's closure condition, which uses its own baseline."""
    tables = open_tables(spark, inputs)
    time_range = TimeRange.of(start, end)
    rules = RuleSet.load(tables, STORE, TREND)
    matches_df = find_trend_matches(
        _read_store_with_history(tables, rules, rules.closing(), time_range),
        rules,
        rules.closing(),
    )
    published_df = publish(
        clear_records(_select_trend_findings(matches_df, time_range), rules),
        out_dir,
        "trend_clears",
    )
    return published_df.select(
        "alert_id", "nodename", "clear_time", "severity", *_FIRST_TERM_COLUMNS
    )


def lake_to_store_alarms(
    spark: SparkSession,
    inputs: Inputs,
    *,
    frequencies: Sequence[str] = ("15 MIN", "PERHOUR", "PERDAY"),
    slot: str | None = None,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the periods overlapping the given slot or range, then evaluate all threshold and trend rules on them.

    All rules share a single scan of the store, so rows from earlier runs provide the lookback history.
    Alarms are deduplicated so that none is published twice.
    """
    tables = open_tables(spark, inputs)
    output_root = resolve_output_dir(spark, out_dir)
    time_range = TimeRange.of(start, end, slot)
    periods = list(dict.fromkeys(map(Period.named, frequencies)))
    publish_periods(tables, periods, time_range, f"{output_root}/kpi_store")

    def get_scan_range(rules: RuleSet) -> TimeRange:
        return time_range.whole(*periods).with_history(
            _max_lookback_seconds(rules, rules.opening())
        )

    static_rules, trend_rules = (
        RuleSet.load(tables, STORE, rule_type) for rule_type in (STATIC, TREND)
    )
    max_lookback_rules = max(
        static_rules,
        trend_rules,
        key=lambda rules: _max_lookback_seconds(rules, rules.opening()),
    )
    store_df = extend(
        read_kpi_store(
            spark, f"{output_root}/kpi_store", get_scan_range(max_lookback_rules)
        ),
        **_ENTITY_COLUMNS,
    )
    monitored_df = materialize(
        filter_monitored_rows(
            store_df, RuleSet(spark, [*static_rules, *trend_rules])
        ).drop("metajson", "networktype")
    )

    def get_history(rules: RuleSet) -> DataFrame:
        return monitored_df.where(get_scan_range(rules).contains("slot_ts"))

    def build_records(findings_df: DataFrame, rules: RuleSet) -> DataFrame:
        return build_raise_records(findings_df, rules).join(
            rules.frame("datalevel", "frequency"), "alert_id"
        )

    period_filter = in_own_period(time_range, periods)
    breaches_df = consistent_rows(
        get_history(static_rules), static_rules, breach=static_rules.opening()
    ).where(period_filter)
    trend_matches_df = find_trend_matches(
        get_history(trend_rules), trend_rules, trend_rules.opening()
    ).where(period_filter)
    alarms_df = build_records(
        _select_findings(breaches_df, ALL_TIME, "breach_count"), static_rules
    ).unionByName(
        build_records(_select_trend_findings(trend_matches_df, ALL_TIME), trend_rules),
        allowMissingColumns=True,
    )
    published_df = publish_deduplicated(
        alarms_df, ["alert_id", "nodename"], output_root, "store_raises"
    )
    return published_df.select(
        "alert_id", "nodename", "open_time", "datalevel", "frequency", "severity"
    )


def _get_code_labels(tables: Tables, rules: RuleSet) -> DataFrame:
    """Return one row per rule, with ``terms`` holding each code in its opening expression and its display label."""
    kpi_names = dict(
        collect_bounded(
            tables.read("kpi_formulas").select("kpi_code", "kpi_name").dropna(),
            "formulas",
        )
    )
    records = (
        {
            "alert_id": rule.alert_id,
            "terms": [
                (code, kpi_names.get(code, code)) for code in codes_read([rule.opening])
            ],
        }
        for rule in rules
    )
    schema = "alert_id string, terms array<struct<code string, label string>>"
    return F.broadcast(create_small_df(tables.spark, records, schema))


def alarm_record_build(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the full alarm record for every threshold breach, including geography, coordinates and KPI values."""
    tables = open_tables(spark, inputs)
    rules = RuleSet.load(tables, STORE, STATIC)
    in_range_df = tables.spread("kpi_store").where(
        TimeRange.of(start, end).contains("slot_ts")
    )
    breaches_df = find_rule_matches(in_range_df, rules, breach=rules.opening())
    display_expr = null_to_dash(
        f"IF({number('kpijson[term.code]')} IS NULL, NULL, trim(kpijson[term.code]))"
    )
    findings_df = project(
        breaches_df.join(_get_code_labels(tables, rules), "alert_id"),
        *("alert_id", "nodename"),
        event_time="slot_ts",
        **_ENTITY_COLUMNS,
        **{
            area: null_to_dash(f"upper({metadata_expr(f'D{area.upper()}')})")
            for area in GEOGRAPHY
        },
        additional_detail=f"array_join(transform(terms, term -> concat(term.label, '=', {display_expr})), ', ')",
    )
    enriched_df = with_element_details(
        findings_df, tables, "nodename", "latitude", "longitude"
    )
    return publish(
        build_raise_records(enriched_df, rules), out_dir, "alarm_records"
    ).select(
        *("alert_id", "nodename", "open_time", "subentity", "entity_name", "l1", "l2"),
        *("latitude", "longitude", "probable_cause", "additional_detail"),
    )


def rule_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay the threshold rules over the store's history to see which alarms would have opened and cleared."""
    tables = open_tables(spark, inputs)
    keys = ("alert_id", "nodename")
    rules = RuleSet.load(tables, STORE, STATIC)
    matches_df = consistent_rows(
        tables.spread("kpi_store"),
        rules,
        raising=rules.opening(),
        clearing=rules.closing(),
    )
    episodes_df = build_episodes(
        extend(matches_df, event_time="slot_ts", event_id="0L"), keys
    )
    return episodes_df.select(
        *keys, "open_time", "change_time", "closure_time", "occurrence"
    )
