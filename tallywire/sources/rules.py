"""Load and normalise alarm rules from raw configurations and library entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallywire.frames import project
from tallywire.functions.formula_syntax import Formula
from tallywire.functions.periods import Period, slot_seconds
from tallywire.functions.sql import literal, is_in, named_struct
from tallywire.functions.text import first_non_placeholder, normalize_text
from tallywire.session import collect_bounded, create_small_df
from tallywire.sources.configuration import with_parsed_settings
from tallywire.sources.formulas import parse_or_skip
from tallywire.sources.kpi_store import LEVEL
from tallywire.sources.schemas import FEED_KEY, SCOPE_KEY, string_columns_ddl
from tallywire.sources.tables import Tables

# Rule data sources and evaluation types.
STORE, LAKE, AREA = "STORE", "LAKE", "AREA"
STATIC, TREND = "STATIC_EXPRESSION", "TREND_RULE"

BUFFER_FUNCTIONS = ("SUM", "MIN", "MAX", "AVG")

_SETTINGS_SCHEMA = """
    frequency array<string>, mo array<string>, geography_l1 array<string>, cells array<string>,
    ruleType string, priority string, serviceaffecting string, closureexpression string,
    Consistency struct<Instances string, outOfLast string>,
    closureConsistency struct<closureInstances string, closureoutOfLast string>,
    startBufferWindow string, startBufferFunction string, closureBufferWindow string, closureBufferFunction string"""

_RULE_SCHEMA = f"""
    {string_columns_ddl("alert_id", "alarm_name", "alarm_code", "classification", "severity", *SCOPE_KEY, "level", "expression")},
    slot_seconds int, service_affecting boolean, cells array<string>, codes array<string>"""


def _trigger_expr(
    expression: str,
    instances: str,
    out_of_last: str,
    buffer_window: str,
    buffer_function: str,
) -> str:
    def to_positive_int(setting: str) -> str:
        return f"greatest(try_cast(settings.{setting} AS INT), 1)"

    function_expr = f"upper(settings.{buffer_function})"
    return named_struct(
        expression=expression,
        instances=to_positive_int(instances),
        out_of_last=to_positive_int(out_of_last),
        buffer_window=to_positive_int(buffer_window),
        buffer_function=f"IF({is_in(function_expr, BUFFER_FUNCTIONS)}, {function_expr}, 'AVG')",
    )


def active_rules(tables: Tables) -> DataFrame:
    """Return one row per enabled, non-deleted rule with a parseable configuration, with defaults applied."""
    enabled_df = tables.read("alert_rules").where(
        "library.enabled AND deleted IS NOT TRUE"
    )
    frequency_expr = f"coalesce(upper(get(settings.frequency, 0)), '{Period.QUARTER_HOUR.frequency}')"
    severity_expr = f"upper({first_non_placeholder('settings.priority', otherwise='library.default_severity')})"
    codes_expr = (
        "regexp_extract_all(coalesce(expression, ''), '(?:KPI|COUNTER)#([0-9]+)', 1)"
    )
    return project(
        with_parsed_settings(enabled_df, _SETTINGS_SCHEMA).where(
            "settings IS NOT NULL"
        ),
        *(
            "alert_id",
            "alarm_name",
            *FEED_KEY,
            "datalevel",
            "expression",
            "library.alarm_code",
        ),
        classification=normalize_text("library.classification"),
        level=LEVEL,
        frequency=frequency_expr,
        slot_seconds=slot_seconds(frequency_expr),
        source=f"""CASE
            WHEN upper(get(settings.geography_l1, 0)) = 'CUSTOM' THEN '{AREA}'
            WHEN contains(upper(get(settings.mo, 0)), 'AGGREGATED') THEN '{STORE}'
            ELSE '{LAKE}' END""",
        rule_type=f"IF(upper(settings.ruleType) = 'PERCENTAGE', '{TREND}', '{STATIC}')",
        severity=f"IF({severity_expr} = 'EMERGENCY', 'CRITICAL', {severity_expr})",
        service_affecting="upper(settings.serviceaffecting) <=> 'TRUE'",
        cells="coalesce(settings.cells, array())",
        codes=f"sort_array(array_distinct({codes_expr}))",
        opening=_trigger_expr(
            "expression",
            "Consistency.Instances",
            "Consistency.outOfLast",
            "startBufferWindow",
            "startBufferFunction",
        ),
        closing=_trigger_expr(
            "settings.closureexpression",
            "closureConsistency.closureInstances",
            "closureConsistency.closureoutOfLast",
            "closureBufferWindow",
            "closureBufferFunction",
        ),
    )


@dataclass(frozen=True)
class Trigger:
    """A condition that opens or closes an alarm.

    A static formula must be true in ``instances`` of the last ``out_of_last`` slots. A trend formula
    compares against the ``buffer_function`` aggregate of the preceding ``buffer_window`` slots.
    """

    formula: Formula | None
    instances: int
    out_of_last: int
    buffer_window: int
    buffer_function: str

    @classmethod
    def from_row(cls, row: Row, alert_id: str) -> Trigger:
        """Parse the ``opening`` or ``closing`` struct of :func:`active_rules`."""
        settings = row.asDict()
        return cls(
            parse_or_skip(settings.pop("expression"), f"rule {alert_id}"), **settings
        )


@dataclass(frozen=True)
class Rule:
    """One row of :func:`active_rules`, with its formulas parsed."""

    alert_id: str
    alarm_name: str | None
    alarm_code: str | None
    classification: str | None
    severity: str | None
    domain: str | None
    vendor: str | None
    technology: str | None
    datalevel: str | None
    frequency: str
    level: str | None
    expression: str | None
    slot_seconds: int
    service_affecting: bool
    cells: list[str]
    codes: list[str]
    opening: Trigger
    closing: Trigger


class RuleSet:
    """The active rules for one data source and rule type."""

    def __init__(self, spark: SparkSession, rules: Iterable[Rule]) -> None:
        self._rules = sorted(rules, key=lambda rule: rule.alert_id)
        self._frame = create_small_df(spark, map(vars, self._rules), _RULE_SCHEMA)

    @classmethod
    def load(
        cls, tables: Tables, source: str, rule_type: str, frequency: str | None = None
    ) -> RuleSet:
        """Load the active rules for a source and rule type, optionally filtered by frequency."""
        rules_df = active_rules(tables).where(
            f"source = '{source}' AND rule_type = '{rule_type}'"
        )
        if frequency:
            rules_df = rules_df.where(f"frequency = {literal(frequency)}")
        rules = []
        for row in collect_bounded(rules_df.drop("source", "rule_type"), "alarm rules"):
            triggers = {
                column: Trigger.from_row(row[column], row.alert_id)
                for column in ("opening", "closing")
            }
            rules.append(Rule(**row.asDict() | triggers))
        return cls(tables.spark, rules)

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def opening(self) -> dict[str, Trigger]:
        """Return the trigger that raises each rule's alarm, keyed by ``alert_id``."""
        return {rule.alert_id: rule.opening for rule in self}

    def closing(self) -> dict[str, Trigger]:
        """Return the trigger that clears each rule's alarm, keyed by ``alert_id``."""
        return {rule.alert_id: rule.closing for rule in self}

    def frame(self, *columns: str) -> DataFrame:
        """Select ``alert_id`` and the given columns with a broadcast hint. The rule count is bounded at load time."""
        return F.broadcast(self._frame.selectExpr("alert_id", *columns))
