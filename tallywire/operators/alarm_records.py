"""Build the alarm records emitted when a rule raises or clears an alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import extend
from tallywire.functions.sql import literal
from tallywire.sources.alarm_messages import CLEARED, PERFORMANCE_SENDER
from tallywire.sources.rules import RuleSet
from tallywire.sources.schemas import FEED_KEY


def _with_rule(findings: DataFrame, rules: RuleSet) -> DataFrame:
    rule_metadata = rules.frame(
        *(
            "alarm_code",
            "alarm_name",
            "severity",
            "classification",
            "service_affecting",
            *FEED_KEY,
        ),
        "expression AS probable_cause",
        *(() if "subentity" in findings.columns else ("level AS subentity",)),
    )
    enriched = findings.join(rule_metadata, "alert_id")
    return extend(
        enriched, external_id="alert_id", sender_name=literal(PERFORMANCE_SENDER)
    )


def build_raise_records(findings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add rule metadata and an ``open_time`` to rows that have an ``alert_id``, an entity and an ``event_time``.

    If the input has no ``subentity`` column, it defaults to the rule's level.
    """
    return extend(_with_rule(findings, rules), open_time="event_time")


def clear_records(findings: DataFrame, rules: RuleSet) -> DataFrame:
    """Build records like :func:`build_raise_records`, but with a ``clear_time`` and the cleared severity."""
    return extend(
        _with_rule(findings, rules), clear_time="event_time", severity=literal(CLEARED)
    )
