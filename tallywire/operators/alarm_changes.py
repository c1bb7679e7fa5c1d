"""Compute alarm table changes from raise and clear messages. Each function returns only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, first_row_per_key, project
from tallywire.functions.sql import literal
from tallywire.operators.row_ids import assign_surrogate_ids
from tallywire.operators.sequences import find_next_event
from tallywire.sources.alarm_messages import CLEARED, CLOSED, IS_CLEARING, OPEN
from tallywire.sources.schemas import ALARM_KEY, CLEAR_KEY

# The alarm key needs null-safe comparison, and struct equality treats null fields as equal.
_ALARM_KEY_STRUCT = f"struct({', '.join(ALARM_KEY)})"


def summarize_raises(alarms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per raised alarm key with its ``current`` alarm, a message summary and the ``action`` to apply.

    Messages are deduplicated by key and event time. An event time equal to both the open and change time
    of the current alarm is a duplicate and counts as ``skipped``; ``raised`` counts the other event times.
    """
    raise_messages = extend(
        messages.where(f"event_time IS NOT NULL AND NOT {IS_CLEARING}"),
        key=_ALARM_KEY_STRUCT,
    )
    latest_expr = "max(struct(message_id, severity, additional_detail, sender_host))"
    deduplicated = aggregate(raise_messages, ["key", "event_time"], latest=latest_expr)
    current = project(
        first_row_per_key(alarms, ALARM_KEY, "alarm_id DESC"),
        key=_ALARM_KEY_STRUCT,
        current="struct(*)",
    )
    unchanged = current.where("current.open_time = current.change_time")
    applied_events = project(
        unchanged, "key", event_time="current.open_time", repeats="TRUE"
    )
    # Both joins are one-to-one on their join keys, regardless of how many messages an alarm receives.
    summaries = aggregate(
        extend(
            deduplicated.join(applied_events, ["key", "event_time"], "left"),
            is_new="repeats IS NULL",
        ),
        ["key"],
        raised="count_if(is_new)",
        skipped="count_if(NOT is_new)",
        first_time="min(event_time) FILTER (WHERE is_new)",
        last_time="max(event_time) FILTER (WHERE is_new)",
        latest="max_by(latest, event_time) FILTER (WHERE is_new)",
    ).join(current, "key", "left")
    action = f"CASE WHEN raised = 0 THEN 'KEPT' WHEN current.alarm_status = '{OPEN}' THEN 'UPDATED' ELSE 'INSERTED' END"
    return extend(summaries, action=action)


def build_alarm_upserts(summaries: DataFrame, max_id: int) -> DataFrame:
    """Build updated and inserted alarms from :func:`summarize_raises` output. Inserts get ids above ``max_id``."""
    changes = {
        "change_time": "last_time",
        "additional_detail": "latest.additional_detail",
    }
    to_update = summaries.where("action = 'UPDATED'").select(
        "current.*", "raised", "last_time", "latest"
    )
    updated = extend(
        to_update,
        action="'UPDATED'",
        occurrence="CAST(coalesce(occurrence, 0) + raised AS INT)",
        **changes,
    )
    inserted = project(
        summaries.where("action = 'INSERTED'"),
        "key.*",
        "action",
        "latest.severity",
        sender_name="latest.sender_host",
        open_time="first_time",
        alarm_status=literal(OPEN),
        occurrence="CAST(raised AS INT)",
        **changes,
    )
    return updated.drop("raised", "last_time", "latest").unionByName(
        assign_surrogate_ids(inserted, ALARM_KEY, "alarm_id", max_id),
        allowMissingColumns=True,
    )


def closed(alarms: DataFrame, closure_time: str) -> DataFrame:
    """Mark the alarms as closed at ``closure_time``."""
    return extend(
        alarms,
        alarm_status=literal(CLOSED),
        severity=literal(CLEARED.upper()),
        closure_time=closure_time,
    )


def cleared_alarms(alarms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return newly cleared alarms, with ``closed_by`` set to the first clear message at or after the open time."""
    open_alarms = alarms.where(f"alarm_status = '{OPEN}' AND open_time IS NOT NULL")
    clear_messages = messages.where(f"event_time IS NOT NULL AND {IS_CLEARING}")
    closing_events = find_next_event(
        project(open_alarms, *CLEAR_KEY, probe_id="alarm_id", from_time="open_time"),
        project(
            clear_messages,
            *CLEAR_KEY,
            "event_time",
            event_id="message_id",
            detail="additional_detail",
        ).distinct(),
        CLEAR_KEY,
    )
    matched = open_alarms.join(
        closing_events.withColumnRenamed("probe_id", "alarm_id"), "alarm_id"
    )
    closed_alarms = extend(
        closed(matched, "event_time"), additional_detail="detail", closed_by="event_id"
    )
    return closed_alarms.drop("event_time", "event_id", "detail")
