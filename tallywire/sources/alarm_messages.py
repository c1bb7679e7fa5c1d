"""Parse incoming alarm messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import extend_with_barrier, project
from tallywire.functions.packed import parse_json_object
from tallywire.functions.text import canonical
from tallywire.sources.polls import MAX_EPOCH_SECONDS
from tallywire.sources.schemas import ALARM_KEY, string_columns_ddl

# The severity of a message that clears an alarm; closed alarms store it in uppercase.
CLEARED = "cleared"
OPEN, CLOSED = "OPEN", "CLOSED"

# The sender name for alarms raised by rules.
PERFORMANCE_SENDER = "PERFORMANCE_ALERT"

IS_CLEARING = f"(upper(severity) <=> '{CLEARED.upper()}')"
SENDER = canonical("sender_host")


def decode_messages(records_df: DataFrame) -> DataFrame:
    """Parse topic records of JSON alarm events, as sent by the alarm jobs, into an ``alarm_messages`` table.

    ``message_id`` is a hash of the topic, partition and offset. The sender defaults to the message key.
    Other payloads are dropped.
    """
    event_schema = f"{string_columns_ddl(*ALARM_KEY, 'severity', 'sender_name', 'additional_detail')}, event_time bigint"
    return project(
        extend_with_barrier(
            records_df, event=parse_json_object("payload", event_schema)
        ).where("event IS NOT NULL"),
        message_id="xxhash64(topic, partition_no, offset_no)",
        **{name: f"event.{name}" for name in ALARM_KEY},
        event_time=f"timestamp_millis(IF(event.event_time BETWEEN 0 AND {MAX_EPOCH_SECONDS * 1000}, event.event_time, NULL))",
        severity="event.severity",
        sender_host="coalesce(event.sender_name, message_key)",
        additional_detail="event.additional_detail",
        received_at="arrived_at",
    )
