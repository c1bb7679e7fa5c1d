"""Streaming alarm jobs.

The jobs accept arbitrarily late data without using Spark's state store: each micro-batch reads and
writes only the partitions that its rows affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, extend_with_barrier, project
from tallywire.functions.numbers import number
from tallywire.functions.periods import add_seconds, slot_seconds, slot_start
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical
from tallywire.plans.floods import FLOOD_THRESHOLD, WINDOW_SECONDS
from tallywire.sinks.inbox import Inbox
from tallywire.sources.alarm_messages import CLEARED, CLOSED, IS_CLEARING, OPEN, SENDER
from tallywire.sources.inventory import GEOGRAPHY, with_element_details
from tallywire.sources.kpi_store import rounded_value
from tallywire.sources.schemas import ALARM_KEY, SERIES_KEY
from tallywire.sources.tables import Inputs
from tallywire.streaming.journal import ChangeLog, HourlyPartialStore
from tallywire.streaming.runner import StreamJob

# Default severity for a raise event that does not specify one.
UNKNOWN_SEVERITY = "INDETERMINATE"


def stream_consistency_alarms(
    spark: SparkSession,
    inputs: Inputs,
    *,
    kpi_code: str = "1004",
    limit: float = 80.0,
    instances: int = 2,
    out_of_last: int = 3,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise an alarm for each KPI row above the limit whose series was above it in N of its last M slots.

    Each breach counts towards its own slot and the following ones, so a late row can still trigger
    an alarm for a later slot. Rows within the limit are never stored as state.
    """
    job = StreamJob.open("consistency_alarms", spark, inputs, out_dir, interval)
    key_cols = [*SERIES_KEY, "slot_ts"]
    values = extend_with_barrier(
        job.read("kpi_store", *key_cols, "kpijson"), value=rounded_value(kpi_code)
    )
    breaches = values.where(f"value > {literal(float(limit))}")
    exploded = project(
        breaches,
        *key_cols,
        "value",
        ahead=f"explode(sequence(0L, {out_of_last - 1:d}))",
    )
    shifted = extend(
        exploded, slot_ts=add_seconds("slot_ts", f"ahead * {slot_seconds('frequency')}")
    )
    slot_breaches = project(
        shifted, *key_cols, "ahead", value="IF(ahead = 0, value, NULL)"
    )

    def finalize(partials: DataFrame) -> DataFrame:
        slots = aggregate(
            partials,
            key_cols,
            value="max(value)",
            breach_count="size(collect_set(ahead))",
        )
        return slots.where(f"value IS NOT NULL AND breach_count >= {instances:d}")

    store = HourlyPartialStore(slot_breaches, finalize, f"{job.out}/consistency_alarms")
    job.for_each_batch(slot_breaches, store.add)
    return store.results.read()


def stream_alarm_state(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each alarm's current state by event time, so a stale message never overwrites newer state."""
    job = StreamJob.open("alarm_state", spark, inputs, out_dir, interval)
    changes = project(
        extend(
            job.read("alarm_messages").where("event_time IS NOT NULL"),
            clearing=IS_CLEARING,
        ),
        *("message_id", "received_at", *ALARM_KEY),
        latest="struct(event_time, message_id, clearing, severity)",
        first_raised="IF(clearing, NULL, event_time)",
        last_raised="IF(clearing, NULL, event_time)",
        raise_count="IF(clearing, 0L, 1L)",
        clear_count="IF(clearing, 1L, 0L)",
    )

    def merge_changes(df: DataFrame) -> DataFrame:
        min_max_aggs = {
            "latest": "max(latest)",
            "first_raised": "min(first_raised)",
            "last_raised": "max(last_raised)",
        }
        return aggregate(
            df,
            ALARM_KEY,
            **min_max_aggs,
            raise_count="sum(raise_count)",
            clear_count="sum(clear_count)",
        )

    inbox = Inbox(changes, f"{job.out}/alarm_states_inbox")
    states = ChangeLog(
        changes.drop("message_id", "received_at"),
        merge_changes,
        f"{job.out}/alarm_states",
    )
    job.for_each_batch(
        changes,
        lambda batch, batch_id: states.add(inbox.admit(batch, batch_id), batch_id),
    )
    raised_alarms = states.read().where("raise_count > 0")
    return raised_alarms.selectExpr(
        "latest.message_id AS last_message_id",
        *ALARM_KEY,
        f"IF(latest.clearing, '{CLOSED}', '{OPEN}') AS alarm_status",
        f"IF(latest.clearing, '{CLEARED.upper()}', latest.severity) AS severity",
        *("first_raised", "last_raised", "raise_count", "clear_count"),
    )


def stream_alarm_flood(
    spark: SparkSession,
    inputs: Inputs,
    *,
    window_seconds: int = WINDOW_SECONDS,
    threshold: int = FLOOD_THRESHOLD,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect senders whose message count reaches the threshold in a sliding window with a one-minute slide."""
    job = StreamJob.open("alarm_flood", spark, inputs, out_dir, interval)
    messages = project(
        job.read("alarm_messages"),
        "message_id",
        "received_at",
        sender=SENDER,
        clearing=IS_CLEARING,
    )
    with_sender = messages.dropna(subset=["sender"])
    key_cols = ["sender", "slot_ts"]
    minutes_back = f"explode(sequence(0L, {(window_seconds - 1) // 60:d}))"

    def count_by_window(df: DataFrame) -> DataFrame:
        window_start = add_seconds(slot_start("received_at", 60), "-60 * back")
        windows = extend(extend(df, back=minutes_back), slot_ts=window_start)
        in_window = windows.where(
            f"received_at < {add_seconds('slot_ts', window_seconds)}"
        )
        return aggregate(
            in_window,
            key_cols,
            message_count="count(*)",
            clear_count="count_if(clearing)",
        )

    def finalize(counts: DataFrame) -> DataFrame:
        totals = aggregate(
            counts,
            key_cols,
            message_count="sum(message_count)",
            clear_count="sum(clear_count)",
        )
        return totals.where(f"message_count >= {threshold:d}")

    inbox = Inbox(with_sender, f"{job.out}/alarm_floods_inbox")
    store = HourlyPartialStore(
        count_by_window(with_sender), finalize, f"{job.out}/alarm_floods"
    )
    job.for_each_batch(
        with_sender,
        lambda batch, batch_id: store.add(
            count_by_window(inbox.admit(batch, batch_id)), batch_id
        ),
    )
    return store.results.read().withColumnRenamed("slot_ts", "window_start")


def fault_event_parse_stream(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse vendor fault events into alarm rows with status, measured values and geography, and store them.

    Redelivered events are deduplicated, and the output is partitioned by arrival hour. A missing event
    time defaults to the arrival time. The inventory is reloaded for every batch, so new elements are
    enriched with geography without a restart. For a topic of JSON events, see
    :func:`tallywire.sources.alarm_messages.decode_messages`.
    """
    job = StreamJob.open("fault_events", spark, inputs, out_dir, interval)

    def extract_detail_value(name: str) -> str:
        return number(
            f"regexp_extract(additional_detail, '(?:^|, *){name}=([^,]*)', 1)"
        )

    def enrich_with_inventory(df: DataFrame) -> DataFrame:
        return with_element_details(
            df, job.tables, "entity_id", "ne_type", *GEOGRAPHY, "latitude", "longitude"
        )

    events = project(
        job.read("alarm_messages"),
        *("message_id", *ALARM_KEY, "received_at", "additional_detail"),
        event_time="coalesce(event_time, received_at)",
        alarm_status=f"IF({IS_CLEARING}, '{CLOSED}', '{OPEN}')",
        severity=f"coalesce({canonical('severity')}, '{UNKNOWN_SEVERITY}')",
        sender=SENDER,
        observed_value=extract_detail_value("Observed"),
        limit_value=extract_detail_value("Limit"),
    )
    inbox = Inbox(enrich_with_inventory(events), f"{job.out}/fault_alarms")
    job.for_each_batch(
        events,
        lambda batch, batch_id: inbox.admit(enrich_with_inventory(batch), batch_id),
    )
    return inbox.read()
