"""Alarm flood detection and sender blacklisting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, project
from tallywire.functions.periods import date_key, add_seconds, slot_start
from tallywire.functions.text import concat_sorted_distinct
from tallywire.session import resolve_output_dir
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.alarm_messages import SENDER
from tallywire.sources.tables import Inputs, open_tables

WINDOW_SECONDS = 300
FLOOD_THRESHOLD = 10


def _count_messages_by_sender(messages: DataFrame, window_seconds: int) -> DataFrame:
    """Count messages per sender and window, deduplicating redeliveries by ``message_id``."""
    windowed = project(
        messages,
        "message_id",
        sender=SENDER,
        window_start=slot_start("received_at", window_seconds),
    )
    return aggregate(
        windowed.dropna(),
        ["sender", "window_start"],
        messages="count(DISTINCT message_id)",
    )


def alarm_flood_blacklist(
    spark: SparkSession,
    inputs: Inputs,
    *,
    window_seconds: int = WINDOW_SECONDS,
    threshold: int = FLOOD_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Blacklist senders that reach the message threshold within a window. Existing entries are not updated."""
    counts = _count_messages_by_sender(
        open_tables(spark, inputs).read("alarm_messages"), window_seconds
    )
    entries = aggregate(
        counts.where(f"messages >= {threshold:d}"),
        ["sender"],
        blacklist_time=add_seconds("min(window_start)", window_seconds),
        first_count="min_by(messages, window_start)",
        peak_count="max(messages)",
        flood_windows="count(*)",
        status="'BLACKLISTED'",
    )
    path = f"{resolve_output_dir(spark, out_dir)}/blacklist"
    blacklist = PartitionedTable.like(
        entries, path, {"day": date_key("blacklist_time")}
    )
    blacklist.upsert(entries.join(blacklist.read(), "sender", "left_anti"), ["sender"])
    return blacklist.read()


def flood_window_stats(
    spark: SparkSession,
    inputs: Inputs,
    *,
    window_seconds: int = WINDOW_SECONDS,
    threshold: int = FLOOD_THRESHOLD,
) -> DataFrame:
    """Summarise alarm traffic per window: totals, minimum and maximum per-sender counts, and flooding senders."""
    is_flood = f"messages >= {threshold:d}"
    return aggregate(
        _count_messages_by_sender(
            open_tables(spark, inputs).read("alarm_messages"), window_seconds
        ),
        ["window_start"],
        sender_count="count(*)",
        message_count="sum(messages)",
        min_count="min(messages)",
        max_count="max(messages)",
        flood_count=f"count_if({is_flood})",
        flood_senders=concat_sorted_distinct(f"IF({is_flood}, sender, NULL)"),
    )
