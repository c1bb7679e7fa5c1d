"""Jobs that maintain the alarm table: raise alarms, clear them and rebuild their history."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywire.frames import aggregate, extend, project
from tallywire.functions.periods import TimeRange, date_key, parse_utc_time
from tallywire.functions.sql import choose, literal
from tallywire.functions.text import NULL_STRING, is_filled
from tallywire.operators.alarm_changes import (
    cleared_alarms,
    closed,
    build_alarm_upserts,
    summarize_raises,
)
from tallywire.operators.intervals import merge_intervals
from tallywire.operators.row_ids import get_max_id
from tallywire.operators.rule_checks import consistent_rows
from tallywire.operators.sequences import build_episodes, find_next_event
from tallywire.session import materialize, resolve_output_dir, create_small_df
from tallywire.sinks.inbox import Inbox
from tallywire.sinks.tables import PartitionedTable, CopyOnWriteTable
from tallywire.sources.alarm_messages import (
    CLOSED,
    IS_CLEARING,
    OPEN,
    PERFORMANCE_SENDER,
)
from tallywire.sources.rules import STATIC, STORE, RuleSet
from tallywire.sources.schemas import ALARM_KEY
from tallywire.sources.tables import Inputs, Tables, open_tables
from tallywire.storage import create_marker, glob_paths

log = logging.getLogger(__name__)

_BATCH_LEDGER_SCHEMA = "batch string, skipped bigint, updated bigint, inserted bigint"


def open_alarm_table(tables: Tables, out_dir: str) -> CopyOnWriteTable:
    """Open the alarm table shared by the jobs in this module.

    The table extends the input columns with ``closed_by`` (the closing message), ``batch`` (the
    last batch that raised the alarm) and that batch's ``action``.
    """
    alarms_df = extend(
        tables.read("alarms"),
        closed_by="CAST(NULL AS BIGINT)",
        batch=NULL_STRING,
        action=NULL_STRING,
    )
    return CopyOnWriteTable(
        alarms_df, f"{out_dir}/alarms", "alarm_id", {"open_date": date_key("open_time")}
    )


def _apply_batch(
    table: CopyOnWriteTable,
    ledger: PartitionedTable,
    messages_df: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a batch of messages and record its counts in the ledger.

    Alarms already tagged with this batch are skipped, so a batch interrupted before its ledger write is safe to retry.
    """
    alarms_df = table.read()
    summaries_df = materialize(summarize_raises(alarms_df, messages_df))
    pending_df = summaries_df.where(f"current.batch IS DISTINCT FROM '{batch_id}'")
    table.change(
        extend(
            build_alarm_upserts(pending_df, get_max_id(alarms_df, "alarm_id")),
            batch=f"'{batch_id}'",
        )
    )
    counts = project(
        extend(
            summaries_df,
            action=f"IF(current.batch = '{batch_id}', current.action, action)",
        ),
        skipped="coalesce(sum(skipped), 0)",
        updated="count_if(action = 'UPDATED')",
        inserted="count_if(action = 'INSERTED')",
    ).first()
    log.info("alarm batch %d: %d skipped, %d updated, %d inserted", batch_id, *counts)
    ledger.replace_folders(
        create_small_df(
            ledger.spark,
            [counts.asDict() | {"batch": str(batch_id)}],
            _BATCH_LEDGER_SCHEMA,
        )
    )


def alarm_upsert(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str | None = None,
    end: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the raise messages received in the time range into the alarm table, skipping duplicates.

    Raising is not idempotent, so each message is applied exactly once: new messages are first staged
    as a numbered batch, which is recorded in a ledger with its counts on completion. Each run starts
    by finishing any interrupted batch. ``action`` reports the effect of the latest batch.
    """
    tables = open_tables(spark, inputs)
    output_dir = resolve_output_dir(spark, out_dir)
    received_df = tables.read("alarm_messages").where(
        TimeRange.of(start, end).contains("received_at")
    )
    messages_df = received_df.where(f"event_time IS NOT NULL AND NOT {IS_CLEARING}")
    table = open_alarm_table(tables, output_dir)
    inbox = Inbox(messages_df, f"{output_dir}/alarm_inbox")
    ledger = PartitionedTable(
        spark,
        f"{output_dir}/alarm_batches",
        StructType.fromDDL(_BATCH_LEDGER_SCHEMA),
        {"batch": "batch"},
    )

    batch_id = len(glob_paths(spark, f"{output_dir}/alarm_inbox/_SEALED_*"))
    if batch_id and not ledger.has_folder(f"batch={batch_id}"):
        _apply_batch(table, ledger, inbox.read(batch_id), batch_id)
    new_messages_df = inbox.admit(messages_df, batch_id + 1)
    if not batch_id or not new_messages_df.isEmpty():
        batch_id += 1
        create_marker(spark, f"{output_dir}/alarm_inbox/_SEALED_{batch_id}")
        _apply_batch(table, ledger, new_messages_df, batch_id)
    return extend(
        table.read(), action=f"IF(batch = '{batch_id}', action, 'KEPT')"
    ).selectExpr(
        "IF(action = 'INSERTED', NULL, alarm_id) AS stored_id",
        *ALARM_KEY,
        *(
            "open_time",
            "change_time",
            "alarm_status",
            "severity",
            "occurrence",
            "additional_detail",
            "action",
        ),
    )


def alarm_clear_merge(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Close each open alarm with its first clear message, ignoring clears that predate its open time."""
    tables = open_tables(spark, inputs)
    table = open_alarm_table(tables, resolve_output_dir(spark, out_dir))
    table.change(
        materialize(cleared_alarms(table.read(), tables.read("alarm_messages")))
    )
    return table.read().select(
        "alarm_id",
        "alarm_status",
        "severity",
        "open_time",
        "closure_time",
        "additional_detail",
        "closed_by",
    )


def alarm_close_sweep(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Re-evaluate open performance alarms against the KPI store and close those that have recovered.

    An alarm closes at the first slot after its last change where the closing condition meets the
    rule's N-out-of-M threshold for opening. The result has one row per evaluated alarm.
    """
    tables = open_tables(spark, inputs)
    join_keys = ["external_id", "entity_id"]
    table = open_alarm_table(tables, resolve_output_dir(spark, out_dir))
    rules = RuleSet.load(tables, STORE, STATIC)
    open_alarms_df = table.read().where(
        f"alarm_status = '{OPEN}' AND sender_name = '{PERFORMANCE_SENDER}'"
    )
    candidates_df = materialize(
        open_alarms_df.join(
            rules.frame("alert_id AS external_id"), "external_id", "left_semi"
        )
    )
    closing_triggers = {
        rule.alert_id: replace(rule.opening, formula=rule.closing.formula)
        for rule in rules
    }
    matches_df = consistent_rows(
        tables.spread("kpi_store"), rules, passed=closing_triggers
    )
    probes_df = project(
        candidates_df,
        *join_keys,
        probe_id="alarm_id",
        from_time="change_time + INTERVAL 1 MICROSECOND",
    )
    recoveries_df = find_next_event(
        probes_df.where("from_time IS NOT NULL"),
        project(
            matches_df,
            external_id="alert_id",
            entity_id="nodename",
            event_time="slot_ts",
            event_id="0L",
        ),
        join_keys,
    )
    table.change(
        materialize(
            closed(
                candidates_df.join(
                    recoveries_df, candidates_df.alarm_id == recoveries_df.probe_id
                ),
                "event_time",
            )
        )
    )
    evaluated_df = table.read().join(candidates_df, "alarm_id", "left_semi")
    return evaluated_df.select(
        "alarm_id", *join_keys, "alarm_status", "severity", "closure_time"
    )


def alarm_lifecycle_replay(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild alarm history from the message log, with one row per episode covering its opening, repeats and clear."""
    messages_df = (
        open_tables(spark, inputs)
        .read("alarm_messages")
        .where("event_time IS NOT NULL")
    )
    events_df = project(
        messages_df,
        *ALARM_KEY,
        "event_time",
        event_id="message_id",
        raising=f"NOT {IS_CLEARING}",
    ).distinct()
    return project(
        build_episodes(events_df, ALARM_KEY),
        "first_event_id AS first_message_id",
        *(
            *ALARM_KEY,
            "episode_no",
            "open_time",
            "change_time",
            "closure_time",
            "occurrence",
        ),
        alarm_status=f"IF(closure_time IS NULL, '{OPEN}', '{CLOSED}')",
    )


def alarm_duration_report(
    spark: SparkSession, inputs: Inputs, *, as_of: str = "2024-12-21 06:00"
) -> DataFrame:
    """Report the total and longest continuous alarm duration per entity and day, merging overlapping intervals.

    Open alarms end at ``as_of``. Closed alarms end at their closure time, capped at ``as_of``.
    """
    as_of_ts = literal(parse_utc_time(as_of))
    group_keys = ["entity_id", "day"]
    end_time_expr = choose(
        "alarm_status",
        {
            OPEN: as_of_ts,
            CLOSED: f"IF(closure_time > {as_of_ts}, {as_of_ts}, closure_time)",
        },
    )
    alarms_df = extend(open_tables(spark, inputs).read("alarms"), ended=end_time_expr)
    valid_df = alarms_df.where(f"{is_filled('entity_id')} AND ended > open_time")
    daily_intervals_df = project(
        extend(
            valid_df,
            day="explode(sequence(date(open_time), date(ended - INTERVAL 1 MICROSECOND)))",
        ),
        *group_keys,
        since="greatest(open_time, timestamp(day))",
        until="least(ended, timestamp(day + 1))",
        alarms="1L",
        opened="IF(day = date(open_time), 1L, 0L)",
    )
    duration_micros = "unix_micros(until) - unix_micros(since)"
    return aggregate(
        merge_intervals(daily_intervals_df, group_keys, "alarms", "opened"),
        group_keys,
        alarm_count="sum(alarms)",
        opened_count="sum(opened)",
        alarmed_seconds=f"sum({duration_micros}) / 1e6",
        longest_seconds=f"max({duration_micros}) / 1e6",
    )
