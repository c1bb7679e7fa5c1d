"""Reference model for the alarm jobs: rule evaluation, alarm table updates and flood detection."""

import re
from datetime import datetime, timedelta
from functools import partial

from tests.model import formula
from tests.model.basics import (
    DAY,
    FIVE,
    QUARTER,
    exact,
    first_non_blank,
    floor_time,
    group_by_key,
    mean,
    name,
    number,
    present,
    round_half_up,
    slot_length,
    trim,
    upper,
)
from tests.model.network import columns

_KEY = (
    "external_id",
    "alarm_code",
    "subentity",
    "entity_id",
    "entity_name",
    "domain",
    "vendor",
    "technology",
)
_MINUTE = timedelta(minutes=1)


def _extract_rule_codes(rule):
    return sorted(set(re.findall("(?:KPI|COUNTER)#([0-9]+)", rule.expression or "")))


def alert_rule_extract(net):
    for rule in net.active_rules:
        yield (
            *(
                rule.alert_id,
                rule.code,
                upper(trim(rule.library["classification"])),
                rule.source,
            ),
            *(
                "TREND_RULE" if rule.trend else "STATIC_EXPRESSION",
                rule.frequency,
                rule.severity,
            ),
            *columns(rule.opening, "instances", "out_of_last", "window", "function"),
            _extract_rule_codes(rule),
        )


def _condition_holds(text, row, **resolvers):
    return (
        formula.evaluate(text, kpi=row.shown.get, counter=row.shown.get, **resolvers)
        == 1
    )


def _find_consistent_slots(rule, history, text, side):
    """Map each slot that passes the N-out-of-M check to the number of matching slots in its lookback window."""
    matching_slots = [
        slot for slot, row in history.items() if _condition_holds(text, row)
    ]
    interval = slot_length(rule.frequency)
    counts = {
        slot: sum(
            slot - lag * interval in matching_slots for lag in range(side.out_of_last)
        )
        for slot in matching_slots
    }
    return {slot: count for slot, count in counts.items() if count >= side.instances}


def _threshold_messages(net, side_name, severity=None):
    for rule in net.rules("STORE"):
        side = getattr(rule, side_name)
        for history in net.histories_of(rule):
            for slot, count in _find_consistent_slots(
                rule, history, side.text, side
            ).items():
                row = history[slot]
                entity = first_non_blank(
                    row.meta.get("NEID"),
                    row.meta.get("ENTITY_ID"),
                    otherwise=row.nodename,
                )
                yield rule.alert_id, row.nodename, slot, rule.code, severity or rule.severity, entity, count


def threshold_alarm_open(net):
    return _threshold_messages(net, "opening")


def threshold_alarm_clear(net):
    return _threshold_messages(net, "closing", "cleared")


def _compute_baseline(side, history, row, code):
    interval = slot_length(row.frequency)
    previous_rows = present(
        history.get(row.slot_ts - lag * interval) for lag in range(1, side.window + 1)
    )
    values = [
        exact(previous.values[code])
        for previous in previous_rows
        if code in previous.values
    ]
    return (
        round_half_up(
            {"SUM": sum, "MIN": min, "MAX": max, "AVG": mean}[side.function](values)
        )
        if values
        else None
    )


def _evaluate_trend_term(side, history, row, code, direction, percent):
    current = row.shown.get(code)
    baseline = _compute_baseline(side, history, row, code)
    if current is None or baseline is None:
        return 0.0
    increased = current >= round_half_up(exact(baseline) * (1 + exact(percent) / 100))
    decreased = current <= round_half_up(exact(baseline) * (1 - exact(percent) / 100))
    return float(
        {
            "+": increased,
            "-": decreased,
            "+/-": (increased or decreased) if percent else current != baseline,
        }[direction]
    )


def _trend_messages(net, side_name, severity=None):
    for rule in net.rules("STORE", trend=True):
        side = getattr(rule, side_name)
        for history in net.histories_of(rule):
            for slot, row in history.items():
                if _condition_holds(
                    side.text,
                    row,
                    term=partial(_evaluate_trend_term, side, history, row),
                ):
                    code = re.search(r"#(\w+)", side.text)[1]
                    metric_fields = (
                        code,
                        row.shown.get(code),
                        _compute_baseline(side, history, row, code),
                    )
                    yield rule.alert_id, row.nodename, slot, severity or rule.severity, *metric_fields


def trend_alarm_open(net):
    return _trend_messages(net, "opening")


def trend_alarm_clear(net):
    return _trend_messages(net, "closing", "cleared")


def alarm_record_build(net):
    labels = {
        row.kpi_code: row.kpi_name
        for row in net.kpi_formulas
        if row.kpi_name is not None
    }
    for rule in net.rules("STORE"):
        for row in (
            row for history in net.histories_of(rule) for row in history.values()
        ):
            if _condition_holds(rule.expression, row):
                display_values = {
                    code: trim(row.kpijson[code]) if code in row.values else "-"
                    for code in _extract_rule_codes(rule)
                }
                yield (
                    *(rule.alert_id, row.nodename, row.slot_ts, rule.level),
                    first_non_blank(
                        row.meta.get("NAM"),
                        row.meta.get("ENTITY_NAME"),
                        otherwise=row.nodename,
                    ),
                    *(
                        first_non_blank(row.meta.get(key), otherwise="-").upper()
                        for key in ("DL1", "DL2")
                    ),
                    *(
                        getattr(net.by_ne_id.get(row.nodename.upper()), key, None)
                        for key in ("latitude", "longitude")
                    ),
                    rule.expression,
                    ", ".join(
                        f"{labels.get(code, code)}={text}"
                        for code, text in display_values.items()
                    ),
                )


def _split_episodes(events):
    """Split ordered (is_raise, event) pairs into episodes of (raise events, clear event or None if still open)."""
    raise_events = []
    for is_raise, event in events:
        if is_raise:
            raise_events.append(event)
        elif raise_events:
            yield raise_events, event
            raise_events = []
    if raise_events:
        yield raise_events, None


def rule_backtest(net):
    for rule in net.rules("STORE"):
        for history in net.histories_of(rule):
            raise_slots, clear_slots = (
                _find_consistent_slots(rule, history, side.text, side)
                for side in (rule.opening, rule.closing)
            )
            for slots, closure_time in _split_episodes(
                (slot in raise_slots, slot)
                for slot in sorted(raise_slots | clear_slots)
            ):
                yield rule.alert_id, history[slots[0]].nodename, slots[0], slots[
                    -1
                ], closure_time, len(slots)


def _find_breaching_periods(net, rule, text, readings, element=None):
    interval = slot_length(rule.frequency)
    needs_rollup = interval > QUARTER
    for start, period_readings in group_by_key(
        (floor_time(item.slot, interval) if needs_rollup else item.slot, item)
        for item in readings
    ).items():
        counters = net.aggregate(period_readings, over_time=needs_rollup)
        if (
            formula.evaluate(
                text, kpi=net.kpis(counters, element).get, counter=counters.get
            )
            == 1
        ):
            yield start, period_readings


def _match_rules_to_elements(net, readings):
    for entity, entity_readings in group_by_key(
        (item.entity, item) for item in readings if item.entity in net.elements
    ).items():
        element = net.elements[entity]
        for rule in net.rules("LAKE"):
            if (element.vendor, element.ne_type) == (
                rule.vendor,
                rule.level,
            ) and None not in (rule.vendor, rule.level):
                yield rule, entity, element, entity_readings


def _element_messages(net, side_name):
    for rule, entity, element, readings in _match_rules_to_elements(net, net.readings):
        identifiers = (
            net.of_parent(element, "ne_id"),
            net.of_parent(element, "ne_name"),
            element.ne_id,
        )
        if None not in identifiers:
            for start, _ in _find_breaching_periods(
                net, rule, getattr(rule, side_name).text, readings, element
            ):
                yield rule, element, (rule.alert_id, entity, start, *identifiers)


def on_demand_alarm_open(net):
    for rule, element, common_fields in _element_messages(net, "opening"):
        coordinates = net.of_parent(element, "latitude"), net.of_parent(
            element, "longitude"
        )
        yield *common_fields, rule.severity, name(element.l1) or "-", *coordinates


def on_demand_alarm_clear(net):
    return [
        (*common_fields, rule.code, "cleared")
        for rule, _, common_fields in _element_messages(net, "closing")
    ]


def custom_area_alarm(net):
    for rule in net.rules("AREA"):
        members, description = (
            set(map(upper, rule.cells)),
            f"Custom Nodes: {'|'.join(rule.cells)}"[:500],
        )
        vendor_readings = (
            item for item in net.readings if item.row.vendor == rule.vendor
        )
        area_readings = [
            item for item in vendor_readings if upper(trim(item.row.host)) in members
        ]
        for start, period_readings in _find_breaching_periods(
            net, rule, rule.expression, area_readings
        ):
            host_count = len({upper(trim(item.row.host)) for item in period_readings})
            yield rule.alert_id, start, "Custom", rule.severity, host_count, description


def raw_to_alarm(net):
    for rule, entity, element, readings in _match_rules_to_elements(
        net, net.slot_values(net.samples, QUARTER)
    ):
        if rule.frequency == "15 MIN":
            if slots := [
                slot
                for slot, _ in _find_breaching_periods(
                    net, rule, rule.expression, readings, element
                )
            ]:
                yield rule.alert_id, entity, element.ne_id, rule.severity, min(
                    slots
                ), max(slots), len(slots)


def _is_clear_message(message):
    return upper(message.severity) == "CLEARED"


def _deduplicate_messages(net):
    return {message.message_id: message for message in net.alarm_messages}.values()


def _group_sorted_messages(net, key=_KEY):
    sorted_messages = sorted(
        (row for row in _deduplicate_messages(net) if row.event_time),
        key=lambda row: (row.event_time, row.message_id),
    )
    return group_by_key(
        (columns(message, *key), message) for message in sorted_messages
    )


def alarm_upsert(net):
    state_columns = (
        "open_time",
        "change_time",
        "alarm_status",
        "severity",
        "occurrence",
        "additional_detail",
    )
    latest_alarms = {
        columns(alarm, *_KEY): alarm
        for alarm in sorted(net.alarms, key=lambda alarm: alarm.alarm_id)
    }
    rows = {
        alarm.alarm_id: (*columns(alarm, "alarm_id", *_KEY, *state_columns), "KEPT")
        for alarm in net.alarms
    }
    for key, messages in _group_sorted_messages(net).items():
        alarm = latest_alarms.get(key)
        duplicate_time = (
            alarm.open_time if alarm and alarm.open_time == alarm.change_time else None
        )
        if not (
            new_messages := [
                message
                for message in messages
                if not _is_clear_message(message)
                and message.event_time != duplicate_time
            ]
        ):
            continue
        count = len({message.event_time for message in new_messages})
        latest = new_messages[-1]
        if alarm and alarm.alarm_status == "OPEN":
            state = (
                alarm.open_time,
                latest.event_time,
                "OPEN",
                alarm.severity,
                (alarm.occurrence or 0) + count,
            )
            rows[alarm.alarm_id] = (
                alarm.alarm_id,
                *key,
                *state,
                latest.additional_detail,
                "UPDATED",
            )
        else:
            state = (
                new_messages[0].event_time,
                latest.event_time,
                "OPEN",
                latest.severity,
                count,
            )
            rows[key] = (None, *key, *state, latest.additional_detail, "INSERTED")
    return rows.values()


def alarm_clear_merge(net):
    messages_by_key = _group_sorted_messages(net, _KEY[:5])
    for alarm in net.alarms:
        messages = (
            messages_by_key.get(columns(alarm, *_KEY[:5]), ())
            if alarm.alarm_status == "OPEN" and alarm.open_time
            else ()
        )
        if clear_event := next(
            (
                row
                for row in messages
                if _is_clear_message(row) and row.event_time >= alarm.open_time
            ),
            None,
        ):
            closure_fields = columns(
                clear_event, "event_time", "additional_detail", "message_id"
            )
            yield alarm.alarm_id, "CLOSED", "CLEARED", alarm.open_time, *closure_fields
        else:
            passthrough_columns = (
                "alarm_id",
                "alarm_status",
                "severity",
                "open_time",
                "closure_time",
                "additional_detail",
            )
            yield *columns(alarm, *passthrough_columns), None


def alarm_close_sweep(net):
    rules = {rule.alert_id: rule for rule in net.rules("STORE")}
    for alarm in net.alarms:
        rule = rules.get(alarm.external_id)
        if rule and (alarm.alarm_status, alarm.sender_name) == (
            "OPEN",
            "PERFORMANCE_ALERT",
        ):
            scope = columns(
                rule, "domain", "vendor", "technology", "datalevel", "frequency"
            )
            history = net.histories.get((alarm.entity_id, *scope), {})
            clear_slots = _find_consistent_slots(
                rule, history, rule.closing.text, rule.opening
            )
            eligible_slots = [
                slot
                for slot in clear_slots
                if alarm.change_time and slot > alarm.change_time
            ]
            state = (
                ("CLOSED", "CLEARED", min(eligible_slots))
                if eligible_slots
                else ("OPEN", alarm.severity, alarm.closure_time)
            )
            yield alarm.alarm_id, alarm.external_id, alarm.entity_id, *state


def alarm_lifecycle_replay(net):
    for key, messages in _group_sorted_messages(net).items():
        for episode_no, (raise_events, clear_event) in enumerate(
            _split_episodes((not _is_clear_message(row), row) for row in messages), 1
        ):
            times = (
                raise_events[0].event_time,
                raise_events[-1].event_time,
                clear_event and clear_event.event_time,
            )
            yield raise_events[0].message_id, *key, episode_no, *times, len(
                raise_events
            ), ("CLOSED" if clear_event else "OPEN")


def stream_alarm_state(net):
    for key, messages in _group_sorted_messages(net).items():
        if raise_times := [
            message.event_time for message in messages if not _is_clear_message(message)
        ]:
            latest = messages[-1]
            state = (
                ("CLOSED", "CLEARED")
                if _is_clear_message(latest)
                else ("OPEN", latest.severity)
            )
            yield latest.message_id, *key, *state, raise_times[0], raise_times[-1], len(
                raise_times
            ), len(messages) - len(raise_times)


def fault_event_parse_stream(net):
    for row in _deduplicate_messages(net):
        element = net.by_ne_id.get(upper(row.entity_id))
        tokens = (row.additional_detail or "").split(",")
        details = dict(token.strip().partition("=")[::2] for token in reversed(tokens))
        yield (
            *columns(row, "message_id", *_KEY, "received_at", "additional_detail"),
            *(
                row.event_time or row.received_at,
                "CLOSED" if _is_clear_message(row) else "OPEN",
            ),
            *(name(row.severity) or "INDETERMINATE", name(row.sender_host)),
            *(
                number(details.get("Observed")),
                number(details.get("Limit")),
                getattr(element, "ne_type", None),
            ),
            *(name(getattr(element, f"l{depth}", None)) for depth in range(1, 5)),
            *(getattr(element, column, None) for column in ("latitude", "longitude")),
        )


def _count_messages_per_window(net):
    with_sender = (
        message for message in _deduplicate_messages(net) if name(message.sender_host)
    )
    windows = group_by_key(
        ((floor_time(message.received_at, FIVE), name(message.sender_host)), message)
        for message in with_sender
    )
    return sorted(
        (start, sender, len(messages)) for (start, sender), messages in windows.items()
    )


def alarm_flood_blacklist(net):
    floods = group_by_key(
        (sender, (start, count))
        for start, sender, count in _count_messages_per_window(net)
        if count >= 10
    )
    for sender, windows in floods.items():
        yield sender, windows[0][0] + FIVE, windows[0][1], max(
            count for _, count in windows
        ), len(windows), "BLACKLISTED"


def flood_window_stats(net):
    for start, sender_counts in group_by_key(
        (start, (sender, count))
        for start, sender, count in _count_messages_per_window(net)
    ).items():
        counts = [count for _, count in sender_counts]
        flood_senders = [sender for sender, count in sender_counts if count >= 10]
        yield start, len(sender_counts), sum(counts), min(counts), max(counts), len(
            flood_senders
        ), ",".join(flood_senders)


def stream_alarm_flood(net):
    windows = group_by_key(
        (
            (
                name(message.sender_host),
                floor_time(message.received_at, _MINUTE) - lag * _MINUTE,
            ),
            _is_clear_message(message),
        )
        for message in _deduplicate_messages(net)
        if name(message.sender_host)
        for lag in range(5)
    )
    return [
        (*key, len(clear_flags), sum(clear_flags))
        for key, clear_flags in windows.items()
        if len(clear_flags) >= 10
    ]


def alarm_duration_report(net):
    as_of = datetime(2024, 12, 21, 6)
    daily_intervals = []
    for alarm in net.alarms:
        alarm_end = {"OPEN": as_of, "CLOSED": alarm.closure_time}.get(
            alarm.alarm_status
        )
        start = alarm.open_time
        while (
            name(alarm.entity_id)
            and start
            and alarm_end
            and start < min(alarm_end, as_of)
        ):
            end = min(alarm_end, as_of, floor_time(start, DAY) + DAY)
            daily_intervals.append(
                (
                    (alarm.entity_id, start.date()),
                    (start, end, start == alarm.open_time),
                )
            )
            start = end
    for key, intervals in group_by_key(daily_intervals).items():
        merged_intervals = []
        for start, end, _ in sorted(intervals):
            if merged_intervals and start <= merged_intervals[-1][1]:
                merged_intervals[-1][1] = max(merged_intervals[-1][1], end)
            else:
                merged_intervals.append([start, end])
        durations = [(end - start).total_seconds() for start, end in merged_intervals]
        yield *key, len(intervals), sum(opened for *_, opened in intervals), sum(
            durations
        ), max(durations)
