"""Reference implementations of the KPI store views, data quality checks and saved reports."""

import operator
import re
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

from tests.model.basics import (
    blank,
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
from tests.model.network import get_series_key

_TESTS = {
    **{"=": operator.eq, "==": operator.eq, "!=": operator.ne},
    **{">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le},
    **{"equals": operator.eq, "notEquals": operator.ne},
    **{"gt": operator.gt, "gte": operator.ge, "lt": operator.lt, "lte": operator.le},
}


def _before(history, row, steps):
    return present(
        history.get(row.slot_ts - step * slot_length(row.frequency)) for step in steps
    )


def generic_kpi_fanout(net):
    aliases = {
        row.kpi_code: set(row.generic_codes or ())
        for row in net.kpi_formulas
        if not row.deleted
    }
    for row in net.store:
        for code, value in row.values.items():
            for alias in aliases.get(code, ()):
                if not blank(alias):
                    yield *get_series_key(row), row.slot_ts, code, alias, value


def kpi_store_validation(net):
    for scope, rows in group_by_key(
        (get_series_key(row)[1:], row) for row in net.store
    ).items():
        valid_rows = [
            row
            for row in rows
            if not any(map(blank, (*get_series_key(row)[:5], row.networktype)))
        ]
        raw_values = [
            text for row in valid_rows for text in (row.kpijson or {}).values()
        ]
        numeric_count = len(present(map(number, raw_values)))
        blank_count = sum(map(blank, raw_values))
        empty_row_count = sum(not row.values for row in valid_rows)
        yield *scope, len(rows), len(rows) - len(
            valid_rows
        ), empty_row_count, numeric_count, blank_count, len(
            raw_values
        ) - numeric_count - blank_count


def geography_kpi_selection(net):
    router_ids = {
        element.element_id
        for element in net.live
        if element.ne_type == "ROUTER" and name(element.l1) in ("NORVASK", "OSTRELL")
        if name(element.zone_name) in ("METRO", "SUBURB", "RURAL")
    }
    node_names = {
        upper(element.ne_id)
        for element in net.live
        if router_ids & {element.element_id, element.parent_id}
    }
    for row in net.store:
        in_range = (
            datetime(2024, 12, 20, 20) <= row.slot_ts <= datetime(2024, 12, 21, 4)
        )
        if (
            row.frequency == "15 MIN"
            and in_range
            and row.nodename.upper() in node_names
        ):
            yield *get_series_key(row), row.slot_ts, row.shown.get(
                "1004"
            ), row.shown.get("1006")


def report_level_columns(net):
    for row in net.store:
        areas = [row.meta.get(f"DL{depth}") for depth in range(1, 5)]
        entity = first_non_blank(
            row.meta.get("ENTITY_ID"), row.meta.get("NEID"), otherwise="-"
        )
        label = first_non_blank(row.meta.get("ENTITY_NAME"), row.meta.get("NAM"))
        if level_match := re.fullmatch("L([0-4])", row.datalevel.split("_")[0]):
            depth, entity, label = int(level_match[1]), "-", row.nodename
            areas = [
                (
                    area
                    if area_depth < depth
                    else row.nodename if area_depth == depth else None
                )
                for area_depth, area in enumerate(areas, 1)
            ]
        *areas, label = (
            first_non_blank(text, otherwise="-").upper() for text in (*areas, label)
        )
        yield *get_series_key(row), row.slot_ts, *areas, entity, label, *map(
            row.shown.get, ("1001", "1004", "1006")
        )


def hourly_trend_pivot(net):
    groups = group_by_key(
        ((*get_series_key(row), row.slot_ts.date(), code), (row.slot_ts.hour, value))
        for row in reversed(net.store)
        if row.frequency == "PERHOUR"
        for code, value in row.shown.items()
    )
    return [
        (*key, *map(dict(hourly_values).get, range(24)))
        for key, hourly_values in groups.items()
    ]


def scheduled_report_window(net):
    for key, history in net.histories.items():
        interval = slot_length(key[-1])
        for lag in range(1, 7):
            slot = floor_time(datetime(2024, 12, 21, 0, 7), interval) - lag * interval
            yield *key, slot, lag, slot in history, (
                history[slot].shown.get("1004") if slot in history else None
            )


def worst_elements_top_n(net):
    rows = (
        row for row in net.store if row.frequency == "15 MIN" and "1005" in row.shown
    )
    for key, group_rows in group_by_key(
        ((row.vendor, row.datalevel, row.slot_ts.date()), row) for row in rows
    ).items():
        points_by_node = group_by_key(
            (row.nodename, (-row.shown["1005"], row.slot_ts)) for row in group_rows
        )
        for rank, node in enumerate(
            sorted(
                points_by_node, key=lambda node: (min(points_by_node[node])[0], node)
            )[:10],
            1,
        ):
            negated_peak, peak_time = min(points_by_node[node])
            yield *key, rank, node, -negated_peak, peak_time, len(points_by_node[node])


def busy_hour_kpis(net):
    def get_traffic(row):
        return row.values.get("1001", row.values.get("5003"))

    rows = (
        row
        for row in net.store
        if row.frequency == "PERHOUR" and get_traffic(row) is not None
    )
    for key, group_rows in group_by_key(
        ((*get_series_key(row), row.slot_ts.date()), row) for row in rows
    ).items():
        busy_hour_row = max(group_rows, key=get_traffic)
        yield from (
            (*key, code, busy_hour_row.slot_ts, value)
            for code, value in busy_hour_row.values.items()
        )


def missing_slot_gaps(net):
    for key, history in net.histories.items():
        interval = slot_length(key[-1])
        for previous_slot, next_slot in pairwise(
            sorted(
                {
                    floor_time(slot, interval)
                    for slot, row in history.items()
                    if row.values
                }
            )
        ):
            if next_slot - previous_slot > interval:
                yield *key, previous_slot + interval, next_slot - interval, (
                    next_slot - previous_slot
                ) // interval - 1


def trend_baseline(net):
    for row in net.store:
        previous_rows = _before(net.histories[get_series_key(row)], row, range(1, 5))
        for code, current in row.shown.items():
            window_values = [
                exact(previous_row.values[code])
                for previous_row in previous_rows
                if code in previous_row.values
            ]
            baseline = pct_change = round_half_up(mean(window_values))
            if window_values:
                pct_change = (
                    100 * (current - baseline) / baseline
                    if baseline
                    else 100.0 * bool(current)
                )
            yield *get_series_key(row), row.slot_ts, code, current, len(
                window_values
            ), baseline, pct_change


def learned_baseline_breaches(net):
    rows = (row for row in net.store if row.frequency == "15 MIN")
    cutoff = datetime(2024, 12, 21)
    points_by_key = group_by_key(
        ((*get_series_key(row), code), (row.slot_ts, value))
        for row in rows
        for code, value in row.values.items()
    )
    for key, points in points_by_key.items():
        training_values = [value for slot, value in points if slot < cutoff]
        if len(training_values) >= 12 and len(set(training_values)) > 1:
            baseline = mean(training_values)
            stddev = statistics.stdev(training_values)
            for slot, value in points:
                if slot >= cutoff and abs(z_score := (value - baseline) / stddev) > 3.5:
                    yield *key, slot, value, len(
                        training_values
                    ), baseline, stddev, z_score


def stream_consistency_alarms(net):
    for row in net.store:
        if row.shown.get("1004", 0) > 80:
            breach_count = sum(
                window_row.shown.get("1004", 0) > 80
                for window_row in _before(
                    net.histories[get_series_key(row)], row, range(3)
                )
            )
            if breach_count >= 2:
                yield *get_series_key(row), row.slot_ts, row.shown["1004"], breach_count


def _iter_report_rows(net, report_type=None):
    for report in net.reports:
        if report_type in (None, report.report_type):
            for row in report.rows:
                values = [
                    row.shown.get(entry.get("kpicode")) for entry in report.entries
                ]
                yield report, row, (report.report_id, row.nodename, row.slot_ts), values


def _meets_condition(entry, value):
    condition = (entry.get("threshold_conditions") or "").replace(" ", "")
    if range_match := re.fullmatch("Between#(.+)to(.+)", condition):
        low, high = map(number, range_match.groups())
        return None not in (low, high) and low <= value <= high
    comparison = re.fullmatch("(>=|<=|!=|==|=|>|<)(.+)", condition)
    return (
        bool(comparison)
        and number(comparison[2]) is not None
        and _TESTS[comparison[1]](value, number(comparison[2]))
    )


def _get_threshold_entries(report):
    return [entry for entry in report.entries if entry.get("Threshold") is True]


def metric_report(net):
    for _, row, key, values in _iter_report_rows(net, "METRIC"):
        label = first_non_blank(
            row.meta.get("ENTITY_NAME"), row.meta.get("NAM"), otherwise=row.nodename
        ).upper()
        element_fields = (
            getattr(net.by_ne_id.get(row.nodename.upper()), column, None)
            for column in ("ne_type", "ne_status")
        )
        yield *key, f"{row.slot_ts:%d/%m/%Y}", f"{row.slot_ts:%H:%M}", label, *element_fields, values


def exception_report(net):
    for report, row, key, values in _iter_report_rows(net, "EXCEPTION"):
        if all(
            entry["kpicode"] in row.shown for entry in _get_threshold_entries(report)
        ):
            or_branches = [[]]
            for entry in _get_threshold_entries(report):
                or_branches[-1].append(
                    _meets_condition(entry, row.shown[entry["kpicode"]])
                )
                if upper(entry.get("logical_conditions")) == "OR":
                    or_branches.append([])
            if not or_branches[0] or any(
                results and all(results) for results in or_branches
            ):
                yield *key, values


def trend_report(net):
    for report in (report for report in net.reports if report.report_type == "TREND"):
        slots = sorted({row.slot_ts for row in report.rows})
        for node, rows in group_by_key(
            (row.nodename, row) for row in report.rows
        ).items():
            for code in {entry["kpicode"] for entry in report.entries}:
                conditions = [
                    entry
                    for entry in _get_threshold_entries(report)
                    if entry["kpicode"] == code
                ]
                values_by_slot = {
                    row.slot_ts: row.shown[code]
                    for row in rows
                    if code in row.shown
                    and all(
                        _meets_condition(entry, row.shown[code]) for entry in conditions
                    )
                }
                yield report.report_id, node, code, slots[0], slots[-1], list(
                    map(values_by_slot.get, slots)
                ), len(values_by_slot)


def local_time_report_delivery(net):
    exception_keys = {row[:3] for row in exception_report(net)}
    for report, row, key, values in _iter_report_rows(net):
        if report.report_type == "TREND":
            threshold_checks = (
                (entry, row.shown.get(entry["kpicode"]))
                for entry in _get_threshold_entries(report)
            )
            failed_codes = {
                entry["kpicode"]
                for entry, value in threshold_checks
                if value is None or not _meets_condition(entry, value)
            }
            values = [
                None if entry["kpicode"] in failed_codes else value
                for entry, value in zip(report.entries, values)
            ]
        if report.report_type in ("METRIC", "TREND") or key in exception_keys:
            local_time = row.slot_ts + timedelta(minutes=330)
            yield *key, f"{local_time:%d/%m/%Y}", (
                None if report.frequency == "PERDAY" else f"{local_time:%H:%M}"
            ), values


def _match_colours(entry, value):
    for rule in entry.get("colorInputRangeConfig") or ():
        condition = rule.get("selectedCondition") or ""
        threshold = number(rule.get("inputFilter"))
        if condition == "inRange":
            for value_range in rule.get("inputRange") or ():
                low = number(value_range.get("inputFrom"))
                high = number(value_range.get("inputTo"))
                if None not in (low, high) and low <= value <= high:
                    yield value_range.get("selectedHexColor")
        elif (
            condition.isalpha()
            and condition in _TESTS
            and threshold is not None
            and _TESTS[condition](value, threshold)
        ):
            yield rule.get("selectedHexColor")


def rag_report(net):
    for report, _, key, values in _iter_report_rows(net):
        for position, (entry, value) in enumerate(
            zip(report.entries, values, strict=True), 1
        ):
            if value is not None:
                yield *key, position, entry["kpicode"], value, next(
                    iter(present(_match_colours(entry, value))), None
                )


def _get_column_header(entry):
    return trim(entry.get("headerName")) or trim(entry.get("kpiName")) or "N/A"


def report_batch_run(net):
    """Yield one status row per report, omitting the file path and size columns."""
    valid_reports = {report.report_id: report for report in net.reports}
    for report_id in (row.report_id for row in net.report_configs):
        if not (report := valid_reports.get(report_id)):
            yield report_id, "FAILED", None, None, None, None
            continue
        groups = group_by_key(
            (trim(entry.get("kpigroup")) or "OTHER", _get_column_header(entry))
            for entry in report.entries
        )
        headers = [
            header for group_headers in groups.values() for header in group_headers
        ]
        node_count = len({row.nodename for row in report.rows})
        yield report_id, "GENERATED", len(report.rows), node_count, headers, [
            key for key in groups for _ in groups[key]
        ]
