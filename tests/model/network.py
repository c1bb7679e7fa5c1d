"""In-memory model of a directory of input tables, with derived views shared by several jobs."""

import re
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import formula, raw
from tests.model.basics import (
    blank,
    combine,
    parse_compact_timestamp,
    group_by_key,
    parse_json_object,
    name,
    number,
    round_half_up,
    upper,
)
from tests.support import arrow_to_dicts

SCOPE_COLUMNS = ("domain", "vendor", "technology", "datalevel", "frequency")


def columns(row, *names):
    return tuple(getattr(row, column) for column in names)


def get_series_key(row):
    return columns(row, "nodename", *SCOPE_COLUMNS)


def attributes(element):
    pairs = (
        entry.split("@", 1)
        for entry in (element.attributes or "").split("##")
        if "@" in entry
    )
    return {key: value for key, value in pairs if not blank(value)}


def _parse_settings(row):
    settings = parse_json_object((row.configuration or "").strip('"').replace("'", '"'))
    if settings is not None:
        row.frequency = (settings.get("frequency") or ["15 MIN"])[0].upper()
    return settings


def _parse_positive_int(setting):
    return int(setting) if re.fullmatch("0*[1-9][0-9]*", str(setting)) else 1


def _build_rule_condition(
    expression, consistency, instances_key, out_of_last_key, window, agg_function
):
    return SimpleNamespace(
        text=expression,
        instances=_parse_positive_int((consistency or {}).get(instances_key)),
        out_of_last=_parse_positive_int((consistency or {}).get(out_of_last_key)),
        window=_parse_positive_int(window),
        function=(
            upper(agg_function)
            if upper(agg_function) in ("SUM", "MIN", "MAX")
            else "AVG"
        ),
    )


class Network:
    """Expose each input table as a lazily loaded attribute holding its rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        rows = [
            SimpleNamespace(**row)
            for row in arrow_to_dicts(pq.read_table(f"{self.folder}/{table}.parquet"))
        ]
        setattr(self, table, rows)
        return rows

    def having(self, **overrides):
        """Return a new Network for the same directory with the given tables overridden."""
        net = Network(self.folder)
        vars(net).update(overrides)
        return net

    def on_day(self, day):
        """Return a Network using the inventory snapshot as of the given day."""
        versions = sorted(
            self.element_history,
            key=lambda row: (row.changed_at or datetime.min, row.change_id),
        )
        latest_by_id = {
            row.element_id: row
            for row in versions
            if row.changed_at is None or row.changed_at.date() <= day
        }
        return self.having(network_elements=list(latest_by_id.values()))

    @cached_property
    def by_id(self):
        return {element.element_id: element for element in self.network_elements}

    @cached_property
    def live(self):
        return sorted(
            (row for row in self.network_elements if not row.deleted),
            key=lambda row: row.element_id,
        )

    @cached_property
    def elements(self):
        return {
            name(element.pm_ems_id): element
            for element in reversed(self.live)
            if name(element.pm_ems_id)
        }

    @cached_property
    def by_ne_id(self):
        return {
            element.ne_id.upper(): element
            for element in reversed(self.live)
            if element.ne_id is not None
        }

    def of_parent(self, element, column):
        return getattr(self.by_id.get(element.parent_id), column, None)

    def ancestors(self, element):
        """Return the element's ancestors, excluding itself, and whether the parent chain has a cycle."""
        visited = {element.element_id: element}
        while element := self.by_id.get(element.parent_id):
            if element.element_id in visited:
                return list(visited.values())[1:], True
            visited[element.element_id] = element
        return list(visited.values())[1:], False

    def nodes(self, entity, *levels):
        """Return the (level, node) pairs that an entity rolls up to."""
        if not (element := self.elements.get(entity)):
            return []
        parent_ne_id = self.of_parent(element, "ne_id")
        nodes = {
            "ELEMENT": entity,
            "PARENT": None if blank(parent_ne_id) else parent_ne_id,
            "ZONE": name(element.zone_name),
        }
        nodes |= {"L0": "ALL"} | {
            f"L{depth}": name(getattr(element, f"l{depth}")) for depth in range(1, 5)
        }
        return [(level, nodes[level]) for level in levels if nodes[level]]

    @cached_property
    def samples(self):
        polls = (
            raw.parse_poll(row.payload, topic=row.topic, arrived=row.arrived_at)
            for row in self.counter_messages
        )
        return [poll for poll in polls if not isinstance(poll, str)]

    @cached_property
    def counters(self):
        for counter in self.counter_catalog:
            counter.cumulative = bool(counter.is_delta and not counter.is_attribute)
        return {counter.counter_id: counter for counter in self.counter_catalog}

    @cached_property
    def feeds(self):
        direct_counters = (
            counter for counter in self.counters.values() if not counter.subcategories
        )
        return group_by_key(
            ((upper(counter.category), upper(counter.counter_name)), counter)
            for counter in direct_counters
        )

    def fed_values(self, samples, interval):
        """Yield (entity, slot, counter, merged value, previous slot's value).

        The previous value is None unless both values are numeric.
        """
        values = raw.merged(samples, interval)
        for (category, entity, field, slot), value in values.items():
            previous = values.get((category, entity, field, slot - interval))
            both_numeric = isinstance(value, float) and isinstance(previous, float)
            for counter in self.feeds.get((category, field), ()):
                yield entity, slot, counter, value, previous if both_numeric else None

    def slot_values(self, samples, interval):
        for entity, slot, counter, value, previous in self.fed_values(
            samples, interval
        ):
            if counter.is_attribute or isinstance(value, str):
                continue
            if counter.cumulative:
                if previous is None or value < previous:
                    continue
                value -= previous
            value = 1.0 if upper(counter.node_aggregation) == "COUNT" else value
            yield SimpleNamespace(
                entity=entity, slot=slot, counter=counter, value=value
            )

    @cached_property
    def usable(self):
        for row in self.counter_lake:
            row.entity, row.slot = name(row.interface_name), parse_compact_timestamp(
                row.slot_key
            )
        return [row for row in self.counter_lake if row.entity and row.slot]

    def readings_of(self, frequency):
        numeric_counters = group_by_key(
            (upper(counter.category), counter)
            for counter in self.counters.values()
            if not counter.is_attribute
        )
        for row in self.usable:
            if row.frequency != frequency or row.category is None:
                continue
            for counter in numeric_counters.get(row.category.upper(), ()):
                subcategories = (
                    subcategory
                    for subcategory in counter.subcategories or ()
                    if subcategory and None not in subcategory.values()
                )
                value = number(getattr(row, f"c{counter.sequence_no}", None))
                if value is not None and all(
                    "Individual" in subcategory["allowed"]
                    or getattr(row, f"c{subcategory['sequence_no']}", None)
                    in subcategory["allowed"].split(",")
                    for subcategory in subcategories
                ):
                    yield SimpleNamespace(
                        entity=row.entity,
                        slot=row.slot,
                        counter=counter,
                        value=value,
                        row=row,
                    )

    @cached_property
    def readings(self):
        return list(self.readings_of("15 MIN"))

    def aggregate(self, readings, over_time):
        """Aggregate the readings of one group and period by counter ID."""
        aggregates = {}
        for counter_id, counter_readings in group_by_key(
            (reading.counter.counter_id, reading) for reading in readings
        ).items():
            counter = self.counters[counter_id]
            values_per_slot = group_by_key(
                (reading.slot, reading.value) for reading in counter_readings
            ).values()
            slot_aggregates = [
                combine(counter.node_aggregation, values) for values in values_per_slot
            ]
            aggregates[counter_id] = (
                combine(counter.time_aggregation, slot_aggregates)
                if over_time
                else slot_aggregates[0]
            )
        return aggregates

    @cached_property
    def formulas(self):
        formulas = {
            row.kpi_code: row.formula for row in self.kpi_formulas if not row.deleted
        }
        formulas = {
            code: expression
            for code, expression in formulas.items()
            if formula.tree(expression)
        }
        return {
            code: expression
            for code, expression in formulas.items()
            if code not in find_transitive_dependencies(formulas, code)
        }

    def kpis(self, counters, element=None, earlier=None):
        """Evaluate the KPI formulas and return the non-null results by code.

        ``earlier`` looks up a KPI a given number of slots back. Without it, time-shift formulas are skipped.
        """
        attrs = attributes(element) if element else {}
        cache = {}

        def evaluate_kpi(code):
            expression = self.formulas.get(code)
            if (
                code not in cache
                and expression
                and (earlier or "TimeShift" not in expression)
            ):
                cache[code] = formula.evaluate(
                    expression,
                    kpi=evaluate_kpi,
                    counter=counters.get,
                    attribute=attrs.get,
                    numeric_attribute=lambda key: number(attrs.get(key)),
                    earlier=earlier,
                )
            return cache.get(code)

        return {
            code: cache[code]
            for code in self.formulas
            if evaluate_kpi(code) is not None
        }

    @cached_property
    def store(self):
        for row in self.kpi_store:
            parsed_values = {
                code: number(text) for code, text in (row.kpijson or {}).items()
            }
            row.values = {
                code: value
                for code, value in parsed_values.items()
                if value is not None
            }
            row.shown = {
                code: round_half_up(value) for code, value in row.values.items()
            }
            row.meta = row.metajson or {}
        return sorted(self.kpi_store, key=lambda row: row.slot_ts)

    @cached_property
    def histories(self):
        """KPI store rows keyed by series, then by timestamp in ascending order."""
        rows_by_series = group_by_key((get_series_key(row), row) for row in self.store)
        return {
            key: {row.slot_ts: row for row in rows}
            for key, rows in rows_by_series.items()
        }

    def histories_of(self, definition):
        return [
            history
            for key, history in self.histories.items()
            if key[1:] == columns(definition, *SCOPE_COLUMNS)
        ]

    @cached_property
    def active_rules(self):
        rules = []
        for rule in self.alert_rules:
            settings = _parse_settings(rule)
            if (
                settings is None
                or rule.deleted
                or not (rule.library or {}).get("enabled")
            ):
                continue
            get_setting = settings.get
            area, selection = (
                (get_setting(key) or [""])[0].upper() for key in ("geography_l1", "mo")
            )
            rule.source = (
                "AREA"
                if area == "CUSTOM"
                else "STORE" if "AGGREGATED" in selection else "LAKE"
            )
            rule.trend = upper(get_setting("ruleType")) == "PERCENTAGE"
            severity = upper(
                get_setting("priority") or rule.library["default_severity"]
            )
            rule.severity = "CRITICAL" if severity == "EMERGENCY" else severity
            rule.code, rule.cells = (
                rule.library["alarm_code"],
                get_setting("cells") or [],
            )
            rule.level = rule.datalevel and rule.datalevel.split("_")[0]
            rule.opening = _build_rule_condition(
                *(
                    rule.expression,
                    get_setting("Consistency"),
                    "Instances",
                    "outOfLast",
                ),
                *(get_setting("startBufferWindow"), get_setting("startBufferFunction")),
            )
            rule.closing = _build_rule_condition(
                *(
                    get_setting("closureexpression"),
                    get_setting("closureConsistency"),
                    "closureInstances",
                    "closureoutOfLast",
                ),
                *(
                    get_setting("closureBufferWindow"),
                    get_setting("closureBufferFunction"),
                ),
            )
            rules.append(rule)
        return rules

    def rules(self, source, trend=False):
        return [
            rule
            for rule in self.active_rules
            if (rule.source, rule.trend) == (source, trend)
        ]

    @cached_property
    def reports(self):
        valid_reports = []
        for report in self.report_configs:
            settings = _parse_settings(report) or {}
            try:
                start, end = (
                    datetime.strptime(settings[key], "%Y-%m-%d %H:%M")
                    for key in ("fromDate", "toDate")
                )
                report.entries = settings["kpi"]
            except (KeyError, ValueError):
                continue
            regions = [region.upper() for region in settings.get("geography_l1") or ()]
            report.rows = [
                row
                for history in self.histories_of(report)
                for row in history.values()
                if start <= row.slot_ts <= end
                and (not regions or upper(row.meta.get("DL1")) in regions)
            ]
            valid_reports.append(report)
        return valid_reports


def extract_kpi_codes(expression):
    return set(re.findall("KPI#([A-Za-z0-9]+)", expression or ""))


def find_transitive_dependencies(formulas, code):
    """Return the KPI codes that a formula references directly or transitively."""
    deps = extract_kpi_codes(formulas[code])
    while (
        new_deps := set().union(*(extract_kpi_codes(formulas.get(dep)) for dep in deps))
        - deps
    ):
        deps |= new_deps
    return deps
