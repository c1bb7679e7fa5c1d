"""Reference implementations of the KPI jobs and the reports that compute KPIs from the data lake."""

import re
from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.model import alarms, raw
from tests.model.basics import (
    DAY,
    HOUR,
    QUARTER,
    blank,
    first_of_month,
    floor_time,
    group_by_key,
    mean,
    monday,
    name,
)
from tests.model.network import (
    SCOPE_COLUMNS,
    attributes,
    columns,
    extract_kpi_codes,
    find_transitive_dependencies,
)


def _compute_group_kpis(net, readings, group_keys, over_time, get_entity=None):
    """Yield (key, readings, KPIs) per group. ``group_keys`` returns the grouping keys for a reading."""
    for key, group_readings in group_by_key(
        (key, reading) for reading in readings for key in group_keys(reading)
    ).items():
        element = net.elements.get(get_entity(key)) if get_entity else None
        yield key, group_readings, net.kpis(
            net.aggregate(group_readings, over_time), element
        )


def _filter_known_readings(net, readings):
    return [reading for reading in readings if reading.entity in net.elements]


def _vendor_nodes(net, entity, *levels):
    vendor = net.elements[entity].vendor
    return (
        []
        if blank(vendor)
        else [(vendor, *node) for node in net.nodes(entity, *levels)]
    )


def quarter_hour_kpi_job(net):
    def group_keys(reading):
        levels = ("ELEMENT", "PARENT", "L4", "L3", "L2", "L1", "ZONE", "L0")
        return [
            (*node, reading.slot)
            for node in _vendor_nodes(net, reading.entity, *levels)
        ]

    readings = _filter_known_readings(net, net.slot_values(net.samples, QUARTER))
    for key, _, kpis in _compute_group_kpis(
        net, readings, group_keys, False, lambda key: key[1] == "ELEMENT" and key[2]
    ):
        yield from ((*key, *kpi) for kpi in kpis.items())


def daily_kpi_job(net):
    def group_keys(reading):
        nodes = _vendor_nodes(
            net, reading.entity, "PARENT", "L4", "L3", "L2", "L1", "L0"
        )
        return [(*node, reading.slot.date()) for node in nodes]

    for key, _, kpis in _compute_group_kpis(
        net, _filter_known_readings(net, net.readings), group_keys, over_time=True
    ):
        yield from ((*key, *kpi) for kpi in kpis.items())


def _compute_element_kpis(net, readings, start, over_time):
    def group_keys(reading):
        return [(reading.entity, start(reading.slot))]

    for (entity, period_start), _, kpis in _compute_group_kpis(
        net,
        _filter_known_readings(net, readings),
        group_keys,
        over_time,
        lambda key: key[0],
    ):
        yield entity, net.elements[entity], period_start, kpis


def multi_vendor_file_kpi_job(net):
    parsers = (raw.archive_samples, raw.pipe_samples, raw.wide_samples)
    readings = net.slot_values(
        [sample for parser in parsers for sample in parser(net.landing_files)], QUARTER
    )
    for entity, element, slot, kpis in _compute_element_kpis(
        net, readings, lambda slot: slot, over_time=False
    ):
        yield from (
            (entity, slot, code, element.vendor, element.ne_id, value)
            for code, value in kpis.items()
        )


def five_minute_kpi_job(net):
    for entity, element, slot, kpis in _compute_element_kpis(
        net, net.readings_of("5 MIN"), lambda slot: slot, over_time=False
    ):
        yield from (
            (entity, slot, code, element.vendor, element.ne_id, value)
            for code, value in kpis.items()
        )


def attribute_level_kpis(net):
    def group_keys(reading):
        attrs = attributes(net.elements[reading.entity])
        return [
            (key, attrs[key], floor_time(reading.slot, HOUR))
            for key in ("M1", "M2", "TAC")
            if key in attrs
        ]

    for key, _, kpis in _compute_group_kpis(
        net, _filter_known_readings(net, net.readings), group_keys, over_time=True
    ):
        yield from ((*key, *kpi) for kpi in kpis.items())


def hourly_kpi_job(net):
    for entity, element, hour, kpis in _compute_element_kpis(
        net, net.readings, lambda slot: floor_time(slot, HOUR), over_time=True
    ):
        yield from (
            (entity, hour, code, element.vendor, element.ne_id, value)
            for code, value in kpis.items()
        )


def weekly_monthly_kpi_job(net):
    for job_type, start, key_format in (
        ("WEEKLY", monday, "%g%V"),
        ("MONTHLY", first_of_month, "%y%m"),
    ):
        for entity, _, period_start, kpis in _compute_element_kpis(
            net, net.readings, start, over_time=True
        ):
            yield from (
                (
                    job_type,
                    entity,
                    period_start.date(),
                    code,
                    period_start.strftime(key_format),
                    kpis[code],
                )
                for code in kpis
            )


def _store_nodes(element):
    """Yield (series key, geography depth) for an element and its areas. Depth is None for the element itself."""
    network_type = {
        "CELL": "MACRO",
        "SITE": "MACRO",
        "PORT": "OTN",
        "SHELF": "OTN",
    }.get(element.ne_type, "IP")
    scope = columns(element, "domain", "vendor", "technology")
    areas = enumerate(["ALL", *map(name, columns(element, "l1", "l2", "l3", "l4"))])
    for depth, level, node in [
        (None, element.ne_type, element.ne_id),
        *((area_depth, f"L{area_depth}", area) for area_depth, area in areas),
    ]:
        if not any(map(blank, (*scope, level, node))):
            yield (node, *scope, f"{level}_{element.technology}_{network_type}"), depth


def _metadata(net, key, element, depth):
    if depth is None:
        metadata = dict(
            zip(("NEID", "NAM", "NET"), columns(element, "ne_id", "ne_name", "ne_type"))
        )
        metadata |= {"ENTITY_NAME": element.ne_name, "ENTITY_TYPE": element.ne_type}
        metadata |= {"PARENT_ENTITY_ID": net.of_parent(element, "ne_id")}
        metadata |= {
            attr_name: attributes(element).get(attr_name) for attr_name in ("M1", "M2")
        }
    else:
        metadata = {"ENTITY_NAME": key[0], "ENTITY_TYPE": key[4].split("_")[-1]}
    for area_depth in (1, 2, 3, 4)[:depth]:
        metadata |= dict.fromkeys(
            (f"L{area_depth}", f"DL{area_depth}"),
            name(getattr(element, f"l{area_depth}")),
        )
    return {
        field: value
        for field, value in (metadata | {"ENTITY_ID": key[0]}).items()
        if not blank(value)
    }


def _compute_published_rows(net, frequency, length):
    first_element_by_key = {
        key: (element, depth)
        for element in reversed(net.live)
        for key, depth in _store_nodes(element)
    }
    alias_pairs = (
        (row.kpi_code, alias)
        for row in net.kpi_formulas
        for alias in row.generic_codes or ()
    )
    aliases = sorted(pair for pair in alias_pairs if not blank(pair[1]))
    kpi_codes = {row.kpi_code for row in net.kpi_formulas}

    def group_keys(reading):
        nodes = set(dict(_store_nodes(element := net.elements[reading.entity])))
        if (parent := net.by_id.get(element.parent_id)) and not parent.deleted:
            nodes |= {key for key, depth in _store_nodes(parent) if depth is None}
        return [(key, floor_time(reading.slot, length)) for key in nodes]

    for (key, start), group_readings in group_by_key(
        (key, reading)
        for reading in _filter_known_readings(net, net.readings)
        for key in group_keys(reading)
    ).items():
        (element, depth), counters = first_element_by_key[key], net.aggregate(
            group_readings, over_time=length > QUARTER
        )
        kpis = net.kpis(counters, element if depth is None else None)
        values = {
            alias: kpis[code] for code, alias in reversed(aliases) if code in kpis
        } | kpis
        values |= {
            code: value
            for code, value in counters.items()
            if value is not None and code not in kpi_codes
        }
        yield *key, frequency, start, key[4].split("_")[-1], values, _metadata(
            net, key, element, depth
        )


def kpi_store_publish(net):
    """Return the hourly KPI store rows, with numeric values instead of strings."""
    return _compute_published_rows(net, "PERHOUR", HOUR)


def lake_to_store_alarms(net):
    store_rows = []
    rules_by_id = {rule.alert_id: rule for rule in net.active_rules}
    for frequency, length in (("15 MIN", QUARTER), ("PERHOUR", HOUR), ("PERDAY", DAY)):
        for *key, _, values, metadata in _compute_published_rows(
            net, frequency, length
        ):
            map_columns = {
                "kpijson": {code: repr(value) for code, value in values.items()},
                "metajson": metadata,
            }
            store_rows.append(
                SimpleNamespace(
                    **dict(zip(("nodename", *SCOPE_COLUMNS, "slot_ts"), key)),
                    **map_columns,
                )
            )
    published_net = net.having(kpi_store=store_rows)
    for row in (
        *alarms.threshold_alarm_open(published_net),
        *alarms.trend_alarm_open(published_net),
    ):
        yield *row[:3], *columns(
            rules_by_id[row[0]], "datalevel", "frequency", "severity"
        )


def _compute_landed_kpis(net, files):
    parsers = (raw.archive_samples, raw.pipe_samples, raw.wide_samples)
    readings = list(
        net.slot_values(
            [sample for parser in parsers for sample in parser(files)], QUARTER
        )
    )
    for frequency, start in (
        ("PERHOUR", lambda slot: floor_time(slot, HOUR)),
        ("PERDAY", lambda slot: floor_time(slot, DAY)),
    ):
        for entity, element, period_start, kpis in _compute_element_kpis(
            net, readings, start, over_time=True
        ):
            yield from (
                ((entity, frequency, period_start, code, element.vendor), value)
                for code, value in kpis.items()
            )


def landing_kpi_run(net):
    return [
        (*key, value) for key, value in _compute_landed_kpis(net, net.landing_files)
    ]


def landing_to_daily_kpis(net):
    cutoff = datetime(2025, 1, 5, 23, 45)
    early_files = [
        file
        for file in net.landing_files
        if (raw.parse_folder_slot(file.file_path) or cutoff) < cutoff
    ]
    before = dict(_compute_landed_kpis(net, early_files))
    after = dict(_compute_landed_kpis(net, net.landing_files))
    return [(*key, before.get(key), after.get(key)) for key in before | after]


def snapshot_geo_report(net):
    snapshots = {
        day: net.on_day(day)
        for day in {reading.slot.date() for reading in net.readings}
    }

    def group_keys(reading):
        nodes = snapshots[reading.slot.date()].nodes(
            reading.entity, "PARENT", "L4", "L3", "L2", "L1", "L0"
        )
        return [(*node, floor_time(reading.slot, HOUR)) for node in nodes]

    for key, group_readings, kpis in _compute_group_kpis(
        net, net.readings, group_keys, over_time=True
    ):
        yield *key, len({reading.entity for reading in group_readings}), *map(
            kpis.get, ("1003", "1004", "1006", "4001", "5001")
        )


def _compute_kpis_with_time_shifts(net, get_series):
    """Return all KPIs, including time-shifted ones, keyed by (series, slot)."""
    kpis_by_series_slot = {}
    for (slot, series), group_readings in sorted(
        group_by_key(
            ((reading.slot, get_series(reading)), reading) for reading in net.readings
        ).items()
    ):

        def get_lagged_kpi(code, lag, series=series, slot=slot):
            return kpis_by_series_slot.get((series, slot - lag * QUARTER), {}).get(code)

        kpis_by_series_slot[series, slot] = net.kpis(
            net.aggregate(group_readings, over_time=False), earlier=get_lagged_kpi
        )
    return kpis_by_series_slot


def on_demand_timeshift_report(net):
    for (host, slot), kpis in _compute_kpis_with_time_shifts(
        net, lambda reading: name(reading.row.host) or ""
    ).items():
        if host in net.elements and slot >= datetime(2024, 12, 29, 19):
            breached = kpis.get("1031", 100) < 60.5 and kpis.get("1030", 0) < 0
            yield host, slot, net.elements[host].ne_name, *map(
                kpis.get, ("1003", "1030", "1031", "1032")
            ), breached


def kpi_timeshift(net):
    for key, kpis in _compute_kpis_with_time_shifts(
        net, lambda reading: reading.entity
    ).items():
        yield from (
            (*key, code, value)
            for code, value in kpis.items()
            if "TimeShift" in net.formulas[code]
        )


def network_busy_hour_kpis(net):
    readings = _filter_known_readings(net, net.readings)
    traffic_by_hour = group_by_key(
        (floor_time(reading.slot, HOUR), reading.value)
        for reading in readings
        if reading.counter.counter_id == "101"
    )
    hours_by_day = group_by_key(
        (hour.date(), (-sum(values), hour)) for hour, values in traffic_by_hour.items()
    )
    busy_hours = {min(hours)[1] for hours in hours_by_day.values()}

    def group_keys(reading):
        hour = floor_time(reading.slot, HOUR)
        return [
            (region, hour)
            for _, region in net.nodes(reading.entity, "L1")
            if hour in busy_hours
        ]

    for (region, hour), _, kpis in _compute_group_kpis(
        net, readings, group_keys, over_time=True
    ):
        yield from (
            (hour.date(), region, code, hour, value) for code, value in kpis.items()
        )


def stream_lake_region_kpis(net):
    def group_keys(reading):
        return [
            (region, floor_time(reading.slot, HOUR))
            for _, region in net.nodes(reading.entity, "L1")
        ]

    for key, _, kpis in _compute_group_kpis(
        net, net.readings, group_keys, over_time=True
    ):
        yield from ((*key, *kpi) for kpi in kpis.items())


def on_demand_geo_report(net):
    def group_keys(reading):
        element = net.elements[reading.entity]
        in_inventory = (
            element.created_at is None
            or element.created_at.date() <= reading.slot.date()
        )
        if (
            in_inventory
            and name(element.l1) in ("NORVASK", "OSTRELL", "SUDMÉRE")
            and name(element.l2)
        ):
            yield name(element.l1), name(element.l2), floor_time(reading.slot, HOUR)

    for key, group_readings, kpis in _compute_group_kpis(
        net, _filter_known_readings(net, net.readings), group_keys, over_time=True
    ):
        drops = net.aggregate(group_readings, over_time=True).get("105")
        yield *key, len({reading.entity for reading in group_readings}), *map(
            kpis.get, ("1003", "1004", "1005", "1006")
        ), drops


def on_demand_interface_report(net):
    def group_keys(reading):
        if (
            reading.row.category.upper() in ("INTERFACE", "QUEUE")
            and name(reading.row.host) in net.elements
        ):
            yield name(reading.row.host), reading.entity, reading.slot

    for (host, entity, slot), _, kpis in _compute_group_kpis(
        net, net.readings, group_keys, over_time=False
    ):
        host_name = net.elements[host].ne_name
        display_name = (
            None
            if host_name is None
            else host_name + "".join(entity.partition("_")[1:])
        )
        local_time = f"{slot + timedelta(minutes=330):%Y-%m-%d %H:%M}"
        yield host, entity, slot, display_name, local_time, *map(
            kpis.get, ("1001", "1005", "3001", "3002")
        )


def on_demand_custom_area_report(net):
    area_hosts = {
        host
        for host, element in net.elements.items()
        if attributes(element).get("M1") == "ring-1"
    }
    readings = [
        reading for reading in net.readings if name(reading.row.host) in area_hosts
    ]
    for slot, group_readings, kpis in _compute_group_kpis(
        net, readings, lambda reading: [reading.slot], over_time=False
    ):
        host_count = len({name(reading.row.host) for reading in group_readings})
        yield slot, "Custom", host_count, *map(
            kpis.get, ("1003", "1004", "1007", "2001")
        )


def on_demand_period_report(net):
    def group_keys(reading):
        if (host := name(reading.row.host)) in net.elements:
            week_start = monday(reading.slot)
            yield "PERWEEK", host, f"{week_start:W%V-%G}", f"{week_start:%d %b %Y} - {week_start + 6 * DAY:%d %b %Y}"
            yield "PERMONTH", host, f"{reading.slot:%b-%Y}", None
            yield "PERYEAR", host, f"{reading.slot:%Y}", None

    for key, _, kpis in _compute_group_kpis(
        net, net.readings, group_keys, over_time=True
    ):
        yield *key, net.elements[key[1]].ne_name, *map(
            kpis.get, ("1003", "1006", "4001", "5001")
        )


def on_demand_attribute_report(net):
    groups = group_by_key(
        ((hour, name(element.l1) or "-", attributes(element).get("M1", "-")), kpis)
        for _, element, hour, kpis in _compute_element_kpis(
            net, net.readings, lambda slot: floor_time(slot, HOUR), over_time=True
        )
        if attributes(element).get("M2") == "gold"
    )
    for key, element_kpis in groups.items():
        yield *key, len(element_kpis), *(
            mean(kpis.get(code) for kpis in element_kpis)
            for code in ("1004", "1006", "1020")
        )


def kpi_dependency_closure(net):
    formulas = {
        row.kpi_code: row.formula or "" for row in net.kpi_formulas if not row.deleted
    }
    deps_by_code = {
        code: find_transitive_dependencies(formulas, code) for code in formulas
    }

    def get_depth(code):
        return max(
            (1 + get_depth(dep) for dep in extract_kpi_codes(formulas.get(code))),
            default=0,
        )

    for code, deps in deps_by_code.items():
        counter_ids = {
            counter_id
            for kpi_code in (code, *deps)
            for counter_id in re.findall("CK([0-9]+)", formulas.get(kpi_code, ""))
        }
        has_cycle = any(dep in deps_by_code.get(dep, ()) for dep in deps)
        is_resolvable = deps <= formulas.keys() and counter_ids <= net.counters.keys()
        yield code, sorted(deps), sorted(counter_ids), code in deps, (
            None if has_cycle else get_depth(code)
        ), is_resolvable
