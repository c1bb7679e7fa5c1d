"""Reference model for the counter jobs: ingestion, data lake loads, rollups and audits."""

import hashlib
import re
from collections import Counter
from datetime import datetime

from tests.model import raw
from tests.model.basics import (
    DAY,
    FIVE,
    HOUR,
    QUARTER,
    blank,
    combine,
    parse_compact_timestamp,
    first_of_month,
    floor_time,
    group_by_key,
    mean,
    monday,
    name,
    number,
    present,
    trim,
    upper,
)
from tests.model.network import columns

_POSITION = ("topic", "partition_no", "offset_no")
_FEED = ("domain", "vendor", "technology", "data_level")


def _get_timestamped_messages(net):
    return [
        (row, time)
        for row in net.counter_messages
        if (time := raw.parse_poll_time(row.payload))
    ]


def raw_landing_stream(net):
    for row, time in _get_timestamped_messages(net):
        yield *columns(
            row, *_POSITION
        ), f"{time:%Y%m%d}", f"{floor_time(time, FIVE):%H%M}", row.payload


def slot_bundle_stream(net):
    keyed_sizes = (
        ((row.topic, floor_time(time, QUARTER)), len(row.payload.encode()))
        for row, time in _get_timestamped_messages(net)
    )
    for (topic, slot), sizes in group_by_key(keyed_sizes).items():
        yield topic, f"{slot:%Y%m%d%H%M}", len(sizes), sum(sizes)


def stream_progress_audit(net):
    for key, rows in group_by_key(
        ((row.topic, row.partition_no), row) for row in net.counter_messages
    ).items():
        timestamped_count = len(
            present(raw.parse_poll_time(row.payload) for row in rows)
        )
        offsets = [row.offset_no for row in rows]
        yield *key, len(rows), timestamped_count, len(rows) - timestamped_count, min(
            offsets
        ), max(offsets), max(row.arrived_at for row in rows)


def message_quarantine(net):
    for row in net.counter_messages:
        if isinstance(reason := raw.parse_poll(row.payload), str):
            yield *columns(row, *_POSITION), reason, row.payload


def slot_sample_merge(net):
    merged = raw.merged(net.samples, QUARTER).items()
    fields = group_by_key(
        ((category, entity, slot), (field, value))
        for (category, entity, field, slot), value in merged
    )
    for key, count in Counter(
        (item.category, item.entity, floor_time(item.time, QUARTER))
        for item in net.samples
    ).items():
        field_maps = (
            {
                field: value
                for field, value in fields.get(key, ())
                if type(value) is dtype
            }
            for dtype in (float, str)
        )
        yield *key, count, *field_maps


def host_message_counts(net):
    for host, samples in group_by_key(
        (sample.host, sample) for sample in net.samples
    ).items():
        payloads, entities, times, categories = (
            {getattr(sample, column) for sample in samples}
            for column in ("payload", "entity", "time", "category")
        )
        yield host, len(samples), len(payloads), len(entities), min(times), max(
            times
        ), ",".join(sorted(categories))


def _compute_counter_deltas(net):
    for entity, slot, counter, value, previous_value in net.fed_values(
        net.samples, FIVE
    ):
        if counter.cumulative and isinstance(value, float):
            yield entity, slot, counter.counter_id, (
                None if previous_value is None else value - previous_value
            )


def stream_counter_delta(net):
    return [
        row
        for row in _compute_counter_deltas(net)
        if row[3] is not None and row[3] >= 0
    ]


def counter_reset_audit(net):
    for key, slot_deltas in group_by_key(
        ((row[0], row[2]), (row[1], row[3])) for row in _compute_counter_deltas(net)
    ).items():
        reset_slots = [
            slot for slot, delta in slot_deltas if delta is not None and delta < 0
        ]
        valid_deltas = [
            delta for _, delta in slot_deltas if delta is not None and delta >= 0
        ]
        gap_count = len(slot_deltas) - len(reset_slots) - len(valid_deltas)
        yield *key, len(slot_deltas), gap_count, len(reset_slots), len(
            valid_deltas
        ), float(sum(valid_deltas)), max(reset_slots, default=None)


def stream_slot_rollup(net):
    values_by_key = group_by_key(
        (
            (sample.entity, floor_time(sample.time, QUARTER), counter.counter_id),
            number(text),
        )
        for sample in net.samples
        if sample.arrived <= floor_time(sample.time, QUARTER) + 3 * QUARTER
        for field, text in sample.fields
        for counter in net.feeds.get((sample.category, field), ())
        if number(text) is not None
        and not counter.cumulative
        and not counter.is_attribute
    )
    for key, values in values_by_key.items():
        yield *key, combine(net.counters[key[2]].time_aggregation, values), len(values)


def _load_counter_values(net, length, keep_first):
    for entity, slot, counter, value, previous_value in net.fed_values(
        net.samples, length
    ):
        is_delta = counter.cumulative and previous_value is not None
        if is_delta:
            value -= previous_value
        if entity in net.elements and (
            value >= 0 if is_delta else keep_first or not counter.cumulative
        ):
            value = 1.0 if upper(counter.node_aggregation) == "COUNT" else value
            yield entity, slot, counter, (
                (None, value) if isinstance(value, str) else (value, None)
            ), is_delta


def quarter_hour_lake_load(net):
    for entity, slot, counter, value, _ in _load_counter_values(
        net, QUARTER, keep_first=False
    ):
        ne_id = net.elements[entity].ne_id
        yield entity, slot, counter.counter_id, counter.category.upper(), ne_id, counter.sequence_no, *value


def five_minute_lake_load(net):
    for entity, slot, counter, value, is_delta in _load_counter_values(
        net, FIVE, keep_first=True
    ):
        quarter_key = f"{floor_time(slot, QUARTER):%Y%m%d%H%M}"
        yield entity, slot, counter.counter_id, counter.category.upper(), quarter_key, *value, is_delta


def archive_counter_load(net):
    samples = [
        sample
        for sample in raw.archive_samples(net.landing_files)
        if sample.entity in net.elements
    ]
    folders = group_by_key(
        ((item.category, item.entity, floor_time(item.time, QUARTER)), item.folder)
        for item in samples
    )
    for item in net.slot_values(samples, QUARTER):
        first_folder = min(
            present(folders[item.counter.category.upper(), item.entity, item.slot]),
            default=None,
        )
        yield item.entity, item.slot, item.counter.counter_id, net.elements[
            item.entity
        ].ne_id, item.value, first_folder


def pipe_export_load(net):
    samples = [
        sample
        for sample in raw.pipe_samples(net.landing_files)
        if sample.entity in net.elements
    ]
    line_counts = Counter(
        (item.entity, floor_time(item.time, QUARTER), item.fields[0][0])
        for item in samples
    )
    for item in net.slot_values(samples, QUARTER):
        count = line_counts[item.entity, item.slot, item.counter.counter_name.upper()]
        yield item.entity, item.slot, item.counter.counter_id, item.value, count


def wide_export_load(net):
    values_by_key = group_by_key(
        (
            (sample.category, sample.entity, floor_time(sample.time, QUARTER), field),
            number(text),
        )
        for sample in raw.wide_samples(net.landing_files)
        for field, text in sample.fields
    )
    return [(*key, mean(values), len(values)) for key, values in values_by_key.items()]


def archive_expand(net):
    for file in raw.filter_archives(net.landing_files):
        for entry_index, (entry, content) in enumerate(raw.entries(file) or ()):
            equals_index = entry.rfind("=")
            dot_index = entry.rfind(".")
            node = (
                entry[equals_index + 1 : dot_index]
                if 0 <= equals_index < dot_index
                else None
            )
            digest = hashlib.sha256(content).hexdigest()
            yield file.file_path, entry_index, entry, len(content), digest, node, name(
                node
            ) in net.elements


def landing_folder_listing(net):
    folders = group_by_key(
        ((file.vendor, file.file_path.rpartition("/")[0]), file)
        for file in net.landing_files
    )
    for key, files in folders.items():
        archives = list(map(raw.entries, raw.filter_archives(files)))
        json_entry_count = sum(
            entry.endswith(".json")
            for entries in present(archives)
            for entry, _ in entries
        )
        total_size = sum(len(file.content) for file in files)
        last_modified = max(file.modified_at for file in files)
        yield *key, len(files), total_size, len(archives), archives.count(
            None
        ), json_entry_count, last_modified


def data_integrity_job(net):
    arrivals = group_by_key(
        ((sample.entity, floor_time(sample.time, QUARTER)), sample.arrived)
        for sample in net.samples
    )
    for slot in {slot for _, slot in arrivals}:
        for entity, element in net.elements.items():
            if element.ne_type in ("ROUTER", "INTERFACE"):
                arrival_times = arrivals.get((entity, slot), [])
                processing_slot = (
                    floor_time(min(arrival_times), QUARTER) if arrival_times else None
                )
                status = {None: "NOT_RECEIVED", slot: "RECEIVED"}.get(
                    processing_slot, "DELAYED"
                )
                row_key = f"{entity}{slot:%y%m%d%H%M}"
                yield entity, slot, row_key, element.vendor, element.ne_name, len(
                    arrival_times
                ), processing_slot, status


def lake_completeness(net):
    timestamped_rows = (
        (row, parse_compact_timestamp(row.ptime))
        for row in net.usable
        if row.frequency == "15 MIN"
    )
    loads = group_by_key(
        (
            (row.entity, floor_time(row.slot, QUARTER)),
            time and floor_time(time, QUARTER),
        )
        for row, time in timestamped_rows
    )
    hours = sorted(floor_time(slot, HOUR) for _, slot in loads)
    for hour in (
        hours[0] + step * HOUR
        for step in range((hours[-1] - hours[0]) // HOUR + 1 if hours else 0)
    ):
        slots = [hour + step * QUARTER for step in range(4)]
        for entity, element in net.elements.items():
            if element.ne_type in ("ROUTER", "INTERFACE", "PORT", "CELL"):
                loaded_slots = (slot for slot in slots if (entity, slot) in loads)
                on_time_flags = [
                    min(present(loads[entity, slot]), default=None) == slot
                    for slot in loaded_slots
                ]
                counts = (
                    on_time_flags.count(True),
                    on_time_flags.count(False),
                    len(slots) - len(on_time_flags),
                )
                yield entity, hour, element.vendor, f"{entity}{hour:%y%m%d%H}", *counts


def _index_audit_records(net):
    return {
        columns(row, *_FEED, "audit_time"): (row.raw_file_count, row.processed)
        for row in net.processing_audit
    }


def audit_grid_fill(net):
    day = datetime(2025, 1, 6)
    audit = _index_audit_records(net)
    intervals = {"FIVEMIN": FIVE, "QUARTERLY": QUARTER, "HOURLY": HOUR, "DAILY": DAY}
    expected_times = {
        level: [day + step * interval for step in range(DAY // interval)]
        for level, interval in intervals.items()
    }
    expected_times |= {"WEEKLY": [monday(day)], "MONTHLY": [first_of_month(day)]}
    for key in audit.keys() | {
        (*key[:4], time) for key in audit for time in expected_times.get(key[3], ())
    }:
        yield *key, *audit.get(key, (None, False)), key not in audit


def audit_file_count_upsert(net):
    audit = _index_audit_records(net)
    counts = Counter()
    feeds = {key[:4] for key in audit if key[3] == "QUARTERLY"}
    for file in net.landing_files:
        file_count = (
            len(raw.entries(file) or ())
            if file.file_path.endswith(".zip")
            else file.file_path.endswith(".csv")
        )
        if slot := raw.parse_folder_slot(file.file_path):
            counts.update(
                {
                    (*feed, slot): int(file_count)
                    for feed in feeds
                    if feed[1] == file.vendor
                }
            )
    for key in audit.keys() | counts.keys():
        existing_count, processed = audit.get(key, (None, False))
        action = (
            "KEPT" if key not in counts else "UPDATED" if key in audit else "INSERTED"
        )
        yield *key, counts.get(key, existing_count), processed, action


def lake_five_to_fifteen(net):
    readings = net.readings_of("5 MIN")
    keyed_readings = (
        ((item.entity, floor_time(item.slot, QUARTER), item.counter.counter_id), item)
        for item in readings
    )
    for key, slot_readings in group_by_key(keyed_readings).items():
        value = combine(
            slot_readings[0].counter.time_aggregation,
            [item.value for item in slot_readings],
        )
        yield *key, value, len(slot_readings), len(
            {item.slot for item in slot_readings}
        )


def defined_counter_table(net):
    counter_ids = ("101", "104", "107", "108", "110", "303", "311", "312", "313")
    selected_readings = (
        item for item in net.readings if item.counter.counter_id in counter_ids
    )
    for key, readings in group_by_key(
        ((item.entity, item.slot), item) for item in selected_readings
    ).items():
        yield *key, *map(net.aggregate(readings, over_time=False).get, counter_ids)


def late_load_hourly_refresh(net):
    keyed_readings = (
        ((item.entity, floor_time(item.slot, HOUR), item.counter.counter_id), item)
        for item in net.readings
    )
    for key, readings in group_by_key(keyed_readings).items():
        on_time_readings = [
            item for item in readings if item.row.ptime == item.row.slot_key
        ]
        values = (
            net.aggregate(subset, over_time=True).get(key[2])
            for subset in (readings, on_time_readings)
        )
        late_count = len(readings) - len(on_time_readings)
        yield *key, *values, late_count, (
            "KEPT" if not late_count else "UPDATED" if on_time_readings else "INSERTED"
        )


def numeric_column_profile(net):
    for category, rows in group_by_key(
        (name(row.category) or "-", row) for row in net.counter_lake
    ).items():
        for column in (f"c{index}" for index in range(1, 13)):
            non_blank_values = [
                text for row in rows if not blank(text := getattr(row, column))
            ]
            numeric_values = present(map(number, non_blank_values))
            is_numeric = bool(non_blank_values) and 5 * len(numeric_values) >= 4 * len(
                non_blank_values
            )
            bounds = min(numeric_values, default=None), max(
                numeric_values, default=None
            )
            yield category, column, len(non_blank_values), len(
                numeric_values
            ), is_numeric, *bounds


def mergeable_counter_rollup(net):
    values_by_key = group_by_key(
        ((*node, item.slot, item.counter.counter_id), item.value)
        for item in net.readings
        for node in net.nodes(
            item.entity, "PARENT", "L4", "L3", "L2", "L1", "ZONE", "L0"
        )
    )
    for key, values in values_by_key.items():
        aggregation = upper(net.counters[key[3]].node_aggregation)
        yield *key, combine(aggregation, values), sum(values), sum(
            bool(value) or aggregation != "EXCLUDE_ZERO_AVG" for value in values
        )


def _get_radio_groups(element):
    if element and element.domain == "RAN":
        yield "ALL", "ALL"
        if not blank(element.band):
            yield "Band", trim(element.band)
        if upper(element.ne_status) == "ONAIR":
            yield "Status", "ONAIR"
            if not blank(element.band):
                yield "Status_Band", f"ONAIR_{trim(element.band)}"


def band_status_rollup(net):
    groups = group_by_key(
        ((*node, *radio_group, item.slot, item.counter.counter_id), item)
        for item in net.readings
        for radio_group in _get_radio_groups(net.elements.get(item.entity))
        for node in net.nodes(item.entity, "PARENT", "L1", "L0")
    )
    for key, readings in groups.items():
        yield *key, net.aggregate(readings, over_time=False)[key[-1]], len(
            {item.entity for item in readings}
        )


def hub_subtree_rollup(net):
    ancestor_chains = {
        entity: [element, *net.ancestors(element)[0]]
        for entity, element in net.elements.items()
    }
    groups = group_by_key(
        (
            (hub.element_id, item.slot.date(), item.counter.counter_id, name(hub.l3)),
            item,
        )
        for item in net.readings
        for hub in ancestor_chains.get(item.entity, ())
        if hub.ne_type == "HUB" and not hub.deleted
    )
    for key, readings in groups.items():
        yield *key, net.aggregate(readings, over_time=True)[key[2]], len(
            {item.entity for item in readings}
        )


def _parse_cell_id(path):
    digits = (
        re.match("[0-9]*", path.rpartition("ECI-")[2])[0]
        if "ECI-" in (path or "")
        else ""
    )
    return int(digits) if 1 <= len(digits) <= 9 else None


def object_path_attributes(net):
    rows = (
        row
        for row in net.usable
        if upper(row.category) == "HANDOVER" and not blank(row.c1)
    )
    for entity, path in {(row.entity, row.c1) for row in rows}:
        pair_delimiter, key_value_delimiter = ",=" if "," in path else "/-"
        pairs = (
            token.partition(key_value_delimiter) for token in path.split(pair_delimiter)
        )
        attributes = {
            key: cleaned_value
            for key, _, value in pairs
            if (cleaned_value := value.replace("PLMN-PLMN/", ""))
        }
        yield entity, path, *map(
            attributes.get, ("SITE", "CELL", "NEIGHBOUR")
        ), _parse_cell_id(path)


def neighbour_handover_summary(net):
    counts_by_pair = group_by_key(
        (
            (row.entity, "{}_{}".format(*divmod(cell_id, 256))),
            (number(row.c2), number(row.c3)),
        )
        for row in net.usable
        if (upper(row.category), row.frequency) == ("HANDOVER", "15 MIN")
        if (cell_id := _parse_cell_id(row.c1)) is not None
    )
    for key, counts in counts_by_pair.items():
        attempts, successes = (
            float(sum(pair[index] for pair in counts if None not in pair))
            for index in (0, 1)
        )
        neighbour_name = getattr(net.elements.get(key[1]), "ne_name", None)
        yield *key, neighbour_name, len(counts), attempts, successes, (
            100 * successes / attempts if attempts else None
        )
