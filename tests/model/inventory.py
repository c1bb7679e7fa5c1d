"""Reference model for the network inventory jobs."""

from collections import Counter
from datetime import datetime

from tests.model.basics import DAY, blank, group_by_key, name, present, trim
from tests.model.network import attributes, columns

_FEED = ("domain", "vendor", "technology")


def _get_areas_by_level(element):
    return {f"L{depth}": name(getattr(element, f"l{depth}")) for depth in range(1, 5)}


def element_snapshot_job(net):
    for element in net.live:
        if not blank(element.pm_ems_id) and (
            element.created_at or datetime.min
        ) < datetime(2025, 1, 2):
            yield (
                *(element.element_id, "20250101"),
                *columns(element, *_FEED, "pm_ems_id", "ne_id", "ne_name", "ne_type"),
                *(net.of_parent(element, "ne_id"), net.of_parent(element, "ne_name")),
                *_get_areas_by_level(element).values(),
                *map(attributes(element).get, ("M1", "M2", "M3")),
            )


def inventory_extract(net):
    monitored_elements = (
        element for element in net.live if element.pm_ems_id is not None
    )
    feeds = group_by_key(
        (tuple(name(text) or "-" for text in columns(element, *_FEED)), element)
        for element in monitored_elements
    )
    for feed, elements in feeds.items():
        ne_types = ",".join(
            sorted(set(present(name(element.ne_type) for element in elements)))
        )
        yield *feed, len(elements), elements[0].element_id, elements[
            -1
        ].element_id, ne_types


def element_dimension(net):
    for element in net.live:
        parent_id, parent_name, parent_type = (
            net.of_parent(element, key) for key in ("ne_id", "ne_name", "ne_type")
        )
        if None not in (
            element.pm_ems_id,
            element.ne_name,
            element.ne_type,
            parent_name,
            parent_type,
        ):
            element_fields = columns(
                element, "ne_id", "ne_name", "ne_type", "ne_status", "band"
            )
            metadata = dict(
                zip(("NEID", "NAM", "NET", "NS", "BND"), element_fields, strict=True)
            )
            metadata |= {
                "ENB": parent_name,
                "ENB_NEID": parent_id,
                **_get_areas_by_level(element),
                "OG": name(element.zone_name),
            }
            serialized_metadata = "##".join(
                f"{key}@{'null' if value is None else value}"
                for key, value in metadata.items()
            )
            yield element.element_id, trim(
                element.pm_ems_id
            ).upper(), parent_type.upper(), serialized_metadata


def _generate_header_candidates(net, element):
    areas = _get_areas_by_level(element)
    metadata = {"ENTITY_NAME": element.ne_name, "ENTITY_TYPE": element.ne_type}
    metadata["PARENT_ENTITY_ID"] = net.of_parent(element, "ne_id")
    yield (element.ne_type or "").upper().split("_")[0], element.ne_id, metadata | areas
    for depth, node in enumerate(["ALL", *areas.values()]):
        yield f"L{depth}", node, {"ENTITY_NAME": node, "ENTITY_TYPE": "IP"} | dict(
            list(areas.items())[:depth]
        )


def kpi_store_headers(net):
    headers = {}
    for element in net.live:
        for level, node, raw_metadata in _generate_header_candidates(net, element):
            if not any(map(blank, (*columns(element, *_FEED), level, node))):
                metadata = {
                    key: text
                    for key, text in (raw_metadata | {"ENTITY_ID": node}).items()
                    if not blank(text)
                }
                key = (
                    *columns(element, *_FEED),
                    f"{level}_{element.technology}_IP",
                    node,
                )
                headers.setdefault(key, (*key, metadata, element.element_id))
    return headers.values()


def inventory_reconciliation(net):
    lake_counts = Counter(row.entity for row in net.usable)
    inventory_counts = Counter(
        (name(element.pm_ems_id), bool(element.deleted))
        for element in net.network_elements
    )
    for entity in lake_counts.keys() | net.elements.keys():
        live_count = inventory_counts[entity, False]
        deleted_count = inventory_counts[entity, True]
        match_status = {0: "DELETED" if deleted_count else "UNKNOWN", 1: "MATCHED"}.get(
            live_count, "AMBIGUOUS"
        )
        min_element_id = getattr(net.elements.get(entity), "element_id", None)
        yield entity, match_status if lake_counts[entity] else "SILENT", lake_counts[
            entity
        ], live_count, deleted_count, min_element_id


def element_ancestry(net):
    for element in net.network_elements:
        ancestors, has_cycle = net.ancestors(element)
        root_and_depth = (
            (None, None)
            if has_cycle
            else ([element, *ancestors][-1].element_id, len(ancestors))
        )
        yield element.element_id, *root_and_depth, has_cycle, next(
            (item.element_id for item in ancestors if item.ne_type == "HUB"), None
        )


def inventory_change_report(net):
    def get_tracked_attributes(snapshot):
        for row in snapshot.live:
            parent = None if row.parent_id is None else str(row.parent_id)
            yield row.element_id, {
                "PARENT": parent,
                "ZONE": name(row.zone_name),
            } | _get_areas_by_level(row)

    for day in {row.changed_at.date() for row in net.element_history if row.changed_at}:
        before, after = dict(get_tracked_attributes(net.on_day(day - DAY))), dict(
            get_tracked_attributes(current_snapshot := net.on_day(day))
        )
        for element_id, row in current_snapshot.by_id.items():
            old, new = before.get(element_id), after.get(element_id)
            if old and new:
                changed_keys = (key for key in old if old[key] != new[key])
                yield from (
                    (day, element_id, key, row.ne_id, old[key], new[key])
                    for key in changed_keys
                )
            elif old or new:
                yield day, element_id, (
                    "ADDED" if new else "REMOVED"
                ), row.ne_id, None, None
