"""Line-by-line reference parsers for poll messages and landing files."""

import csv
import gzip
import io
import json
import re
import zipfile
import zlib
from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.model.basics import (
    EPOCH,
    blank,
    parse_compact_timestamp,
    floor_time,
    group_by_key,
    parse_json_object,
    mean,
    name,
    number,
    trim,
)


def _as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_poll_time(payload):
    seconds = (parse_json_object(payload) or {}).get("timestamp")
    return (
        EPOCH + timedelta(seconds=seconds)
        if type(seconds) is int and 0 <= seconds <= 9999999999
        else None
    )


def parse_poll(payload, **details):
    """Parse a poll payload into a sample, or return the rejection reason if it is invalid."""
    if not trim(payload):
        return "EMPTY"
    if (record := parse_json_object(payload)) is None:
        return "BAD_JSON"
    if (timestamp := parse_poll_time(payload)) is None:
        return "BAD_TIMESTAMP"
    if not (category := name(_as_text(record.get("name")))):
        return "NO_NAME"
    tags = (
        {key: _as_text(value) for key, value in record["tags"].items()}
        if isinstance(record.get("tags"), dict)
        else {}
    )
    if not (host := name(tags.get("agent_host")) or name(tags.get("router_ip"))):
        return "NO_HOST"
    if not isinstance(record.get("fields"), dict) or not record["fields"]:
        return "NO_FIELDS"
    port = name((tags.get("ifDescr") or "").split(",")[0])
    return SimpleNamespace(
        category="DEVICE" if category == "SNMP" else category,
        host=host,
        entity=f"{host}_{port}" if port else host,
        time=timestamp,
        fields=[
            (trim(key).upper(), trim(_as_text(value)))
            for key, value in record["fields"].items()
        ],
        payload=payload,
        **details,
    )


def merged(samples, interval):
    """Return the numeric mean per (category, entity, field, slot), falling back to the latest string value."""
    values_by_key = group_by_key(
        (
            (sample.category, sample.entity, field, floor_time(sample.time, interval)),
            (sample.time, text),
        )
        for sample in samples
        for field, text in sample.fields
        if not blank(text)
    )
    means = {
        key: mean(number(text) for _, text in values)
        for key, values in values_by_key.items()
    }
    return {
        key: max(values_by_key[key])[1] if value is None else value
        for key, value in means.items()
    }


def parse_folder_slot(path):
    folders = path.split("/")[-3:-1]
    return (
        parse_compact_timestamp("".join(folders))
        if list(map(len, folders)) == [8, 4]
        else None
    )


def entries(file):
    """Return (name, content) for each archive member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file.content))
        members = [
            (info.filename, archive.read(info))
            for info in archive.infolist()
            if "MACOSX" not in info.filename
        ]
        return [
            (
                filename,
                gzip.decompress(content) if filename.endswith(".gz") else content,
            )
            for filename, content in members
        ]
    except (zipfile.BadZipFile, OSError, EOFError, zlib.error):
        return None


def filter_archives(files):
    return [file for file in files if file.file_path.endswith(".zip")]


def archive_samples(files):
    for file in filter_archives(files):
        for _, content in entries(file) or ():
            for line in content.decode(errors="replace").split("\n"):
                if not isinstance(
                    sample := parse_poll(
                        line, folder=parse_folder_slot(file.file_path)
                    ),
                    str,
                ):
                    yield sample


def _read_csv_exports(files, vendor, separator):
    for file in files:
        if file.vendor == vendor and file.file_path.endswith(".csv"):
            if rows := list(
                csv.reader(
                    io.StringIO(file.content.decode(), newline=""), delimiter=separator
                )
            ):
                yield file, rows[0], rows[1:]


def pipe_samples(files):
    for _, _, rows in _read_csv_exports(files, "MAPLE", "|"):
        for values in (row for row in rows if len(row) > 8):
            port = values[6].rsplit("-", 1)[0] if "OM-" in values[6] else values[6]
            field, node, port = (
                name(re.sub("[()]", "", text)) for text in (values[2], values[5], port)
            )
            timestamp = parse_compact_timestamp(values[7], (12, 14))
            if field and node and port and timestamp and number(values[8]) is not None:
                yield SimpleNamespace(
                    category="ODU OTU PERFORMANCE",
                    entity=f"{node}_{port}",
                    time=timestamp,
                    fields=[(field, values[8])],
                )


def _parse_end_time(text):
    try:
        return parse_compact_timestamp(text, (14,)) or datetime.strptime(
            text, "%a %b %d %H:%M:%S UTC %Y"
        )
    except ValueError:
        return None


def wide_samples(files):
    required_columns = ("Node IP", "Object Name", "End Time")
    for file, header, rows in _read_csv_exports(files, "ROWAN", ","):
        if not set(required_columns) <= set(header):
            continue
        node_idx, object_idx, end_time_idx = map(header.index, required_columns)
        category_match = re.search(
            r"PMReport_(.*?)(_\d\d){2}_\d{4}(_\d\d){3}", file.file_path.split("/")[-1]
        )
        for values in (row for row in rows if len(row) >= len(header)):
            if (
                name(values[node_idx])
                and name(values[object_idx])
                and _parse_end_time(values[end_time_idx])
            ):
                yield SimpleNamespace(
                    category=category_match[1].upper() if category_match else "N/A",
                    entity=f"{name(values[node_idx])}_{name(values[object_idx])}",
                    time=_parse_end_time(values[end_time_idx]),
                    fields=[
                        (trim(header[idx]).upper(), values[idx])
                        for idx in range(end_time_idx + 1, len(header))
                        if number(values[idx]) is not None
                    ],
                )
