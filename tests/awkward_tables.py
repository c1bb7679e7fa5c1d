"""Synthetic input tables for a small network with a high proportion of edge cases and malformed rows.

Values are drawn from small pools so that ties, duplicates and key collisions are common. Timestamps
fall around the dates that the jobs process by default.
"""

import gzip
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywire.sources.schemas import ALARM_KEY, SCHEMAS, SCOPE_KEY

BLANKS = (None, "", "  ", "-", " Null ")
INVALID_NUMBERS = (
    *BLANKS,
    "n/a",
    "NaN",
    "Infinity",
    "1,5",
    "1d",
    "0x10",
    "1e999",
    "7\n",
    "\t7",
    "٣",
    "+",
    ".",
)
EDGE_CASE_NUMBERS = (
    " 12 ",
    "+3",
    "-4.5",
    "1e2",
    ".5",
    "5.",
    "0",
    "-0.0",
    "80.00005",
    "80.00004",
    "007",
)
VENDORS = ("BIRCH", "BIRCH", "BIRCH", "CEDAR", "Öak/x=%1", "")
HOSTS = ("r1", "r2", "r3", "straße", "7", "nowhere")
PORTS = ("p1", "p2", "OM-1", "1")
REGIONS = ("Norvask", " norvask", "Ostrell", "sudmére", "Vestorn")
POLL_START = datetime(2025, 1, 5, 23)
LAKE_START = datetime(2024, 12, 29, 23)
STORE_NOON = datetime(2024, 12, 20, 12)

COUNTERS = (
    ("101", "Interface", "In", 1, "SUM", "SUM", True, False, None),
    ("104", "INTERFACE", "errors", 2, "sum", "Max", True, None, []),
    ("105", "INTERFACE", "drops", 3, "MIN", "COUNT", None, False, None),
    ("107", "INTERFACE", "up", 4, "median", None, False, False, None),
    (
        "108",
        "INTERFACE",
        "delay",
        5,
        "exclude_zero_avg",
        "EXCLUDE_ZERO_AVG",
        False,
        False,
        None,
    ),
    ("109", "INTERFACE", "state", 6, None, None, True, True, None),
    ("110", "INTERFACE", "delay", 5, "COUNT", "SUM", False, False, None),
    ("111", "INTERFACE", "in", 7, "COUNT", "MIN", True, False, None),
    ("201", "DEVICE", "drops", 1, "AVG", "AVG", False, False, None),
    ("202", "DEVICE", "in", 14, "MAX", "SUM", True, False, None),
    ("2'0\\3", "DEVICE", "up", 2, "MAX", "MAX", False, False, None),
    ("204", None, None, None, None, None, None, None, None),
    ("205", "DEVICE", "delay", 0, "SUM", "SUM", False, False, None),
    (
        "303",
        "QUEUE",
        "drops",
        3,
        "SUM",
        "SUM",
        False,
        False,
        [(None, "voice"), (1, None)],
    ),
    ("311", "QUEUE", "drops", 3, "SUM", "SUM", False, False, [(1, "voice")]),
    (
        "312",
        "QUEUE",
        "up",
        4,
        "SUM",
        "SUM",
        False,
        False,
        [(1, "voice, video"), (2, "All - Individual")],
    ),
    ("313", "QUEUE", "up", 4, "SUM", "SUM", False, False, [(13, "voice")]),
    ("401", "ODU OTU PERFORMANCE", "ESNE", 1, "SUM", "SUM", False, False, None),
    ("404", "odu otu performance", "fec", 2, "SUM", "SUM", True, False, None),
    ("501", "CellLoad", "TRIES", 1, "EXCLUDE_ZERO_AVG", "SUM", False, False, None),
)

FORMULAS = {
    "1001": "(CK101)*8",
    "1003": "(KPI#1001)+NVL(CK104,-2^2)",
    "1004": "MAX(CK105,CK107,3)-MIN(CK108,CK110)",
    "1005": "{CK104}\\/{CK105}",
    "1006": "IF(CK107>1.03 || CK108=0 && CK110!=1,CK107,2^-1)",
    "1020": "CK105/#$CAP$#",
    "1021": 'IF(EQUALS(#M2#,"gold"),1,CK999)*LEN(NVL(#M1#,"it\'s ${none}"))',
    "1022": "HEXTODEC(LEFT(#M3#,2))+HEXTODEC(RIGHT(DECTOHEX(CK110),1))",
    "1023": "FLOOR(CK105/7.3)+CEILING(-CK105/7.3)+ROUND(CK110/8,2)+ROUND(CK105*7,-1)",
    "1024": "NVL(10^(CK105*400),-1)+NVL(#M1#+1,2)",
    "1030": "(KPI#1001)-(KPI#1001).TimeShift(1)",
    "1031": "NVL((KPI#1030).TimeShift(2),0)+NVL((KPI#1003).TimeShift(96),0.5)",
    "1032": "NVL(KPI#1030,7)",
    "2001": "CK201+NVL(CK202,0)+NVL(CK109,0)",
    "3001": "100*NVL(CK311,0)/CK303",
    "3002": "NVL(CK313,CK312)",
    "4001": "CK401+NVL(CK404,0)",
    "5001": "CK501",
    "G1": "KPI#1003*2",
    "9001": "NVL(KPI#9002,1)",
    "9002": "NVL(KPI#9001,1)",
    "9003": "NVL(KPI#9001,KPI#G1)",
    "9004": "KPI#7777",
    "9005": "((KPI#1001)*/CK8",
    "9006": None,
    "9007": "CK101",
    "9008": "NVL(KPI#9007,3)*CK105",
}

THRESHOLD_EXPRESSIONS = (
    "IF(((KPI#1004)) > 80, 1, 0)",
    "IF(((KPI#1004)) < 50 || ((COUNTER#105)) >= 3 && ((KPI#1001)) != 0, 1, 0)",
    "IF(((COUNTER#105)) > 2.1, 1, 0)",
    "NVL(((KPI#1005)), 0) < 3.1",
    "IF(((KPI#1001)) > 1.1, 2, 1)",
)
TREND_EXPRESSIONS = (
    "IF(((KPI#1004))+ 12.5%, 1, 0)",
    "IF(((KPI#1005))+/- 0% && ((KPI#1004))- 0%, 1, 0)",
    "IF(((KPI#7777))+ 1% || ((COUNTER#105))+/- 50%, 1, 0)",
)
INVALID_EXPRESSIONS = (None, "", "IF(((KPI#1004)) >, 1, 0")
CONDITIONS = (
    "> 3",
    ">=85",
    "< 50",
    "<= 0",
    "= 0",
    "== 90",
    "!= 0",
    "Between#1to9",
    "Between# -5 to 85",
    "~ 5",
    None,
)


def write_table(output_dir, name, rows):
    """Write dict rows to Parquet using the table's declared schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
    )


def build_zip(members):
    """Return the bytes of a ZIP archive built from (name, content) pairs."""
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def write_edge_case_tables(output_dir, seed):
    """Write all input tables to the output directory and return its path."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        write_table(output_dir, name, getattr(generator, name)())
    return output_dir


class _TableGenerator(random.Random):
    """Seeded row generator with one method per input table."""

    def __init__(self, seed):
        super().__init__(seed)
        self.seed_value = seed
        levels = ("INTERFACE_COMMON_IP", "L2_COMMON_IP", "L0")
        frequencies = (
            "15 MIN",
            "15 MIN",
            "PERHOUR",
            "PERHOUR",
            "PERDAY",
            "5 MIN",
            "WEEKLY",
            "",
        )
        scopes = (
            ("TRANSPORT", self.choice(VENDORS), "COMMON", self.choice(levels), freq)
            for freq in frequencies
        )
        self.scopes = [
            dict(zip(SCOPE_KEY, scope, strict=True)) for scope in dict.fromkeys(scopes)
        ]

    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def spelled(self, text):
        return self.mostly(
            self.choice((text, text, text.upper(), f" {text} ")), *BLANKS, share=0.06
        )

    def cell(self):
        return self.mostly(
            str(self.choice((0, 0, 1, 2, 3, 7.25, 40, 85, 90))),
            *INVALID_NUMBERS,
            *EDGE_CASE_NUMBERS,
            share=0.25,
        )

    def time(self, start, minutes, step=1):
        return start + timedelta(minutes=step * self.randrange(minutes // step))

    def counter_catalog(self):
        columns = StructType.fromDDL(SCHEMAS["counter_catalog"]).names
        return [dict(zip(columns, counter, strict=True)) for counter in COUNTERS]

    def kpi_formulas(self):
        for code, formula in FORMULAS.items():
            yield {
                "kpi_code": code,
                "kpi_name": self.mostly(f"Figure {code}", None, share=0.3),
                "formula": formula,
                "generic_codes": self.mostly(
                    self.choices(("G1", "G2", " G1", "null", None), k=3), None, []
                ),
                "deleted": code == "9007" or self.choice((False, None)),
            }

    def network_elements(self):
        names = [
            *HOSTS[:-1],
            *(f"{host}_{port}" for host in HOSTS[:-1] for port in PORTS),
        ]
        attributes = "M1@ring-1|M1@a@b|M1@ |M2@gold|M2@gold|M2@Gold|M3@fF|M3@zz|CAP@ 8|CAP|@".split(
            "|"
        )
        num_hubs = 30
        for element_id in range(num_hubs + 2 * len(names)):
            is_hub = element_id < num_hubs
            name = names[element_id % len(names)]
            default_type = "HUB" if is_hub else "INTERFACE" if "_" in name else "ROUTER"
            parent_id = (
                self.mostly(element_id - 1, element_id + 2, element_id)
                if is_hub
                else self.randrange(element_id)
            )
            yield {
                "element_id": element_id,
                "parent_id": self.mostly(parent_id, None, 999, share=0.05),
                "ne_id": self.spelled(f"n{element_id % 9}"),
                "pm_ems_id": self.spelled(
                    self.mostly(f"hub{element_id}", name) if is_hub else name
                ),
                "ne_name": self.spelled(f"Node {element_id}"),
                "ne_type": self.mostly(
                    default_type, "hub", "L1_x", "_x", "ROUTER", None, share=0.2
                ),
                "ne_status": self.spelled("onair"),
                "band": self.spelled(self.choice(("b7", "b20"))),
                "domain": self.spelled(self.choice(("RAN", "TRANSPORT"))),
                "vendor": self.mostly(self.choice(VENDORS), None, share=0.05),
                "technology": self.spelled("common"),
                "l1": self.spelled(self.choice(REGIONS)),
                **{
                    area: self.spelled(self.choice(("north", "south")))
                    for area in ("l2", "l3", "l4")
                },
                "zone_name": self.spelled(self.choice(("metro", "rural", "sea"))),
                "latitude": self.mostly(self.uniform(-90, 90), None),
                "longitude": self.uniform(-180, 180),
                "attributes": self.mostly(
                    "##".join(self.choices(attributes, k=7)), None, ""
                ),
                "created_at": self.mostly(
                    self.time(LAKE_START - timedelta(days=3), 8 * 1440), None
                ),
                "deleted": self.mostly(False, True, True, None, share=0.25),
            }

    def element_history(self):
        """Generate history rows with a separate RNG so that the other tables are unaffected."""
        rng = _TableGenerator(self.seed_value + 1)
        rows = [row for _ in range(4) for row in rng.network_elements()]
        for change_id, row in enumerate(rng.sample(rows, len(rows))):
            changed_at = rng.mostly(
                rng.time(LAKE_START - timedelta(hours=47), 6 * 1440, 720),
                None,
                share=0.3,
            )
            yield from [
                row | {"change_id": change_id, "changed_at": changed_at}
            ] * rng.mostly(1, 2)

    def payload(self, timestamp):
        seconds = int(timestamp.replace(tzinfo=UTC).timestamp())
        cumulative = (seconds % 100_000) // 60
        fields = {
            "in": self.mostly(cumulative, 0, "n/a"),
            "Errors": cumulative // 20,
            " errors": str(cumulative // 20),
        }
        fields |= {
            name: self.cell()
            for name in self.sample(("drops", "up", "delay", "unknown", ""), 3)
        }
        fields["state"] = self.choice(("up", " down", "Ünknown", 1, True, None))
        tags = {
            self.choice(("agent_host", "router_ip")): self.spelled(self.choice(HOSTS))
        }
        name = self.choice(("interface", "interface", "interface", "snmp", "queue"))
        if self.mostly(name != "snmp", True, False):
            tags["ifDescr"] = self.spelled(
                self.choice(("p1", "p1, uplink", "p2", ",x"))
            )
        invalid_timestamps = (
            None,
            str(seconds),
            float(seconds),
            seconds * 1000,
            -1,
            10**30,
        )
        record = {
            "name": self.spelled(name),
            "tags": self.mostly(tags, None, [], "r1", share=0.03),
            "fields": self.mostly(
                fields, None, {}, [1], "", {"unknown": 1}, share=0.05
            ),
            "timestamp": self.mostly(seconds, *invalid_timestamps, share=0.05),
        }
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        malformed = (None, "", " ", "\t", "null", text[:-9], f"{text} x")
        malformed += (text * 2, f"{text},{text}", f"[{text}]", repr(record))
        return self.mostly(
            self.mostly(text, f" {text}\r\n", share=0.05), *malformed, share=0.08
        )

    def counter_messages(self):
        for offset in range(0, 4000, 2):
            timestamp = self.time(POLL_START, 100)
            record = {
                "topic": self.choice(("pm.a", "pm b/ü%~")),
                "partition_no": self.randrange(3),
            }
            record["payload"] = self.payload(timestamp)
            record["arrived_at"] = timestamp + timedelta(
                minutes=self.mostly(0, -20, 40, 70)
            )
            yield from (
                record | {"offset_no": offset + i} for i in range(self.mostly(1, 2))
            )

    def archive(self, timestamp):
        def generate_jsonl():
            payloads = (
                self.payload(self.time(timestamp - timedelta(minutes=10), 25)) or ""
                for _ in range(25)
            )
            return self.choice(("\n", "\r\n")).join(payloads).encode()

        gzip_content = self.mostly(
            gzip.compress(generate_jsonl(), mtime=0), b"not gzip", share=0.1
        )
        members = [("a=b=R1.x.json", generate_jsonl()), ("d=r2.gz", gzip_content)]
        members += [("__MACOSX/a.gz", b"x"), ("a.b=c/", b""), ("=.", b"")]
        content = build_zip(self.sample(members, 4))
        return self.mostly(content, b"", content[:-30], build_zip([]))

    def export(self, delimiter, header, data_rows):
        def format_cell(cell):
            should_quote = self.random() < 0.1 or any(
                char in (cell or "") for char in f'{delimiter}"\n'
            )
            return (
                '"' + (cell or "").replace('"', '""') + '"'
                if should_quote
                else cell or ""
            )

        rows = [
            header,
            *(self.mostly(row, row[:-1], [*row, "9"], []) for row in data_rows),
        ]
        text = self.choice(("\n", "\r\n")).join(
            delimiter.join(map(format_cell, row)) for row in rows
        )
        return self.mostly(text, "", delimiter.join(header), share=0.1).encode()

    def pipe_export(self, timestamp):
        def generate_row():
            field = self.choice(("ES(NE)", "fec", "(Fec) ", "other", "()"))
            node = self.spelled(self.choice(("(r1)", "r2")))
            port = self.spelled(self.choice(("p1", "OM-1-C", "(OM-1-2)")))
            time_str = self.mostly(
                f"{timestamp:%Y%m%d%H%M}" + self.choice(("", "59")),
                "pending",
                "202502300000",
                "2025010523",
            )
            return ["1", 'a|"b"', field, "s", "R", node, port, time_str, self.cell()]

        return self.export("|", list("abcdefghi"), [generate_row() for _ in range(20)])

    def wide_export(self, timestamp):
        def generate_cell(column):
            end_times = (
                f"{timestamp:%Y%m%d%H%M%S}",
                f"{timestamp:%a %b %d %H:%M:%S UTC %Y}",
            )
            keys = {
                "Node IP": self.spelled("7"),
                "Object Name": self.spelled(self.choice(PORTS)),
                "Site": "a, b",
            }
            return (
                keys | {"End Time": self.mostly(self.choice(end_times), "unknown", "")}
            ).get(column, self.cell())

        key_columns = self.sample(("Node IP", "Object Name", "Site"), self.mostly(3, 2))
        header = [
            *key_columns,
            "End Time",
            *self.sample(("Tries", " tries ", "Users, active", "Load"), 3),
        ]
        return self.export(
            ",", header, [list(map(generate_cell, header)) for _ in range(10)]
        )

    def landing_files(self):
        formats = (
            ("BIRCH", "polls.zip", self.archive),
            ("MAPLE", "optical.csv", self.pipe_export),
            (
                "ROWAN",
                "PMReport_CellLoad_05_01_2025_23_00_00_01_02_2025_00_00_00.csv",
                self.wide_export,
            ),
        )
        for file_no, (vendor, name, generate_content) in product(range(25), formats):
            timestamp = self.time(POLL_START, 90, 15)
            prefix = self.mostly(
                f"raw/{vendor}/{timestamp:%Y%m%d/%H%M}/",
                "",
                "raw/x/20251301/0000/",
                "20250105/2307/",
            )
            yield {
                "file_path": f"{prefix}{file_no}-{vendor}-"
                + self.mostly(name, f"{name}.tmp", name.upper(), name[-8:]),
                "vendor": self.mostly(vendor, "CEDAR", share=0.1),
                "modified_at": self.time(timestamp, 9),
                "content": generate_content(timestamp),
            }

    def counter_lake(self):
        for _ in range(2500):
            frequency = self.choice(
                ("15 MIN", "15 MIN", "15 MIN", "15 MIN", "5 MIN", "15 min")
            )
            slot_ts = self.time(
                LAKE_START, 90, 5 if frequency == "5 MIN" else 15
            ) + timedelta(days=self.randrange(3))
            host = self.choice(HOSTS)
            category = self.choice(
                ("interface", "interface", "device", "queue", "handover")
            )
            row = {f"c{i}": self.cell() for i in range(1, self.randrange(1, 14))}
            if category == "queue":
                row["c1"] = self.choice(("voice", "Voice", "video", " video", None))
            if category == "handover":
                eci = self.choice(
                    ("1793", "0001793", "1234567890", "", "5x/ECI-", "9ECI-256")
                )
                paths = (
                    f"SITE=1,CELL=2,CELL=,NEIGHBOUR=PLMN-PLMN/ECI-{eci}",
                    f"SITE-a-b/CELL-/ECI-{eci}",
                )
                row["c1"] = self.spelled(self.choice(paths))
            row |= {
                "interface_name": self.spelled(
                    host if category == "device" else f"{host}_{self.choice(PORTS[:2])}"
                ),
                "host": self.spelled(host),
                "vendor": self.choice(VENDORS),
                "category": self.spelled(category),
                "frequency": frequency,
                "slot_key": self.mostly(
                    f"{slot_ts:%Y%m%d%H%M}",
                    None,
                    "0000",
                    "202502301800",
                    "202412302400",
                    share=0.04,
                ),
                "ptime": self.mostly(f"{slot_ts:%Y%m%d%H%M}", "202501090000"),
            }
            yield from [row] * self.mostly(1, 2)

    def kpi_store(self):
        metadata_keys = ("NEID", "ENTITY_ID", "NAM", "ENTITY_NAME", "DL2", "DL3", "DL4")
        for scope, node in product(self.scopes, ("n1", "N1", "n2", "n3", "n4", " ")):
            interval = timedelta(
                minutes={"PERHOUR": 60, "PERDAY": 1440, "5 MIN": 5}.get(
                    scope["frequency"], 15
                )
            )
            has_stable_baseline = self.random() < 0.3
            for step in self.sample(range(-60, 15), 65):
                values = {
                    code: self.cell()
                    for code in self.sample(
                        ("1001", "1004", "1005", "1006", "105", "5003"), 5
                    )
                }
                if has_stable_baseline and step < 0:
                    values |= {"1006": self.choice(("1", "2")), "105": "0.1"}
                metadata = {key: self.spelled(f"{key} é") for key in metadata_keys}
                metadata["DL1"] = self.spelled(self.choice(REGIONS))
                jitter = timedelta(seconds=self.mostly(0, 7, share=0.1))
                yield scope | {
                    "nodename": node,
                    "slot_ts": STORE_NOON
                    + timedelta(hours=12)
                    + step * interval
                    + jitter,
                    "networktype": self.spelled("IP"),
                    "kpijson": self.mostly(values, None, {}, {"1004": "-"}, share=0.08),
                    "metajson": self.mostly(metadata, None, {}),
                }

    def configuration(self, settings):
        text = json.dumps(
            {key: value for key, value in settings.items() if self.random() > 0.04}
        ).replace('"', "'")
        return self.mostly(
            self.choice((text, f'"{text}"')), None, text[:-3], share=0.06
        )

    def alert_rules(self):
        def generate_count():
            return self.mostly(str(self.randint(1, 4)), 2, "", "0", "-1", "2.5", "many")

        for rule_no in range(60):
            scope = self.choice(self.scopes)
            rule_type = ("static", "trend", "static", "lake", "area")[rule_no % 5]
            expressions = (
                TREND_EXPRESSIONS if rule_type == "trend" else THRESHOLD_EXPRESSIONS
            )
            settings = {
                "frequency": [scope["frequency"].title(), "PERDAY"],
                "mo": [
                    "All - Individual" if rule_type == "lake" else "all - aggregated"
                ],
                "geography_l1": ["custom"] if rule_type == "area" else [],
                "cells": [*self.choices(HOSTS, k=3), "R1", "x" * self.choice((1, 600))],
                "ruleType": "percentage" if rule_type == "trend" else "Static",
                "priority": self.choice(("Emergency", "minor")),
                "closureexpression": self.mostly(
                    self.choice(expressions), *INVALID_EXPRESSIONS
                ),
                "Consistency": {
                    "Instances": generate_count(),
                    "outOfLast": generate_count(),
                },
                "closureConsistency": {
                    "closureInstances": generate_count(),
                    "closureoutOfLast": generate_count(),
                },
                **{
                    f"{phase}BufferWindow": generate_count()
                    for phase in ("start", "closure")
                },
                **{
                    f"{phase}BufferFunction": self.choice(("sum", "Min", "MAX", "x"))
                    for phase in ("start", "closure")
                },
            }
            entry = (
                f"AC{rule_no}",
                self.choice(("emergency", None)),
                self.spelled("outage"),
                self.mostly(True, None),
            )
            yield scope | {
                "alert_id": f"PA-{rule_no}",
                "datalevel": (
                    self.choice(("INTERFACE_IP", "ROUTER"))
                    if rule_type == "lake"
                    else scope["datalevel"]
                ),
                "vendor": self.mostly(scope["vendor"], None, share=0.05),
                "expression": self.mostly(
                    self.choice(expressions), *INVALID_EXPRESSIONS, share=0.1
                ),
                "configuration": self.configuration(settings),
                "library": self.mostly(entry, None, share=0.05),
                "deleted": self.mostly(False, True, None),
            }

    def report_entry(self):
        def generate_colour_rule():
            colours = ("#D03030", "#30A050", "#E8A020", None)
            ranges = [
                {
                    "inputFrom": "1",
                    "inputTo": self.cell(),
                    "selectedHexColor": self.choice(colours),
                }
            ] * 2
            operator = self.choice(
                (
                    "equals",
                    "notEquals",
                    "gt",
                    "gte",
                    "lt",
                    "lte",
                    "inRange",
                    "like",
                    ">",
                    None,
                )
            )
            threshold = self.cell()
            colour = self.choice(colours)
            return {
                "selectedCondition": operator,
                "inputFilter": threshold,
                "inputRange": ranges,
                "selectedHexColor": colour,
            }

        return {
            "kpicode": self.choice(("1001", "1004", "1004", "105", "1005")),
            "kpiName": self.choice((" Load ", "", None)),
            "headerName": self.choice(("a, `b`.c", "DATE", " ", None)),
            "kpigroup": self.choice(("Load", " Load", "Quality", "", None)),
            "Threshold": self.choice((True, True, False, None)),
            "threshold_conditions": self.choice(CONDITIONS),
            "logical_conditions": self.choice(("OR", "or", "AND", None)),
            "colorInputRangeConfig": self.mostly(
                [generate_colour_rule() for _ in range(3)], None
            ),
        }

    def report_configs(self):
        for report_id in range(20):
            scope = self.choice(self.scopes)
            start_time = self.time(STORE_NOON, 600, 15)
            settings = {
                "frequency": [scope["frequency"].lower()],
                "fromDate": self.mostly(
                    f"{start_time:%Y-%m-%d %H:%M}", "soon", share=0.05
                ),
                "toDate": f"{start_time + timedelta(hours=self.mostly(8, -1, 80)):%Y-%m-%d %H:%M}",
                "geography_l1": self.choice(([], ["NORVASK", "Sudmére"])),
                "kpi": [self.report_entry() for _ in range(self.randrange(5))],
            }
            report_type = ("METRIC", "TREND", "EXCEPTION", "EXCEPTION", "metric")[
                report_id % 5
            ]
            report = {"report_id": report_id - 1, "report_type": report_type}
            yield scope | report | {"configuration": self.configuration(settings)}

    def alarm_key(self):
        rule_id = self.choice(("PA-0", "PA-2", "PA-5", "PA-7", "PA-10", None))
        node = self.choice(("n1", "n2", None))
        vendor = self.choice(("BIRCH", "BIRCH", "", None))
        return dict(
            zip(
                ALARM_KEY,
                (rule_id, "AC", None, node, "Node", "TRANSPORT", vendor, "COMMON"),
                strict=True,
            )
        )

    def alarms(self):
        for alarm_id in range(100):
            open_time = self.time(STORE_NOON, 600, 30)
            yield self.alarm_key() | {
                "alarm_id": alarm_id * 3,
                "open_time": self.mostly(open_time, None),
                "change_time": self.mostly(
                    open_time, None, open_time + timedelta(hours=1), share=0.4
                ),
                "closure_time": self.mostly(None, open_time),
                "alarm_status": self.mostly("OPEN", "CLOSED", "open", None, share=0.35),
                "severity": self.choice(("MAJOR", None)),
                "occurrence": self.choice((1, 5, None)),
                "sender_name": self.mostly("PERFORMANCE_ALERT", "TRAP", None),
                "additional_detail": self.choice(("old", None)),
            }

    def alarm_messages(self):
        for message_id in self.sample(range(5000), 500):
            message = self.alarm_key() | {
                "message_id": message_id,
                "event_time": self.mostly(
                    self.time(STORE_NOON, 600, 30), None, share=0.05
                ),
                "received_at": STORE_NOON
                + timedelta(seconds=self.randrange(0, 2400, 30)),
                "severity": self.choice(
                    ("MAJOR", "minor", "cleared", "CLEARED", " cleared", None)
                ),
                "sender_host": self.spelled(self.choice((*HOSTS, "r1", "r1"))),
                "additional_detail": self.mostly(
                    f"Observed={message_id}, Limit=high", None, "link down"
                ),
            }
            yield from [message] * self.mostly(1, 3)

    def processing_audit(self):
        levels = (
            "FIVEMIN",
            "QUARTERLY",
            "QUARTERLY",
            "HOURLY",
            "DAILY",
            "WEEKLY",
            "MONTHLY",
            "YEARLY",
            "hourly",
        )
        feeds = product(("RAN", "TRANSPORT"), ("BIRCH", "MAPLE"), levels)
        slots = dict.fromkeys(
            (*feed, self.time(POLL_START, 90, 15)) for feed in feeds for _ in range(2)
        )
        for audit_id, (domain, vendor, level, audit_time) in enumerate(slots):
            feed = {
                "domain": domain,
                "vendor": vendor,
                "technology": "",
                "data_level": level,
            }
            state = {
                "raw_file_count": self.choice((0, 4, None)),
                "processed": self.choice((True, False, None)),
            }
            yield {"audit_id": audit_id, "audit_time": audit_time} | feed | state
