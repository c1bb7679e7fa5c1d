"""Integration tests for chained jobs, using a synthetic network small enough to compute expected values by hand."""

import json
from datetime import date, datetime, timedelta

import pytest

from tallywire.cli import discover_jobs
from tallywire.plans.outputs import override_with_outputs
from tallywire.sinks.lake import loaded_lake
from tallywire.sources import archives
from tallywire.sources.alarm_messages import decode_messages
from tallywire.sources.landing import read_landing_folder
from tallywire.sources.schemas import SCHEMAS
from tallywire.sources.tables import Tables
from tests.awkward_tables import write_table, build_zip
from tests.model import EXPECTED, raw
from tests.model.basics import EPOCH
from tests.support import assert_same_rows, list_data_files, table, collect_tuples

JOBS = discover_jobs()
NOON = datetime(2025, 3, 3, 12)
FEED = {"domain": "RAN", "vendor": "ROWAN", "technology": "LTE"}
ELEMENTS = [
    FEED
    | {
        "element_id": 1,
        "ne_id": "site",
        "ne_type": "SITE",
        "pm_ems_id": "s",
        "l1": "North",
    },
    FEED
    | {
        "element_id": 2,
        "ne_id": "cell",
        "ne_type": "CELL",
        "pm_ems_id": "s_c",
        "l1": "North",
        "parent_id": 1,
    },
]
SUM_COUNTER_DEFAULTS = {
    "category": "LOAD",
    "node_aggregation": "SUM",
    "time_aggregation": "SUM",
}
COUNTERS = [
    SUM_COUNTER_DEFAULTS
    | {"counter_id": "105", "counter_name": "drops", "sequence_no": 1},
    SUM_COUNTER_DEFAULTS
    | {
        "counter_id": "101",
        "counter_name": "octets",
        "sequence_no": 2,
        "is_delta": True,
    },
    SUM_COUNTER_DEFAULTS
    | {
        "counter_id": "109",
        "counter_name": "state",
        "sequence_no": 3,
        "is_attribute": True,
    },
]
FORMULAS = {"1": "2*CK105", "2": "CK101"}


def _at(minutes):
    return NOON + timedelta(minutes=minutes)


def _make_poll_payload(minutes, **fields):
    tags = {"agent_host": "s", "ifDescr": "c"}
    seconds = int((_at(minutes) - EPOCH).total_seconds())
    return json.dumps(
        {"name": "load", "tags": tags, "fields": fields, "timestamp": seconds}
    )


def _make_message_records(*payloads):
    return [
        {"offset_no": offset, "payload": payload, "arrived_at": _at(999)}
        for offset, payload in enumerate(payloads)
    ]


def _make_lake_row(minutes, value, frequency="15 MIN"):
    keys = dict.fromkeys(["slot_key", "ptime"], f"{_at(minutes):%Y%m%d%H%M}")
    return keys | {
        "interface_name": "s_c",
        "host": "s",
        "category": "LOAD",
        "frequency": frequency,
        "c1": str(value),
    }


def _formulas(formulas_by_code):
    return [
        {"kpi_code": code, "formula": formula}
        for code, formula in formulas_by_code.items()
    ]


def _make_rule(expression, **settings):
    configuration = json.dumps({"mo": ["Aggregated"], **settings}).replace('"', "'")
    rule = {
        "alert_id": "A",
        "datalevel": "CELL_LTE_MACRO",
        "library": {"enabled": True},
    }
    return FEED | rule | {"expression": expression, "configuration": configuration}


class Site:
    """Test harness with input tables and a shared output folder, so each job reads the output of earlier jobs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.out = folder / "out"
        self.write(**dict.fromkeys(SCHEMAS, ()))
        self.write(
            network_elements=ELEMENTS,
            counter_catalog=COUNTERS,
            kpi_formulas=_formulas(FORMULAS),
        )

    def write(self, **tables):
        for name, rows in tables.items():
            write_table(self.folder, name, rows)

    def run(self, job, *columns, frames=None, **options):
        inputs = override_with_outputs(
            Tables(self.spark, str(self.folder)), str(self.out)
        ).replacing(**frames or {})
        if job not in (
            "attribute_level_kpis",
            "lake_completeness",
            "defined_counter_table",
        ):
            options["out_dir"] = str(self.out)
        return sorted(
            collect_tuples(
                JOBS[job](self.spark, inputs, **options).selectExpr(*columns or ["1"])
            )
        )

    def damage(self, *slot_times):
        """Corrupt the ORC files in the given slot partitions so that any read of them fails."""
        for slot_time in slot_times:
            (path,) = self.out.rglob(f"slot_time={slot_time}/**/*.orc")
            path.write_text("not ORC")

    def messages(self):
        return [
            line
            for path in list_data_files(self.out / "outgoing")
            for line in path.read_text().splitlines()
        ]


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_counter_in_column_700_propagates_to_hourly_kpis_and_saved_report(spark, site):
    dates = {"fromDate": "2025-01-01 00:00", "toDate": "2026-01-01 00:00"}
    settings = str(dates | {"frequency": ["PERHOUR"], "kpi": [{"kpicode": "1"}]})
    report = {
        "report_id": 1,
        "report_type": "METRIC",
        "datalevel": "CELL_LTE_MACRO",
        "configuration": settings,
    }
    site.write(
        counter_catalog=[COUNTERS[0] | {"sequence_no": 700}],
        report_configs=[FEED | report],
    )
    site.write(
        counter_messages=_make_message_records(
            _make_poll_payload(0, drops=3), _make_poll_payload(15, drops=4)
        )
    )
    site.run("quarter_hour_lake_load")
    assert site.run("hourly_kpi_job", "hour_ts", "value") == [(NOON, 14)]
    report_rows = site.run(
        "metric_report", "nodename", "report_time", "kpi_values", utc_offset_minutes=60
    )
    assert report_rows == [("cell", "13:00", [14])]

    lake_df = loaded_lake(spark, str(site.out))
    lake_df.write.parquet(str(site.folder / "counter_lake.parquet"), mode="overwrite")
    counters_df = JOBS["defined_counter_table"](
        spark, str(site.folder), counter_ids=["105"]
    )
    assert sorted(collect_tuples(counters_df.select("ck105"))) == [(3,), (4,)]


def test_sum_of_400_counters_does_not_block_other_formulas_or_rules(site):
    long_sum = "+".join(["CK105"] * 400)
    site.write(
        counter_lake=[_make_lake_row(0, 2)],
        kpi_formulas=_formulas(FORMULAS | {"3": long_sum, "4": "1+"}),
    )
    site.write(
        alert_rules=[
            _make_rule(f"{long_sum} = 800"),
            _make_rule("(") | {"alert_id": "B"},
        ]
    )
    assert site.run("hourly_kpi_job", "kpi_code", "value") == [("1", 4), ("3", 800)]
    assert site.run("lake_to_store_alarms", "alert_id") == [("A",)]


def test_five_minute_load_handles_duplicates_resets_invalid_values_and_null_keys(
    spark, site
):
    arrivals = [
        (_make_poll_payload(0, octets=10, state="up"), _at(4.9)),
        (_make_poll_payload(5, octets=20, state="up"), _at(16)),
        (_make_poll_payload(5, octets=20, state="up"), _at(12.5)),
        (_make_poll_payload(6, octets=50, state="down"), None),
        (_make_poll_payload(7, octets="n/a", drops="-"), None),
        (_make_poll_payload(10, octets=5, drops=2), None),
        (_make_poll_payload(20, octets=7), _at(20)),
        (_make_poll_payload(25, octets="n/a", state=None), _at(25)),
        (None, None),
    ]
    site.write(
        counter_messages=[
            {"payload": payload, "arrived_at": arrived_at}
            for payload, arrived_at in arrivals
        ]
    )
    site.write(
        network_elements=[element | {"vendor": None} for element in ELEMENTS * 2]
    )
    loaded_rows = site.run(
        "five_minute_lake_load", "minute(slot_ts)", "counter_id", "differenced"
    )
    assert len(loaded_rows) == 7 and [row for row in loaded_rows if row[2]] == [
        (5, "101", True)
    ]
    lake_df = loaded_lake(spark, str(site.out))
    assert set(
        collect_tuples(lake_df.select("interface_name", "host", "vendor", "frequency"))
    ) == {("S_C", "S", None, "5 MIN")}
    assert sorted(
        collect_tuples(
            lake_df.selectExpr(
                "right(slot_key, 4)", "right(ptime, 4)", "c1", "c2", "c3"
            )
        )
    ) == [
        ("1200", "1200", None, "10.0", "up"),
        ("1205", "1210", None, "20.0", "down"),
        ("1210", "1210", "2.0", None, None),
        ("1220", "1220", None, "7.0", None),
        ("1225", "1225", None, "n/a", None),
    ]


def test_every_writer_stores_complete_lake_rows(spark, site):
    poll = _make_poll_payload(0, drops=3, state="up")
    landing_file = {
        "file_path": "raw/ROWAN/20250303/1200/a.zip",
        "content": build_zip([("a.json", poll)]),
    }
    site.write(
        counter_messages=_make_message_records(poll), landing_files=[landing_file]
    )
    for job in (
        "quarter_hour_lake_load",
        "quarter_hour_kpi_job",
        "archive_counter_load",
    ):
        site.run(job)
        assert collect_tuples(loaded_lake(spark, str(site.out)).select("c1", "c3")) == [
            ("3.0", "up")
        ]
    store_df = override_with_outputs(
        Tables(spark, str(site.folder)), str(site.out)
    ).read("kpi_store")
    expected = [
        (node, f"{level}_LTE_MACRO", {"1": "6.0"})
        for node, level in (("cell", "CELL"), ("site", "SITE"))
    ]
    expected += [
        ("NORTH", "L1_LTE_MACRO", {"1": "6.0"}),
        ("ALL", "L0_LTE_MACRO", {"1": "6.0"}),
    ]
    assert_same_rows(
        collect_tuples(store_df.select("nodename", "datalevel", "kpijson")), expected
    )


def test_hourly_job_includes_five_minute_rollups_and_wide_exports(site):
    peak_counter = COUNTERS[0] | {"counter_id": "106", "time_aggregation": "MAX"}
    export = b"Node IP,Object Name,End Time,drops,unknown\ns,c,20250303123000,1,9\n"
    file_path = "raw/ROWAN/20250303/1230/PMReport_load_03_03_2025_12_30_00.csv"
    site.write(
        counter_catalog=[*COUNTERS, peak_counter],
        kpi_formulas=_formulas({"sum": "CK105", "peak": "CK106"}),
    )
    site.write(
        counter_lake=[
            _make_lake_row(minutes, value, "5 MIN")
            for minutes, value in ((0, 2), (5, 7), (15, 4))
        ]
    )
    site.write(
        landing_files=[{"file_path": file_path, "vendor": "ROWAN", "content": export}]
    )
    site.run("lake_five_to_fifteen")
    site.run("wide_export_load")
    assert site.run("hourly_kpi_job", "kpi_code", "value") == [("peak", 7), ("sum", 14)]
    assert site.run("late_load_hourly_refresh", "counter_id", "value") == [
        ("105", 14),
        ("106", 7),
    ]


def test_landed_topic_read_prunes_partitions_and_includes_late_samples(site):
    site.write(
        counter_messages=_make_message_records(
            *(
                _make_poll_payload(minutes, octets=minutes**2)
                for minutes in (0, 15, 30, 45)
            )
        )
    )
    site.run("raw_landing_stream")
    site.damage("1200", "1245")
    loaded_rows = site.run(
        "quarter_hour_lake_load",
        "slot_ts",
        "num_value",
        start=str(_at(30)),
        end=str(_at(45)),
    )
    assert loaded_rows == [(_at(30), 900 - 225)]


def test_lake_read_prunes_partitions(site):
    site.write(
        counter_messages=_make_message_records(
            _make_poll_payload(0, drops=3), _make_poll_payload(60, drops=4)
        )
    )
    site.run("quarter_hour_lake_load")
    site.damage("1200")
    assert site.run("hourly_kpi_job", "value", start=str(_at(60))) == [(8,)]


def test_landing_run_reads_only_its_folder_and_late_file_retracts_value(spark, site):
    deliveries = {
        "1145": _make_poll_payload(-15, octets=10),
        "1200": _make_poll_payload(0, octets=25),
        "1400": _make_poll_payload(-15, octets=90),
    }
    for folder, poll in deliveries.items():
        (path := site.folder / "raw" / "ROWAN" / "20250303" / folder).mkdir(
            parents=True
        )
        (path / "a +%.zip").write_bytes(build_zip([("a.json", poll)]))
    files_df = read_landing_folder(spark, str(site.folder / "raw"))

    def run_slot(slot):
        return site.run(
            "landing_kpi_run",
            "frequency",
            "value",
            frames={"landing_files": files_df},
            slot=slot,
        )

    assert run_slot("2025-03-03 12:00") == []
    # Delete the file so that any later attempt to read it fails.
    (site.folder / "raw" / "ROWAN" / "20250303" / "1200" / "a +%.zip").unlink()
    assert (
        run_slot("2025-03-03 11:45")
        == run_slot("2025-03-03 11:45")
        == [("PERDAY", 15), ("PERHOUR", 15)]
    )
    assert run_slot("2025-03-03 14:00") == site.run("daily_kpi_job") == []


def test_archive_is_decompressed_once_unless_it_exceeds_buffer_limit(monkeypatch):
    open_calls = []
    open_entries = archives._open_entries
    monkeypatch.setattr(
        archives,
        "_open_entries",
        lambda archive: open_calls.append(1) or open_entries(archive),
    )
    for buffer_limit, expected_total_opens in ((100, 1), (3, 3)):
        monkeypatch.setattr(archives, "HELD_BYTES", buffer_limit)
        entry_count, blocks = archives._unpack_archive(
            build_zip([("a", "1\n"), ("b", "2\n")])
        )
        assert (entry_count, list(blocks), len(open_calls)) == (
            2,
            [b"1\n", b"2\n"],
            expected_total_opens,
        )


def test_cell_counter_rule_fires_per_slot_using_history_and_sends_once(site):
    rule = _make_rule(
        "IF(((COUNTER#105)) > 0, 1, 0)",
        Consistency={"Instances": "2", "outOfLast": "2"},
    )
    site.write(
        counter_lake=[
            _make_lake_row(0, 1),
            _make_lake_row(15, 5),
            _make_lake_row(30, 0),
        ],
        alert_rules=[rule],
    )
    for minutes, expected in (
        (0, []),
        (15, [("cell", _at(15))]),
        (15, [("cell", _at(15))]),
        (30, []),
    ):
        assert (
            site.run(
                "lake_to_store_alarms", "nodename", "open_time", slot=str(_at(minutes))
            )
            == expected
        )
    assert [json.loads(line)["entity_id"] for line in site.messages()] == ["cell"]


def test_alarm_is_raised_upserted_and_closed_by_sweep(spark, site):
    rule = _make_rule("KPI#1 > 5", closureexpression="KPI#1 < 1")
    site.write(
        counter_lake=[
            _make_lake_row(0, 4),
            _make_lake_row(15, 1),
            _make_lake_row(30, 0),
        ],
        alert_rules=[rule],
    )
    site.run("lake_to_store_alarms")
    messages_df = decode_messages(
        table(spark, "counter_messages", *_make_message_records(*site.messages()))
    )
    assert site.run(
        "alarm_upsert", "action", frames={"alarm_messages": messages_df}
    ) == [("INSERTED",)]
    assert site.run("alarm_close_sweep", "entity_id", "closure_time") == [
        ("cell", _at(30))
    ]


def test_network_wide_outage_counts_as_missing_slots(site):
    site.write(
        counter_lake=[
            _make_lake_row(0, 1),
            _make_lake_row(135, 1) | {"ptime": "202503031500"},
        ]
    )
    columns = ("period_start", "received_slots", "delayed_slots", "missing_slots")
    assert site.run("lake_completeness", *columns) == [
        (NOON, 1, 0, 3),
        (_at(60), 0, 0, 4),
        (_at(120), 0, 1, 3),
    ]
    daily_rows = site.run(
        "lake_completeness", *columns, job_type="DAILY", end="2025-03-05"
    )
    assert daily_rows == [(_at(-720), 1, 1, 94), (_at(720), 0, 0, 96)]


def test_mid_hour_start_includes_the_full_hour(site):
    site.write(counter_lake=[_make_lake_row(0, 1), _make_lake_row(45, 2)])
    site.write(network_elements=[ELEMENTS[1] | {"attributes": "M1@r"}])
    assert site.run("attribute_level_kpis", "node", "value", start=str(_at(30))) == [
        ("r", 6)
    ]


def test_time_shift_is_computed_for_first_report_slot(site):
    shift_formulas = {
        "change": "KPI#1-(KPI#1).TimeShift(1)",
        "earlier": "(KPI#change).TimeShift(2)",
    }
    site.write(
        counter_lake=[
            _make_lake_row(0, 1),
            _make_lake_row(15, 5),
            _make_lake_row(45, 2),
        ]
    )
    site.write(kpi_formulas=_formulas(FORMULAS | shift_formulas))
    options = {
        "kpi_codes": list(shift_formulas),
        "rule": "KPI#earlier > COUNTER#105",
        "start": str(_at(45)),
    }
    assert site.run("on_demand_timeshift_report", "*", **options) == [
        ("S", _at(45), None, None, 8, True)
    ]
    assert len(site.messages()) == 1


def test_relocated_element_is_attributed_to_its_area_as_of_each_day(site):
    area_changes = [(None, "North"), (_at(1440 + 600), "South"), (_at(3000), "West")]
    history = [
        ELEMENTS[1] | {"change_id": i, "changed_at": time, "l1": l1}
        for i, (time, l1) in enumerate(area_changes)
    ]
    site.write(
        counter_lake=[_make_lake_row(0, 1), _make_lake_row(1440, 2)],
        element_history=history,
    )
    report_rows = site.run(
        "snapshot_geo_report",
        "node",
        "date(hour_ts)",
        "kpi_1",
        levels=["L1"],
        kpi_codes=["1"],
    )
    assert report_rows == [
        ("NORTH", date(2025, 3, 3), 2),
        ("SOUTH", date(2025, 3, 4), 4),
    ]


def test_alarm_durations_merge_overlapping_and_adjacent_intervals_and_split_at_midnight(
    spark,
):
    intervals = [(0, 60), (30, 45), (60, 90), (700, None)]
    alarms = (
        {"entity_id": "e", "open_time": _at(start), "closure_time": end and _at(end)}
        | {"alarm_status": "CLOSED" if end else "OPEN"}
        for start, end in intervals
    )
    inputs = Tables(spark, alarms=table(spark, "alarms", *alarms))
    report_rows = collect_tuples(
        JOBS["alarm_duration_report"](spark, inputs, as_of=str(_at(730)))
    )
    assert sorted(report_rows) == [
        ("e", date(2025, 3, 3), 4, 4, 6600, 5400),
        ("e", date(2025, 3, 4), 1, 0, 600, 600),
    ]


def test_side_outputs_match_job_results(spark, awkward_network, tmp_path):
    def run_job(job):
        return JOBS[job](spark, awkward_network.folder, out_dir=str(tmp_path))

    columns = run_job("wide_export_load").columns
    named_lake_df = spark.read.orc(str(tmp_path / "named_counter_lake")).select(columns)
    assert_same_rows(
        collect_tuples(named_lake_df), EXPECTED["wide_export_load"](awkward_network)
    )

    accepted_count = sum(
        row[5] - row[6] for row in collect_tuples(run_job("kpi_store_validation"))
    )
    assert (
        0
        < accepted_count
        == spark.read.parquet(str(tmp_path / "validated_kpi_store")).count()
    )

    run_job("multi_vendor_file_kpi_job")
    slot_files = [
        file
        for file in awkward_network.landing_files
        if raw.parse_folder_slot(file.file_path)
    ]
    export_count = sum(file.file_path.endswith(".csv") for file in slot_files)
    entry_count = sum(
        len(raw.entries(file) or ())
        for file in slot_files
        if file.file_path.endswith(".zip")
    )
    audit_df = spark.read.parquet(str(tmp_path / "raw_file_audit"))
    assert (
        audit_df.selectExpr("sum(raw_file_count)").first()[0]
        == export_count + entry_count
    )
