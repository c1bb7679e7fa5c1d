"""Tests for the output files consumed by users, external systems and downstream jobs."""

import csv
import json
from datetime import timedelta

import pytest

from tallywire.cli import main
from tallywire.functions.periods import TimeRange
from tallywire.plans import on_demand_reports, saved_reports
from tallywire.plans.alarm_table import alarm_upsert
from tallywire.plans.inventory import element_snapshot_job
from tallywire.plans.kpi_jobs import quarter_hour_kpi_job
from tallywire.plans.store_alarms import threshold_alarm_open, trend_alarm_open
from tallywire.sinks.lake import loaded_lake
from tallywire.sources.alarm_messages import decode_messages
from tallywire.sources.tables import Tables
from tests.model import EXPECTED
from tests.model.basics import EPOCH, group_by_key
from tests.support import assert_same_rows, list_data_files, table, collect_tuples


def _read_csv_folder(folder):
    """Return the header shared by the folder's CSV files and their data rows in file order."""
    files = [
        list(csv.reader(path.read_text().splitlines(keepends=True)))
        for path in sorted(list_data_files(folder))
    ]
    (header,) = {tuple(lines[0]) for lines in files}
    return list(header), [line for lines in files for line in lines[1:]]


def _read_report(out_dir, report_id):
    (folder,) = out_dir.glob(f"reports/*/*/{report_id}")
    return _read_csv_folder(folder)


def _is_daily(network, report_id):
    return any(
        report.report_id == report_id and report.frequency == "PERDAY"
        for report in network.reports
    )


def _cells(values):
    return ["-" if value is None else f"{value:.4f}" for value in values]


def test_metric_files_have_headers_time_ordered_rows_and_dashes_for_nulls(
    spark, sample_network, tmp_path, many_partitions
):
    result = collect_tuples(
        saved_reports.metric_report(spark, sample_network.folder, out_dir=str(tmp_path))
    )
    for report_id, rows in group_by_key((row[0], row) for row in result).items():
        header, lines = _read_report(tmp_path, report_id)
        rows.sort(key=lambda row: (row[2], row[1]))
        num_time_cols = 1 if _is_daily(sample_network, report_id) else 2
        assert header[: num_time_cols + 1] == [
            *["DATE", "TIME"][:num_time_cols],
            "NODE",
        ] and len(header) == num_time_cols + 4 + len(rows[0][8])
        expected = [
            [*row[3 : 3 + num_time_cols], row[1], *_cells(row[8])] for row in rows
        ]
        assert [
            line[: num_time_cols + 1] + line[num_time_cols + 4 :] for line in lines
        ] == expected


@pytest.mark.parametrize("store_rows", ["TRUE", "FALSE"])
def test_every_exception_report_gets_a_header_with_or_without_matches(
    spark, awkward_network, tmp_path, store_rows
):
    store_df = Tables(spark, awkward_network.folder).read("kpi_store").where(store_rows)
    inputs = Tables(spark, awkward_network.folder, kpi_store=store_df)
    result = collect_tuples(
        saved_reports.exception_report(spark, inputs, out_dir=str(tmp_path))
    )
    assert bool(result) == (store_rows == "TRUE")
    for report in awkward_network.reports:
        if report.report_type == "EXCEPTION":
            header, lines = _read_report(tmp_path, report.report_id)
            assert len(header) == (2 if report.frequency == "PERDAY" else 3) + len(
                report.entries
            )
            assert len(lines) == sum(row[0] == report.report_id for row in result)


def test_trend_files_support_wide_and_long_layouts(spark, sample_network, tmp_path):
    for layout in ("wide", "long"):
        report_df = saved_reports.trend_report(
            spark, sample_network.folder, layout=layout, out_dir=str(tmp_path / layout)
        )
    for report_id, rows in group_by_key(
        (row[0], row) for row in collect_tuples(report_df)
    ).items():
        is_daily = _is_daily(sample_network, report_id)
        header, lines = _read_report(tmp_path / "wide", report_id)
        assert [header[2], header[-1]] == [
            f"{time:%d/%m/%Y %H:%M}"[: 10 if is_daily else None]
            for time in rows[0][3:5]
        ]
        assert_same_rows(lines, [[*row[1:3], *_cells(row[5])] for row in rows])
        header, lines = _read_report(tmp_path / "long", report_id)
        assert header == [
            "NODE",
            "KPI",
            "DATE",
            *([] if is_daily else ["TIME"]),
            "VALUE",
        ]
        expected = [[*row[1:3], cell] for row in rows for cell in _cells(row[5])]
        assert_same_rows([line[:2] + line[-1:] for line in lines], expected)


def test_delivered_reports_use_local_time_and_type_specific_layout(spark, tmp_path):
    scope = {
        "domain": "D",
        "vendor": "V",
        "technology": "T",
        "datalevel": "L",
        "nodename": "n",
    }
    kpi = (
        "{'kpicode':'1','kpiName':'One','Threshold':true,'threshold_conditions':'> 1'}"
    )
    settings = "{{'frequency':['{}'],'fromDate':'1970-01-01 00:00','toDate':'1970-01-02 00:00','kpi':[{}]}}"
    cases = [
        (report_type, frequency)
        for report_type in ("METRIC", "TREND", "EXCEPTION")
        for frequency in ("PERHOUR", "PERDAY")
    ]
    reports = (
        scope
        | {
            "report_id": report_id,
            "report_type": report_type,
            "configuration": settings.format(frequency, kpi),
        }
        for report_id, (report_type, frequency) in enumerate(cases)
    )
    rows = (
        scope
        | {
            "frequency": frequency,
            "slot_ts": EPOCH + timedelta(days=day),
            "kpijson": {"1": str(day + 1)},
        }
        for frequency in ("PERHOUR", "PERDAY")
        for day in (0, 1)
    )
    inputs = Tables(
        spark,
        kpi_store=table(spark, "kpi_store", *rows),
        report_configs=table(spark, "report_configs", *reports),
    )
    saved_reports.local_time_report_delivery(
        spark, inputs, utc_offset_minutes=-90, out_dir=str(tmp_path)
    )
    files = (_read_report(tmp_path, report_id) for report_id in range(6))
    assert [
        [",".join(line) for line in (header, *lines)] for header, lines in files
    ] == [
        [
            "DATE,TIME,NODE,One",
            "31/12/1969,22:30,n,1.0000",
            "01/01/1970,22:30,n,2.0000",
        ],
        ["DATE,NODE,One", "31/12/1969,n,1.0000", "01/01/1970,n,2.0000"],
        ["NODE,KPI,31/12/1969 22:30,01/01/1970 22:30", "n,1,-,2.0000"],
        ["NODE,KPI,31/12/1969,01/01/1970", "n,1,-,2.0000"],
        ["DATE,TIME,NODE,One", "01/01/1970,22:30,n,2.0000"],
        ["DATE,NODE,One", "01/01/1970,n,2.0000"],
    ]


def test_report_ledger_matches_files_when_one_export_fails(
    spark, awkward_network, tmp_path, monkeypatch
):
    original_write_csv = saved_reports.write_csv
    failing_id = awkward_network.reports[0].report_id

    def write_csv_with_failure(df, columns, path, **options):
        original_write_csv(
            df,
            [("?", "no_such_column")] if path.endswith(f"/{failing_id}") else columns,
            path,
            **options,
        )

    saved_reports.report_batch_run(spark, awkward_network.folder, out_dir=str(tmp_path))
    monkeypatch.setattr(saved_reports, "write_csv", write_csv_with_failure)
    ledger = saved_reports.report_batch_run(
        spark, awkward_network.folder, out_dir=str(tmp_path)
    ).collect()
    generated = [entry for entry in ledger if entry.state == "GENERATED"]
    assert len(ledger) == len(awkward_network.report_configs)
    assert {entry.report_id for entry in generated} == {
        report.report_id for report in awkward_network.reports[1:]
    }
    for entry in generated:
        header, lines = _read_csv_folder(tmp_path / entry.file_path)
        titles = header[header.index("NODE") + 1 :]
        assert (titles, len(lines)) == (
            entry.titles,
            entry.row_count,
        ) and entry.file_size > 0


def test_large_report_is_split_into_quoted_csv_files(spark, tmp_path):
    scope = {"domain": "D", "vendor": "V", "technology": "T", "datalevel": "L"}
    settings = "{'fromDate':'1970-01-01 00:00','toDate':'1970-01-01 00:00','kpi':[{'kpicode':'1','kpiName':'One'}]}"
    store_df = spark.range(0, 50_001, 1, 1).selectExpr(
        *(f"'{value}' AS {name}" for name, value in scope.items()),
        *(
            "string(id) AS nodename",
            "'15 MIN' AS frequency",
            "timestamp_seconds(0) AS slot_ts",
        ),
        *("map('1', '2') AS kpijson", "map('', '') AS metajson"),
    )
    configs_df = table(
        spark, "report_configs", scope | {"report_id": 1, "configuration": settings}
    )
    saved_reports.report_batch_run(
        spark,
        Tables(spark, kpi_store=store_df, report_configs=configs_df),
        out_dir=str(tmp_path),
    )
    files = [path.read_text().splitlines() for path in tmp_path.rglob("*.csv")]
    assert (
        sum(len(lines) - 1 for lines in files) == 50_001
        and max(map(len, files)) <= 50_001
    )
    assert all(
        lines[0] == '"DATE","TIME","NODE","One"' and lines[1].endswith(',"2.0000"')
        for lines in files
    )


def test_on_demand_report_without_data_is_empty(spark, sample_network, tmp_path):
    options = {"areas": ["Atlantis"], "out_dir": str(tmp_path)}
    report_df = on_demand_reports.on_demand_geo_report(
        spark, sample_network.folder, **options
    )
    assert report_df.isEmpty() and _read_csv_folder(tmp_path) == (report_df.columns, [])


@pytest.mark.parametrize(("level", "frequency"), [("L0", "PERYEAR"), ("L4", "15 MIN")])
def test_summed_counter_total_is_consistent_across_levels_and_frequencies(
    spark, sample_network, level, frequency
):
    tables = Tables(spark, sample_network.folder)
    elements_df = tables.read("network_elements").selectExpr(
        "* EXCEPT (l4, created_at)", "'x' AS l4", "NULL AS created_at"
    )
    inputs = Tables(spark, sample_network.folder, network_elements=elements_df)
    report_df = on_demand_reports.on_demand_geo_report(
        spark, inputs, level=level, areas=[], frequency=frequency
    )
    drop_readings = [
        reading
        for reading in sample_network.readings
        if reading.counter.counter_id == "105"
    ]
    expected_total = sum(
        reading.value
        for reading in drop_readings
        if reading.entity in sample_network.elements
    )
    assert report_df.selectExpr("sum(counter_105)").first()[0] == pytest.approx(
        expected_total
    )


def test_report_from_daily_snapshots_matches_report_from_creation_dates(
    spark, sample_network, tmp_path
):
    tables = Tables(spark, sample_network.folder)
    element_ids = ", ".join(
        str(element.element_id) for element in sample_network.elements.values()
    )
    elements_df = tables.read("network_elements").where(
        f"element_id IN ({element_ids})"
    )
    inputs = Tables(spark, tables.folder, network_elements=elements_df)
    for day in {reading.slot.date() for reading in sample_network.readings}:
        element_snapshot_job(spark, inputs, day=day.isoformat(), out_dir=str(tmp_path))
    report_df = on_demand_reports.on_demand_geo_report(
        spark, inputs, snapshots=str(tmp_path / "element_snapshots")
    )
    assert_same_rows(
        collect_tuples(report_df), EXPECTED["on_demand_geo_report"](sample_network)
    )


def test_custom_area_report_accepts_large_member_list(spark, sample_network, tmp_path):
    ring_hosts = [
        host
        for host, element in sample_network.elements.items()
        if "M1@ring-1" in (element.attributes or "")
    ]
    members = [
        *ring_hosts,
        *map(str.lower, ring_hosts),
        *(f"absent-{i}" for i in range(50_000)),
    ]
    run_report = on_demand_reports.on_demand_custom_area_report
    report_rows = collect_tuples(
        run_report(spark, sample_network.folder, members=members, out_dir=str(tmp_path))
    )
    assert_same_rows(
        report_rows,
        collect_tuples(run_report(spark, sample_network.folder, members=ring_hosts)),
    )
    expected = [
        [f"{row[0]:%Y-%m-%d %H:%M}", "Custom", str(row[2])] for row in report_rows
    ]
    assert_same_rows([line[:3] for line in _read_csv_folder(tmp_path)[1]], expected)


def test_report_from_loaded_lake_matches_quarter_hour_job_kpis(
    spark, sample_network, tmp_path
):
    kpis_df = quarter_hour_kpi_job(spark, sample_network.folder, out_dir=str(tmp_path))
    expected_df = kpis_df.where(
        "level = 'ELEMENT' AND kpi_code = '1005' AND slot_ts >= '2025-01-07 01:00'"
    )
    lake_df = loaded_lake(spark, str(tmp_path), TimeRange.of("2025-01-07 01:00", None))
    inputs = Tables(spark, sample_network.folder, counter_lake=lake_df)
    report_df = on_demand_reports.on_demand_interface_report(spark, inputs)
    report_rows = collect_tuples(
        report_df.select("entity", "slot_ts", "kpi_1005").dropna()
    )
    known_host_entities = {
        sample.entity
        for sample in sample_network.samples
        if sample.host in sample_network.elements
    }
    assert report_rows
    assert_same_rows(
        report_rows,
        [
            (*row[2:4], row[5])
            for row in collect_tuples(expected_df)
            if row[2] in known_host_entities
        ],
    )


def test_outgoing_messages_are_upserted_into_alarm_table(
    spark, sample_network, tmp_path
):
    raised_alarms = collect_tuples(
        threshold_alarm_open(spark, sample_network.folder, out_dir=str(tmp_path))
    )
    payloads = [
        line
        for path in list_data_files(tmp_path / "outgoing")
        for line in path.read_text().splitlines()
    ]
    sent_alarms = [
        (
            message["alert_id"],
            message["nodename"],
            EPOCH + timedelta(milliseconds=message["event_time"]),
        )
        for message in map(json.loads, payloads)
    ]
    assert_same_rows(sent_alarms, [row[:3] for row in raised_alarms])
    records = (
        {"offset_no": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    )
    messages_df = table(spark, "counter_messages", *records)
    alarms_df = alarm_upsert(
        spark,
        Tables(
            spark,
            alarms=table(spark, "alarms"),
            alarm_messages=decode_messages(messages_df),
        ),
    )
    assert alarms_df.selectExpr("sum(occurrence)").first()[0] == len(raised_alarms)


def test_trend_alarm_message_describes_every_rule_term(spark, tmp_path):
    scope = {
        "domain": "D",
        "vendor": "V",
        "technology": "T",
        "datalevel": "L",
        "frequency": "15 MIN",
        "nodename": "n",
    }
    history = {EPOCH: {"1": "10"}, EPOCH + timedelta(minutes=15): {"1": "15", "2": "7"}}
    rule = {
        "alert_id": "rise",
        "expression": "IF(((KPI#1))+ 20% || ((KPI#2))- 20%, 1, 0)",
        "configuration": "{'mo':['Aggregated'],'ruleType':'Percentage'}",
        "library": {"enabled": True},
    }
    store_df = table(
        spark,
        "kpi_store",
        *(scope | {"slot_ts": slot, "kpijson": history[slot]} for slot in history),
    )
    inputs = Tables(
        spark, kpi_store=store_df, alert_rules=table(spark, "alert_rules", scope | rule)
    )
    trend_alarm_open(spark, inputs, out_dir=str(tmp_path))
    assert json.loads("".join(path.read_text() for path in list_data_files(tmp_path)))[
        "additional_detail"
    ] == (
        "KPI 1: value=15.0000, baseline=10.0000, change=50.0000%; KPI 2: value=7.0000, baseline=-, change=-%"
    )


def test_cli_passes_options_to_job(spark, sample_network, capsys):
    main(
        [
            "defined_counter_table",
            sample_network.folder,
            "--counter-ids",
            "101",
            "999",
            "--show",
            "1",
        ]
    )
    assert "ck999" in capsys.readouterr().out
