"""Test that streaming results are consistent across batch boundaries, restarts and batch replays."""

import json
import logging
import random
import time
import zipfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywire.cli import discover_jobs
from tallywire.plans.loads import archive_counter_load
from tallywire.session import create_small_df
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.lake import stream_lake
from tallywire.sources.landing import read_landing_folder
from tallywire.sources.schemas import SCHEMAS
from tallywire.sources.tables import Tables
from tallywire.streaming import journal
from tallywire.streaming.runner import StreamJob
from tests.model import EXPECTED
from tests.support import assert_same_rows, list_data_files, table, collect_tuples

JOBS = discover_jobs()
STREAMED_TABLES = {
    "raw_landing_stream": "counter_messages",
    "slot_bundle_stream": "counter_messages",
    "stream_progress_audit": "counter_messages",
    "stream_slot_rollup": "counter_messages",
    "stream_counter_delta": "counter_messages",
    "stream_lake_region_kpis": "counter_lake",
    "stream_consistency_alarms": "kpi_store",
    "stream_alarm_state": "alarm_messages",
    "stream_alarm_flood": "alarm_messages",
    "fault_event_parse_stream": "alarm_messages",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_resumes_after_crash_and_processes_late_data(
    spark, awkward_network, tmp_path, monkeypatch, job
):
    source_table = STREAMED_TABLES[job]
    for name in SCHEMAS.keys() - {source_table}:
        (tmp_path / f"{name}.parquet").symlink_to(
            f"{awkward_network.folder}/{name}.parquet"
        )
    rows = pq.read_table(f"{awkward_network.folder}/{source_table}.parquet")
    source_dir = tmp_path / f"{source_table}.parquet"
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    original_for_each_batch = StreamJob.for_each_batch

    def crash_after_writing(self, stream, handle):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            original_for_each_batch(self, stream, handle_and_crash)

    source_dir.mkdir()
    pq.write_table(rows.take(shuffled_indices[::2]), source_dir / "first.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "for_each_batch", crash_after_writing)
        JOBS[job](spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    pq.write_table(rows.take(shuffled_indices[1::2]), source_dir / "second.parquet")
    resumed_df = JOBS[job](spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert_same_rows(collect_tuples(resumed_df), EXPECTED[job](awkward_network))


@pytest.mark.parametrize(
    "job",
    ["stream_progress_audit", "stream_consistency_alarms", "stream_lake_region_kpis"],
)
def test_resumed_stream_processes_rows_added_to_single_file_source(
    spark, awkward_network, tmp_path, job
):
    source_file = f"{STREAMED_TABLES[job]}.parquet"
    for name in {f"{name}.parquet" for name in SCHEMAS} - {source_file}:
        (tmp_path / name).symlink_to(f"{awkward_network.folder}/{name}")
    rows = pq.read_table(f"{awkward_network.folder}/{source_file}")
    for snapshot in (rows[::2], rows):
        pq.write_table(snapshot, tmp_path / source_file)
        result_df = JOBS[job](spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert_same_rows(collect_tuples(result_df), EXPECTED[job](awkward_network))


@pytest.mark.parametrize(
    "job", ["stream_alarm_state", "stream_alarm_flood", "fault_event_parse_stream"]
)
def test_very_late_message_is_processed_without_rewriting_existing_files(
    spark, awkward_network, tmp_path, job
):
    def run_and_count(messages_df):
        inputs = Tables(spark, awkward_network.folder, alarm_messages=messages_df)
        options = {"threshold": 1} if job == "stream_alarm_flood" else {}
        return JOBS[job](spark, inputs, out_dir=str(tmp_path), **options).count()

    messages_df = Tables(spark, awkward_network.folder).read("alarm_messages")
    count_before = run_and_count(messages_df)
    files_before = set(tmp_path.rglob("*.parquet"))
    late_timestamps = dict.fromkeys(["event_time", "received_at"], datetime(2001, 1, 1))
    count_after = run_and_count(
        messages_df.union(
            table(
                spark,
                "alarm_messages",
                {"message_id": -1, "sender_host": "old", **late_timestamps},
            )
        )
    )
    assert count_after - count_before == (5 if job == "stream_alarm_flood" else 1)
    assert files_before < set(tmp_path.rglob("*.parquet"))


def test_change_log_compacts_by_level_and_ignores_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MERGE_FANOUT", 2)
    changes_df = spark.range(2).selectExpr("id", "1L AS total")
    change_log = journal.ChangeLog(
        changes_df,
        lambda df: df.groupBy("id").sum("total").toDF("id", "total"),
        str(tmp_path),
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        change_log.add(changes_df, batch_id)
    assert_same_rows(collect_tuples(change_log.read()), [(0, 5), (1, 5)])
    assert {file.split("/")[-3] for file in change_log.read().inputFiles()} == {
        "batches-0-until-4",
        "batches-4-until-5",
    }


def test_hourly_store_merges_only_overlapping_hours_without_rereading_current_batch(
    spark, tmp_path, monkeypatch
):
    def build_partials(*hours):
        timestamps = [
            None if hour is None else datetime(2025, 1, 1, hour) for hour in hours
        ]
        return create_small_df(
            spark,
            ({"slot_ts": ts, "total": 1} for ts in timestamps),
            "slot_ts timestamp, total long",
        )

    def merge_partials(df):
        return (
            df.groupBy("slot_ts")
            .sum("total")
            .selectExpr("slot_ts", "10 * `sum(total)` AS total")
        )

    hourly_store = journal.HourlyPartialStore(
        build_partials(),
        lambda df: df.select("slot_ts", "total"),
        f"{tmp_path}/sums",
        merge_partials,
    )
    hourly_store.add(build_partials(1, 2, None), 0)
    original_replace_folders = PartitionedTable.replace_folders

    def write_and_corrupt(self, df):
        original_replace_folders(self, df)
        for path in tmp_path.glob("sums_journal/*/batch=1/*.parquet"):
            # Deliberately corrupt the file so that any attempt to read it fails.
            path.write_text("not Parquet")

    monkeypatch.setattr(PartitionedTable, "replace_folders", write_and_corrupt)
    hourly_store.add(build_partials(2, 3, None), 1)
    totals_df = hourly_store.results.read().selectExpr("hour(slot_ts)", "total")
    assert_same_rows(collect_tuples(totals_df), [(1, 1), (2, 20), (3, 1), (None, 20)])


def test_deltas_span_hours_and_batches_with_duplicate_and_malformed_records(
    spark, tmp_path
):
    def build_poll(minute, octets, host="a"):
        payload = {
            "name": "x",
            "tags": {"agent_host": host},
            "fields": {"octets": octets},
            "timestamp": minute * 60,
        }
        return {"payload": json.dumps(payload)}

    def append_and_run(*records):
        messages_df = table(spark, "counter_messages", *records).coalesce(1)
        messages_df.write.parquet(
            str(tmp_path / "counter_messages.parquet"), mode="append"
        )
        deltas_df = JOBS["stream_counter_delta"](
            spark, tables, out_dir=str(tmp_path / "out")
        )
        return sorted(
            collect_tuples(
                deltas_df.selectExpr("unix_seconds(slot_ts) DIV 60", "delta")
            )
        )

    counter = {
        "counter_id": "1",
        "category": "X",
        "counter_name": "octets",
        "is_delta": True,
    }
    tables = Tables(
        spark, str(tmp_path), counter_catalog=table(spark, "counter_catalog", counter)
    )
    # All poll records, including the malformed ones, are synthetic test data.
    assert (
        append_and_run(
            {"payload": None}, build_poll(45, 1, host=None), build_poll(45, "n/a")
        )
        == []
    )
    assert append_and_run(
        build_poll(50, 10), build_poll(55, 20), build_poll(55, 20)
    ) == [(55, 10)]
    assert append_and_run(
        build_poll(55, 50),
        build_poll(60, 45),
        build_poll(120, 7),
        build_poll(125, 9),
        build_poll(130, 1),
    ) == [(55, 20), (60, 15), (125, 2)]
    assert append_and_run(build_poll(120, 99)) == [(55, 20), (60, 15)]


def test_raw_landing_writes_at_most_one_file_per_slot_per_batch(
    spark, sample_network, tmp_path
):
    JOBS["raw_landing_stream"](spark, sample_network.folder, out_dir=str(tmp_path))
    batch_count = len(
        list_data_files(tmp_path / "checkpoints" / "raw_landing" / "commits")
    )
    assert (
        max(
            len(list_data_files(slot_dir))
            for slot_dir in tmp_path.glob("raw_landing/slot_date=*/*")
        )
        <= batch_count
    )


def test_progress_audit_logs_and_records_each_batch_and_is_idempotent(
    spark, awkward_network, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tallywire")
    for _ in range(2):
        audit_df = JOBS["stream_progress_audit"](
            spark, awkward_network.folder, out_dir=str(tmp_path)
        )
        assert_same_rows(
            collect_tuples(audit_df), EXPECTED["stream_progress_audit"](awkward_network)
        )
    assert len(list(tmp_path.glob("stream_progress/batch=*"))) > 1
    assert all(phrase in caplog.text for phrase in ("started", "in batch 1", "ended"))


@pytest.mark.parametrize("job", ["stream_slot_rollup", "stream_counter_delta"])
def test_new_catalog_counters_do_not_affect_resumed_stream(
    spark, awkward_network, tmp_path, job
):
    source_tables = Tables(spark, awkward_network.folder)
    catalog_df = source_tables.read("counter_catalog")
    source_dir = str(tmp_path / "counter_messages.parquet")
    new_counters = (
        {"counter_id": f"0{is_delta}", "category": "INTERFACE", "is_delta": is_delta}
        for is_delta in (True, False)
    )
    for parity, counters_df in (
        (0, catalog_df),
        (1, catalog_df.union(table(spark, "counter_catalog", *new_counters))),
    ):
        source_tables.read("counter_messages").where(
            f"partition_no % 2 = {parity}"
        ).write.parquet(source_dir, mode="append")
        result_df = JOBS[job](
            spark,
            Tables(spark, str(tmp_path), counter_catalog=counters_df),
            out_dir=str(tmp_path / "out"),
        )
    assert_same_rows(collect_tuples(result_df), EXPECTED[job](awkward_network))


def test_late_samples_are_written_to_side_table(spark, awkward_network, tmp_path):
    JOBS["stream_slot_rollup"](
        spark, awkward_network.folder, grace_minutes=-60, out_dir=str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path / "late_samples")).count() == len(
        awkward_network.samples
    )


def test_bundles_are_size_limited_and_readable_by_archive_load(
    spark, sample_network, tmp_path
):
    JOBS["slot_bundle_stream"](
        spark, sample_network.folder, archive_size=100, out_dir=str(tmp_path)
    )
    for path in list_data_files(tmp_path / "bundles"):
        with zipfile.ZipFile(path) as archive:
            assert archive.namelist() == [
                f"{path.parent.parent.name}{path.parent.name}.json"
            ]
            assert archive.read(archive.namelist()[0]).count(b"\n") < 150
    inputs = Tables(
        spark,
        sample_network.folder,
        landing_files=read_landing_folder(spark, str(tmp_path / "bundles")),
    )
    expected_rows = EXPECTED["quarter_hour_lake_load"](sample_network)
    octets_df = (
        archive_counter_load(spark, inputs)
        .where("counter_id = '101'")
        .select("entity", "slot_ts", "value")
    )
    assert_same_rows(
        collect_tuples(octets_df),
        [(*row[:2], row[6]) for row in expected_rows if row[2] == "101"],
    )


def test_orc_lake_streams_from_fallback_location(spark, awkward_network, tmp_path):
    lake_df = Tables(spark, awkward_network.folder).read("counter_lake")
    lake_df.write.partitionBy("frequency").orc(str(tmp_path / "spare"))
    stream_df = stream_lake(
        spark,
        [str(tmp_path / "main"), str(tmp_path / "spare")],
        SCHEMAS["counter_lake"],
        2,
    )
    kpis_df = JOBS["stream_lake_region_kpis"](
        spark, Tables(spark, awkward_network.folder, counter_lake=stream_df)
    )
    assert_same_rows(
        collect_tuples(kpis_df), EXPECTED["stream_lake_region_kpis"](awkward_network)
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, awkward_network, tmp_path):
    job = StreamJob.open(
        "preview",
        spark,
        awkward_network.folder,
        str(tmp_path),
        interval="100 milliseconds",
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.show, job.read("alarm_messages", "message_id"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        query.processAllAvailable()
        kept_running = not future.done()
        query.stop()
    assert kept_running and future.result() is None
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        awkward_network.alarm_messages
    )
