"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import json
import re
from datetime import datetime

import pytest

from tallywire.cli import discover_jobs
from tallywire.functions.periods import TimeRange
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.lake import lake_rows
from tallywire.sources.tables import Tables
from tests.support import table, collect_tuples

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]
ARCHIVE_UNPACKING_JOBS = {"archive_expand", "landing_folder_listing"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_single_partition_or_unneeded_python_udf(
    spark, sample_network, plan_of, job
):
    plan = plan_of(JOBS[job](spark, sample_network.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)
    assert len(
        re.findall(r"^\(\d+\) \w*(?:Python|Arrow|Pandas)", plan, re.MULTILINE)
    ) == (job in ARCHIVE_UNPACKING_JOBS)


def _capture_write_plans(spark, monkeypatch, capsys, run_job):
    """Return the physical plans of every DataFrame that a job checkpoints, writes or returns."""
    dummy_df = spark.range(0)
    checkpoint = type(dummy_df).checkpoint
    write = type(dummy_df).write.fget
    with monkeypatch.context() as patch:
        patch.setattr(
            type(dummy_df),
            "checkpoint",
            lambda df: df.explain("formatted") or checkpoint(df),
        )
        patch.setattr(
            type(dummy_df),
            "write",
            property(lambda df: df.explain("formatted") or write(df)),
        )
        run_job().explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "costly_step"),
    [
        ("on_demand_geo_report", "counter_lake.parquet"),
        ("on_demand_custom_area_report", "counter_lake.parquet"),
        ("on_demand_timeshift_report", "counter_lake.parquet"),
        ("custom_area_alarm", "counter_lake.parquet"),
        ("network_busy_hour_kpis", "counter_lake.parquet"),
        ("hub_subtree_rollup", "counter_lake.parquet"),
        ("lake_to_store_alarms", "counter_lake.parquet"),
        ("daily_kpi_job", "counter_lake.parquet"),
        ("quarter_hour_kpi_job", "counter_messages.parquet"),
        ("multi_vendor_file_kpi_job", "_inflate("),
    ],
)
def test_job_reads_large_input_once(
    spark, awkward_network, monkeypatch, capsys, job, costly_step
):
    plans = _capture_write_plans(
        spark, monkeypatch, capsys, lambda: JOBS[job](spark, awkward_network.folder)
    )
    assert plans.count(costly_step) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plans)


def test_each_payload_is_parsed_once(spark, sample_network, plan_of):
    assert (
        plan_of(JOBS["counter_reset_audit"](spark, sample_network.folder)).count(
            "from_json("
        )
        == 1
    )


def test_frequency_and_time_filters_are_pushed_down_to_lake_scan(
    spark, sample_network, plan_of
):
    plan = plan_of(
        lake_rows(
            Tables(spark, sample_network.folder),
            CounterCatalog([]),
            TimeRange.of("2025-01-01", None),
        )
    )
    assert (
        "EqualTo(frequency,15 MIN)" in plan
        and "GreaterThanOrEqual(slot_key,202501010000)" in plan
    )


def test_unused_map_columns_are_pruned(spark, sample_network, plan_of):
    assert "metajson" not in plan_of(
        JOBS["trend_baseline"](spark, sample_network.folder)
    )


def test_table_with_enough_files_is_not_repartitioned(
    spark, sample_network, plan_of, tmp_path
):
    lake_df = Tables(spark, sample_network.folder).read("counter_lake")
    lake_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "counter_lake.parquet")
    )
    assert "Exchange" not in plan_of(
        Tables(spark, str(tmp_path)).spread("counter_lake")
    )


def test_skew_join_is_used_when_inventory_is_not_broadcast(
    spark, sample_network, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "1k")
    monkeypatch.setattr("tallywire.sources.tables.MAX_LOOKUP_BYTES", 0)
    skewed_df = session.range(0, 20_000, 1, 4).selectExpr(
        "id", f"IF(id > 0, '{min(sample_network.elements)}', '') entity"
    )
    joined_df = skewed_df.join(
        build_element_lookup(Tables(session, sample_network.folder)), "entity"
    ).select("id", "ne_id")
    assert len(joined_df.collect()) == 19_999
    assert "skew=true" in plan_of(joined_df)


def _extract_operator_inputs(plans, operator):
    return re.findall(rf"^\(\d+\) {operator}\b.*\nInput (.*)", plans, re.MULTILINE)


@pytest.mark.parametrize("job", ["lake_to_store_alarms"])
def test_published_map_columns_are_never_shuffled_or_sorted(
    spark, awkward_network, monkeypatch, capsys, job
):
    plans = _capture_write_plans(
        spark, monkeypatch, capsys, lambda: JOBS[job](spark, awkward_network.folder)
    )
    operator_inputs = _extract_operator_inputs(plans, "(?:Exchange|Sort)")
    assert operator_inputs and not [
        columns for columns in operator_inputs if re.search("kpijson|metajson", columns)
    ]


def test_lake_alarms_scan_store_once_and_rank_once(
    spark, awkward_network, monkeypatch, capsys
):
    job = JOBS["lake_to_store_alarms"]
    plans = _capture_write_plans(
        spark, monkeypatch, capsys, lambda: job(spark, awkward_network.folder)
    )
    assert len(re.findall("^ReadSchema: .*kpijson", plans, re.MULTILINE)) == 1
    assert len(re.findall(r"row_number\(\) windowspecdefinition\(entity#", plans)) == 1
    assert "rangepartitioning" not in plans


def test_lake_load_does_not_shuffle_unused_columns(
    spark, awkward_network, monkeypatch, capsys
):
    job = JOBS["five_minute_lake_load"]
    plans = _capture_write_plans(
        spark, monkeypatch, capsys, lambda: job(spark, awkward_network.folder)
    )
    operator_inputs = _extract_operator_inputs(plans, "(?:Exchange|Sort)")
    assert operator_inputs and not [
        columns
        for columns in operator_inputs
        if re.search("_readings#|sample_count#", columns)
    ]
    assert plans.count("counter_messages.parquet") == 1


def _extract_partition_counts(plans):
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plans
        )
    ]


def test_baseline_partitions_scale_with_value_count_in_a_single_shuffle(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("tallywire.plans.baselines.VALUES_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    row = {
        "nodename": "a",
        "frequency": "PERHOUR",
        "kpijson": {str(code): "4" for code in range(num_tasks)},
    }
    store_df = table(
        spark,
        "kpi_store",
        *(row | {"slot_ts": datetime(2025, 1, 1, hour)} for hour in (1, 2)),
    )
    baselines_df = JOBS["trend_baseline"](spark, Tables(spark, kpi_store=store_df))
    plan = plan_of(baselines_df)
    assert (
        _extract_partition_counts(plan) == [num_tasks]
        and len(_extract_operator_inputs(plan, "Exchange")) == 1
    )
    assert (
        sorted(collect_tuples(baselines_df.select("buffer_count", "baseline")))
        == [(0, None)] * num_tasks + [(1, 4)] * num_tasks
    )


def test_merge_scales_partitions_with_sample_count_and_combines_distant_offsets(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("tallywire.plans.intake.SAMPLES_PER_TASK", 3)
    num_tasks = spark.sparkContext.defaultParallelism + 9

    def make_record(offset_no, timestamp, **fields):
        poll = {
            "name": "x",
            "tags": {"agent_host": "a"},
            "fields": fields,
            "timestamp": timestamp,
        }
        return {"partition_no": 0, "offset_no": offset_no, "payload": json.dumps(poll)}

    polls = [
        make_record(0, 9, load=1, state="down"),
        make_record(1, 1, load=2),
        make_record(10**9, 5, load=9, state="up"),
    ]
    tables = Tables(
        spark, counter_messages=table(spark, "counter_messages", *polls * num_tasks)
    )
    merged_df = JOBS["slot_sample_merge"](spark, tables)
    plan = plan_of(merged_df)
    assert (
        _extract_partition_counts(plan) == [num_tasks] * 2
        and len(_extract_operator_inputs(plan, "Exchange")) == 2
    )
    assert collect_tuples(merged_df) == [
        ("X", "A", datetime(1970, 1, 1), 3 * num_tasks, {"LOAD": 4}, {"STATE": "down"})
    ]
