"""Test input tables, partitioned tables, the lake reader and the connectors."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from tallywire.plans.intake import landing_folder_listing
from tallywire.plans.inventory import element_dimension
from tallywire.session import collect_bounded, create_empty_df, resolve_output_dir
from tallywire.sinks.messages import send_to_topic, to_kafka_messages
from tallywire.sinks.tables import PartitionedTable, CopyOnWriteTable
from tallywire.sources import archives, tables
from tallywire.sources.connectors import (
    JdbcPartitioning,
    build_jdbc_options,
    collect_job_parameters,
    build_kafka_options,
    read_jdbc,
    read_topics,
    from_kafka_records,
)
from tallywire.sources.lake import read_lake_partitions
from tallywire.sources.landing import read_landing_folder
from tallywire.sources.tables import Tables
from tallywire.storage import get_total_bytes
from tests.awkward_tables import build_zip
from tests.support import assert_same_rows, list_data_files, table, collect_tuples


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "folder string, key int, value int")


def test_partition_values_round_trip_unchanged(spark, tmp_path):
    values = [
        "0015",
        "15 MIN",
        "",
        " ",
        None,
        "a/b=c%20",
        "Ö*{x}",
        "~41",
        "_hidden",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = _rows(spark, *((value, 1, 1) for value in values))
    target_table = PartitionedTable.like(df, str(tmp_path / "t"), {"folder": "folder"})
    target_table.replace_folders(df)
    assert_same_rows(collect_tuples(target_table.read()), collect_tuples(df))
    assert_same_rows(
        collect_tuples(target_table.read_folders(target_table.folders_of(df))),
        collect_tuples(df),
    )


@pytest.mark.parametrize("folders_per_write", [1, 100])
def test_upsert_replaces_by_key_without_rewriting_other_partitions(
    spark, tmp_path, monkeypatch, folders_per_write
):
    monkeypatch.setattr("tallywire.sinks.tables.FOLDERS_PER_WRITE", folders_per_write)
    initial_df = _rows(spark, ("a", 1, 1), ("a", None, 1), ("a", 2, 1), ("b", 3, 1))
    target_table = PartitionedTable.like(
        initial_df, str(tmp_path / "t"), {"folder": "folder"}
    )
    target_table.upsert(initial_df, ["key"])
    files_before = list_data_files(tmp_path / "t" / "folder=b")
    target_table.upsert(_rows(spark, ("a", 1, 2), ("a", None, 2), ("c", 4, 2)), ["key"])
    assert_same_rows(
        collect_tuples(target_table.read()),
        [("a", 1, 2), ("a", None, 2), ("a", 2, 1), ("b", 3, 1), ("c", 4, 2)],
    )
    assert files_before and list_data_files(tmp_path / "t" / "folder=b") == files_before


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = _rows(spark, ("a", 1, 1), ("b", 2, 0))
    target_table = PartitionedTable.like(df, str(tmp_path / "t"), {"folder": "folder"})
    target_table.replace_folders(df)
    with pytest.raises(Exception, match="on purpose"):
        target_table.replace_folders(
            df.selectExpr(
                "folder", "key", "IF(value = 0, raise_error('on purpose'), 5) AS value"
            )
        )
    assert_same_rows(collect_tuples(target_table.read()), collect_tuples(df))


def test_copy_on_write_table_ignores_incomplete_initial_copy(spark, tmp_path):
    source_df = _rows(spark, ("a", 1, 1), ("b", 2, 1))
    path = str(tmp_path / "t")
    partition_spec = {"folder": "folder"}
    PartitionedTable.like(source_df, path, partition_spec).replace_folders(
        source_df.where("key = 1")
    )
    target_table = CopyOnWriteTable(source_df, path, "key", partition_spec)
    target_table.change(_rows(spark, ("a", 1, 9)))
    assert_same_rows(collect_tuples(target_table.read()), [("a", 1, 9), ("b", 2, 1)])


def test_lake_reader_falls_back_per_partition_and_handles_schema_evolution(
    spark, tmp_path
):
    def write_partition(partition_path, *columns):
        spark.range(1).selectExpr(*columns).write.orc(str(tmp_path / partition_path))

    write_partition("main/day=01/time=0000", "'new' AS c2", "'main' AS c1")
    write_partition("spare/day=01/time=0000", "'hidden' AS c1")
    write_partition("spare/day=02/time=0015", "'spare' AS c1")
    for non_orc_path in ("spare/day=02/notes.txt", "spare/day=02/time=0015/notes.txt"):
        (tmp_path / non_orc_path).write_text("not ORC")
    locations = [str(tmp_path / name) for name in ("gone", "main", "spare")]
    schema = "c1 string, c2 string, day string, time string"
    result_df = read_lake_partitions(
        spark, locations, ["day=01", "day=02", "day=03"], schema
    )
    assert_same_rows(
        collect_tuples(result_df),
        [("main", "new", "01", "0000"), ("spare", None, "02", "0015")],
    )
    empty_df = read_lake_partitions(spark, locations, ["day=03"], schema)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_landing_directory_can_override_landing_table(spark, tmp_path):
    slot_dir = tmp_path / "raw" / "BIRCH" / "20250105" / "2300"
    slot_dir.mkdir(parents=True)
    (slot_dir / "a.zip").write_bytes(
        build_zip([("one.json", b"{}"), ("two.json", b"{}")])
    )
    # A synthetic file that has a .zip extension but is not a valid archive.
    (slot_dir / "b.zip").write_bytes(b"PK")
    listing_df = landing_folder_listing(
        spark, Tables(spark, landing_files=read_landing_folder(spark, str(tmp_path)))
    )
    counts_df = listing_df.select(
        "vendor", "file_count", "unreadable_count", "json_entry_count"
    )
    assert collect_tuples(counts_df) == [("BIRCH", 2, 1, 2)]


@pytest.mark.parametrize("held_bytes", [700, 1 << 20])
def test_large_entries_are_decompressed_in_blocks_without_splitting_lines(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(archives, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(archives, "BLOCK_BYTES", 50)
    lines = [f"line {number} " + "é" * number for number in range(80)]
    files_df = table(
        spark,
        "landing_files",
        {
            "file_path": "a.zip",
            "content": build_zip([("a", "\n".join(lines).encode())]),
        },
    )
    assert_same_rows(
        [
            line
            for _, line in collect_tuples(
                archives.extract_archive_lines(archives.decompress_archives(files_df))
            )
            if line
        ],
        lines,
    )


def test_inventory_has_broadcast_hint_only_within_size_limit(
    spark, awkward_network, monkeypatch, capsys
):
    def has_broadcast_hint():
        element_dimension(spark, awkward_network.folder).explain("extended")
        return "strategy=broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr(tables, "MAX_LOOKUP_BYTES", 100)
    assert not has_broadcast_hint()


def test_large_lookup_is_not_broadcast_despite_small_compressed_size(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "network_elements.parquet")
    spark.range(0, 1000, 1, 1).selectExpr(
        "id AS element_id", "repeat('K@v##', 20000) attributes"
    ).write.parquet(path)
    inputs = tables.Tables(spark, str(tmp_path))
    spark.range(10**9).toDF("element_id").join(
        inputs.lookup(inputs.read("network_elements")), "element_id"
    ).explain()
    assert (
        get_total_bytes(spark, path) < 1 << 20
        and "Broadcast" not in capsys.readouterr().out
    )


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_default_output_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_dir(cluster_session, None)


def test_tables_init_changes_only_session_time_zone(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Tables(session)
    assert session.conf.getAll == conf_before | {"spark.sql.session.timeZone": "UTC"}


def test_unknown_table_names_are_rejected(spark):
    with pytest.raises(ValueError, match="elements"):
        Tables(spark, elements=spark.range(1))


def test_jdbc_query_can_be_partitioned_by_id():
    options = build_jdbc_options(
        "jdbc:example",
        "SELECT * FROM elements",
        JdbcPartitioning("element_id", 1, 900, 8),
    )
    assert options["dbtable"] == "(SELECT * FROM elements) source_rows"
    assert [
        options[key] for key in ("partitionColumn", "upperBound", "numPartitions")
    ] == ["element_id", "900", "8"]


def test_job_parameters_are_collected_from_exactly_one_row(spark):
    assert collect_job_parameters(
        spark.sql("SELECT 'BIRCH' AS VENDOR, NULL AS start")
    ) == {"vendor": "BIRCH"}
    for row_count in (0, 2):
        with pytest.raises(ValueError):
            collect_job_parameters(spark.range(row_count))


def test_kafka_options_require_topics_or_pattern():
    assert build_kafka_options("broker:9092", ["a", "b"])["subscribe"] == "a,b"
    assert (
        build_kafka_options("broker:9092", topic_pattern="pm.*")["subscribePattern"]
        == "pm.*"
    )
    with pytest.raises(ValueError):
        build_kafka_options("broker:9092")


def test_connectors_pass_options_to_spark(spark, monkeypatch):
    calls = []
    kafka_schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    kafka_df = create_empty_df(spark, kafka_schema)

    def record_call(_, **options):
        calls.append(options)
        return kafka_df

    for target, method in (
        (spark.read, "load"),
        (spark.readStream, "load"),
        (kafka_df.write, "save"),
    ):
        monkeypatch.setattr(type(target), method, record_call)
    read_jdbc(spark, "jdbc:example", "SELECT 1", fetchsize="5")
    read_topics(spark, build_kafka_options("broker:9092", ["polls"]))
    send_to_topic(spark.range(1), ["id"], "broker:9092", "alarms")
    assert [call["format"] for call in calls] == ["jdbc", "kafka", "kafka"]
    assert (calls[0]["fetchsize"], calls[1]["subscribe"], calls[2]["topic"]) == (
        "5",
        "polls",
        "alarms",
    )


def test_rows_round_trip_through_kafka_message_format(spark):
    alarm_df = table(
        spark, "alarms", {"alarm_id": 7, "open_time": datetime(1970, 1, 1, 0, 0, 2)}
    )
    metadata_exprs = (
        "'alarms' AS topic",
        "0 AS `partition`",
        "5L AS `offset`",
        "timestamp_seconds(3) AS `timestamp`",
    )
    records_df = from_kafka_records(
        to_kafka_messages(alarm_df, ["alarm_id"]).selectExpr("*", *metadata_exprs)
    )
    assert records_df.dtypes == table(spark, "counter_messages").dtypes
    assert json.loads(records_df.first().payload) == {"alarm_id": 7, "open_time": 2000}


def test_upsert_computes_derived_columns_only_for_incoming_rows(spark, tmp_path):
    schema = spark.createDataFrame([], "key int, area string, text string").schema

    def upsert(prefix, *incoming_rows):
        def add_text_column(df):
            return df.selectExpr("*", f"concat_ws('', '{prefix}', value) AS text")

        target_table = PartitionedTable(
            spark,
            str(tmp_path / "table"),
            schema,
            {"area": "area"},
            complete=add_text_column,
        )
        target_table.upsert(
            spark.createDataFrame(incoming_rows, "key int, area string, value int"),
            ["key"],
        )
        return sorted(collect_tuples(target_table.read()))

    upsert("old", (1, "a", 1), (2, "a", 2), (3, None, 3), (4, "", 4))
    expected = [
        (1, "a", "old1"),
        (2, "a", "new7"),
        (3, None, "old3"),
        (4, "", "old4"),
        (5, None, "new8"),
    ]
    assert upsert("new", (2, "a", 7), (5, None, 8)) == expected
