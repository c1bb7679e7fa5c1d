"""Streaming ingestion of the raw topic into slot partitions, zip archives and an offset audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywire.frames import aggregate, extend, project
from tallywire.functions.periods import Period, slot_partition_columns, slot_key
from tallywire.sinks.bundles import write_archives
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.archives import extract_archive_lines, decompress_archives
from tallywire.sources.landing import read_landing_folder
from tallywire.sources.polls import with_sample_time
from tallywire.sources.schemas import SCHEMAS
from tallywire.sources.tables import Inputs
from tallywire.storage import create_marker
from tallywire.streaming.runner import ProgressLogger, StreamJob

_PROGRESS_SCHEMA = """
    batch string, topic string, partition_no int, record_count bigint, timed_count bigint,
    first_offset bigint, last_offset bigint, last_arrival timestamp"""

# Each batch writes one file per slot for each offset range of this size.
_OFFSETS_PER_RUN = 1 << 16


def landed_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the :func:`raw_landing_stream` output under ``out_dir`` as ``counter_messages`` with partition columns.

    A job given this table and a time range reads only the partitions in that range.
    """
    schema = f"{SCHEMAS['counter_messages'].replace('payload', 'raw_data')}, slot_date string, slot_time string"
    return (
        spark.read.schema(schema)
        .orc(f"{out_dir}/raw_landing")
        .withColumnRenamed("raw_data", "payload")
    )


def raw_landing_stream(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each payload that has a sample time to ORC unchanged, partitioned by five-minute slot."""
    job = StreamJob.open("raw_landing", spark, inputs, out_dir, interval)
    partition_cols = slot_partition_columns(Period.FIVE_MINUTES.start("sample_ts"))
    path = f"{job.out}/raw_landing"
    timestamped = with_sample_time(job.read("counter_messages")).where(
        "sample_ts IS NOT NULL"
    )
    landing_rows = (
        extend(timestamped, **partition_cols)
        .drop("sample_ts")
        .withColumnRenamed("payload", "raw_data")
    )
    repartitioned = landing_rows.repartition(
        *partition_cols, F.expr(f"offset_no DIV {_OFFSETS_PER_RUN}")
    )
    job.run(
        repartitioned.writeStream.format("orc")
        .partitionBy(*partition_cols)
        .options(path=path, compression="zstd")
    )
    return project(
        landed_messages(spark, job.out),
        "topic",
        "partition_no",
        "offset_no",
        *partition_cols,
        raw_data="payload",
    )


def slot_bundle_stream(
    spark: SparkSession,
    inputs: Inputs,
    *,
    archive_size: int = 50_000,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Bundle the raw topic into zip archives per topic and quarter-hour, in the layout the file loaders expect.

    Each batch writes its own archives, so late records never overwrite earlier ones, and a large quarter-hour
    is split into archives of about ``archive_size`` lines. Returns record and byte counts per topic and quarter-hour.
    """
    job = StreamJob.open("slot_bundles", spark, inputs, out_dir, interval)
    root = f"{job.out}/bundles"
    quarter = Period.QUARTER_HOUR.start("sample_ts")
    lines = project(
        with_sample_time(job.read("counter_messages")).where("sample_ts IS NOT NULL"),
        folder=f"concat('topic=', replace(url_encode(topic), '%', '~'), date_format({quarter}, '/yyyyMMdd/HHmm'))",
        entry=f"concat({slot_key(quarter)}, '.json')",
        position="hash(partition_no, offset_no)",
        line=r"replace(replace(payload, '\r', ' '), '\n', ' ')",
    )
    create_marker(spark, f"{root}/_BUNDLES")
    job.for_each_batch(
        lines,
        lambda batch, batch_id: write_archives(
            batch, root, f"batch-{batch_id}", archive_size
        ),
    )
    archived_lines = extract_archive_lines(
        decompress_archives(read_landing_folder(spark, root))
    ).where("payload <> ''")
    archive_stats = aggregate(
        archived_lines,
        ["file_path"],
        records="count(*)",
        bytes="sum(octet_length(payload))",
    )
    keyed_stats = extend(
        extend(archive_stats, folders="slice(split(file_path, '/'), -4, 3)"),
        topic="url_decode(replace(substring_index(folders[0], '=', -1), '~', '%'))",
        quarter_key="concat(folders[1], folders[2])",
    )
    return aggregate(
        keyed_stats,
        ["topic", "quarter_key"],
        record_count="sum(records)",
        payload_bytes="sum(bytes)",
    )


def stream_progress_audit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Record each batch's counts and offset range per topic partition, and return the totals across batches."""
    job = StreamJob.open("progress_audit", spark, inputs, out_dir, interval)
    key_cols = ["topic", "partition_no"]
    progress = PartitionedTable(
        spark,
        f"{job.out}/stream_progress",
        StructType.fromDDL(_PROGRESS_SCHEMA),
        {"batch": "batch"},
    )

    def record_progress(batch: DataFrame, batch_id: int) -> None:
        batch_stats = aggregate(
            batch,
            key_cols,
            record_count="count(*)",
            timed_count="count(sample_ts)",
            first_offset="min(offset_no)",
            last_offset="max(offset_no)",
            last_arrival="max(arrived_at)",
        )
        progress.replace_folders(extend(batch_stats, batch=f"'{batch_id}'"))

    with ProgressLogger(spark):
        job.for_each_batch(
            with_sample_time(job.read("counter_messages")).drop("payload"),
            record_progress,
        )
    return aggregate(
        progress.read(),
        key_cols,
        record_count="sum(record_count)",
        timed_count="sum(timed_count)",
        dropped_count="sum(record_count - timed_count)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
        last_arrival="max(last_arrival)",
    )
