"""Ingestion jobs and audits for the raw topic and landing folders, before inventory filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import (
    aggregate,
    extend,
    explode_variants,
    project,
    estimate_partition_count,
)
from tallywire.functions.periods import Period, date_key, hour_key
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical, concat_sorted_distinct
from tallywire.operators.lanes import LaneLayout
from tallywire.operators.slot_values import (
    TEXT_VALUE,
    merge_samples,
    parse_numeric_fields,
)
from tallywire.session import resolve_output_dir
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.archives import IS_ARCHIVE, with_archive_entries
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.inventory import build_element_lookup
from tallywire.sources.polls import parse_polls, explode_sample_fields, samples
from tallywire.sources.tables import Inputs, open_tables

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14

# Limits the sort size: each task sorts one row per field of every sample.
SAMPLES_PER_TASK = 60_000

# Pre-aggregate in offset ranges of this size to reduce skew from a single high-volume entity.
_OFFSETS_PER_CHUNK = 16_384


def message_quarantine(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw topic records that the load jobs would drop, each with its first rejection reason."""
    record_key = ("topic", "partition_no", "offset_no")
    parsed = parse_polls(open_tables(spark, inputs).spread("counter_messages"))
    rejected = project(
        parsed.where("defect IS NOT NULL"),
        *record_key,
        "defect AS reason",
        "payload",
        "arrived_at",
    )
    partition_exprs = {"reason": "reason", "arrival_date": date_key("arrived_at")}
    quarantine = PartitionedTable.like(
        rejected, f"{resolve_output_dir(spark, out_dir)}/quarantine", partition_exprs
    )
    quarantine.upsert(rejected, record_key)
    return quarantine.read().drop("arrived_at")


def slot_sample_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge samples per category, entity and quarter-hour into numeric and text maps, including unknown fields.

    Samples are repartitioned before their fields are exploded, so task size does not depend on input file size.
    """
    tables = open_tables(spark, inputs)
    keys = ("category", "entity", "slot_ts")
    num_partitions = estimate_partition_count(
        tables.read("counter_messages"), SAMPLES_PER_TASK
    )
    salt_expr = f"hash({Period.QUARTER_HOUR.start('sample_ts')}, partition_no, offset_no DIV {_OFFSETS_PER_CHUNK})"
    salted = extend(
        samples(tables.spread("counter_messages")), run=salt_expr
    ).repartition(num_partitions, "entity", "run")
    partial_aggregates = aggregate(
        extend(
            parse_numeric_fields(
                explode_sample_fields(salted, "run"), Period.QUARTER_HOUR
            ),
            word=TEXT_VALUE,
        ),
        ["run", *keys, "field"],
        sample_count="count_if(field_no = 0)",
        total="sum(value)",
        readings="count(value)",
        latest="max(struct(sample_ts, word)) FILTER (WHERE word IS NOT NULL)",
    )
    merged = aggregate(
        partial_aggregates.repartition(num_partitions, *keys),
        [*keys, "field"],
        sample_count="sum(sample_count)",
        value="try_divide(sum(total), sum(readings))",
        text="max(latest).word",
    )
    return aggregate(
        merged,
        keys,
        sample_count="sum(sample_count)",
        numbers="map_from_entries(collect_list(struct(field, value)) FILTER (WHERE value IS NOT NULL))",
        texts="map_from_entries(collect_list(struct(field, text)) FILTER (WHERE value IS NULL AND text IS NOT NULL))",
    )


def counter_reset_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the five-minute deltas lost to gaps and resets per entity and cumulative counter."""
    tables = open_tables(spark, inputs)
    layout = LaneLayout(
        CounterCatalog.load(tables).where(lambda counter: counter.cumulative)
    )
    merged = merge_samples(
        explode_sample_fields(samples(tables.spread("counter_messages"))),
        layout,
        Period.FIVE_MINUTES,
    )
    return aggregate(
        layout.unpack(merged, "readings", "change").where("readings > 0"),
        ["entity", "counter_id"],
        slot_count="count(*)",
        gap_count="count_if(change IS NULL)",
        reset_count="count_if(change < 0)",
        delta_count="count_if(change >= 0)",
        total_increase="sum(IF(change >= 0, change, 0))",
        last_reset="max(slot_ts) FILTER (WHERE change < 0)",
    )


def host_message_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count samples, distinct payloads and entities per reporting host."""
    source_keys = ("host", "entity", "category")
    # Deduplicate payloads by SHA-256 digest to avoid shuffling the full text.
    polls = extend(
        samples(open_tables(spark, inputs).spread("counter_messages")),
        digest="unhex(sha2(payload, 256))",
    )
    payload_counts = aggregate(
        polls, [*source_keys, "sample_ts", "digest"], copies="count(*)"
    )
    source_stats = aggregate(
        payload_counts,
        source_keys,
        copies="sum(copies)",
        payloads="count(*)",
        earliest="min(sample_ts)",
        latest="max(sample_ts)",
    )
    return aggregate(
        source_stats,
        ["host"],
        sample_count="sum(copies)",
        payload_count="sum(payloads)",
        entity_count="count(DISTINCT entity)",
        first_sample="min(earliest)",
        last_sample="max(latest)",
        categories=concat_sorted_distinct("category"),
    )


def approx_reporting_entities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each topic's distinct reporting hosts and entities by hour, by day and overall.

    HyperLogLog sketches are built once at hourly grain, then unioned for the daily and overall estimates.
    """
    hourly_sketches = aggregate(
        extend(
            samples(open_tables(spark, inputs).spread("counter_messages")),
            hour=Period.HOUR.start("sample_ts"),
        ),
        ["topic", "hour"],
        sample_count="count(*)",
        hosts=f"hll_sketch_agg(host, {SKETCH_BITS})",
        entities=f"hll_sketch_agg(entity, {SKETCH_BITS})",
    )
    return aggregate(
        explode_variants(
            hourly_sketches,
            (
                {"period": period}
                for period in (hour_key("hour"), date_key("hour"), "'ALL'")
            ),
        ),
        ["topic", "period"],
        sample_count="sum(sample_count)",
        host_estimate="hll_sketch_estimate(hll_union_agg(hosts))",
        entity_estimate="hll_sketch_estimate(hll_union_agg(entities))",
    )


def archive_expand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the entries of landed archives, flagging whether the node ID in each entry name is in the inventory."""
    tables = open_tables(spark, inputs)
    archives = with_archive_entries(tables.spread("landing_files").where(IS_ARCHIVE))
    # Use an outer explode; otherwise Spark unpacks each archive a second time to filter out empty arrays.
    entries = archives.selectExpr(
        "file_path", "posexplode_outer(entries) AS (entry_no, entry)"
    ).where("entry_no >= 0")
    node_pattern = literal(r"=([^=]*)\.[^=.]*\z")
    node_id_expr = f"IF(entry.entry_name RLIKE {node_pattern}, regexp_extract(entry.entry_name, {node_pattern}, 1), NULL)"
    parsed_entries = project(
        entries, "file_path", "entry_no", "entry.*", node_id=node_id_expr
    )
    inventory_entities = project(build_element_lookup(tables), "entity", listed="TRUE")
    joined = extend(parsed_entries, entity=canonical("node_id")).join(
        inventory_entities, "entity", "left"
    )
    return project(joined, *parsed_entries.columns, allowed="listed IS TRUE")


def landing_folder_listing(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise landed files per vendor and folder, including the number of JSON entries inside archives."""
    files = with_archive_entries(open_tables(spark, inputs).spread("landing_files"))
    return aggregate(
        extend(files, folder="regexp_extract(file_path, '(?s)^(.*)/', 1)"),
        ["vendor", "folder"],
        file_count="count(*)",
        total_bytes="sum(octet_length(content))",
        archive_count=f"count_if({IS_ARCHIVE})",
        unreadable_count=f"count_if({IS_ARCHIVE} AND entries IS NULL)",
        json_entry_count="coalesce(sum(array_size(filter(entries.entry_name, name -> endswith(name, '.json')))), 0)",
        last_modified="max(modified_at)",
    )
