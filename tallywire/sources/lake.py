"""Read the counter lake, whose string cell columns ``c1``, ``c2``, ... map to counters by the row's category."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import extend_with_barrier
from tallywire.functions.periods import ALL_TIME, Period, TimeRange, compact_time
from tallywire.functions.text import canonical
from tallywire.session import create_empty_df
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.schemas import lake_schema
from tallywire.sources.tables import Tables
from tallywire.storage import exists, glob_paths

_ORC_FILE_GLOB = "*.orc"
_PARTITION_GLOB = "/*=*"


def cell_numbers(lake_df: DataFrame) -> list[int]:
    """Return the sorted sequence numbers of the lake's cell columns."""
    return sorted(
        int(column[1:])
        for column in lake_df.columns
        if re.fullmatch("c[1-9][0-9]*", column)
    )


def filter_valid_rows(lake_df: DataFrame) -> DataFrame:
    """Derive ``entity`` and ``slot_ts`` from the interface name and slot key, dropping rows where either is null."""
    parsed_df = extend_with_barrier(
        lake_df, entity=canonical("interface_name"), slot_ts=compact_time("slot_key")
    )
    return parsed_df.where("entity IS NOT NULL AND slot_ts IS NOT NULL")


def filter_lake_rows(
    lake_df: DataFrame,
    period: Period = Period.QUARTER_HOUR,
    slots: TimeRange = ALL_TIME,
) -> DataFrame:
    """Return the valid rows for a frequency and time range. Both predicates are pushed down to the file scan."""
    return filter_valid_rows(
        lake_df.where(
            f"frequency = '{period.frequency}' AND {slots.contains_key('slot_key')}"
        )
    )


def with_lake_schema(tables: Tables, catalog: CounterCatalog) -> Tables:
    """Return a copy of ``tables`` whose lake schema has a column for every counter in the catalog."""
    return tables.declaring(counter_lake=lake_schema(catalog.cells()))


def lake_rows(
    tables: Tables,
    catalog: CounterCatalog,
    slots: TimeRange = ALL_TIME,
    period: Period = Period.QUARTER_HOUR,
) -> DataFrame:
    """Read the valid lake rows for one frequency, including every cell column referenced by the catalog."""
    return filter_lake_rows(
        with_lake_schema(tables, catalog).spread("counter_lake"), period, slots
    )


def lake_days(tables: Tables, slots: TimeRange = ALL_TIME) -> list[date]:
    """List the days in the range for which the lake has data. Only the ``slot_key`` column is scanned."""
    slot_keys_df = (
        tables.read("counter_lake")
        .where(slots.contains_key("slot_key"))
        .select("slot_key")
        .distinct()
    )
    days_df = (
        slot_keys_df.selectExpr(f"date({compact_time('slot_key')}) AS day")
        .dropna()
        .distinct()
    )
    return sorted(day for (day,) in days_df.collect())


def read_lake_partitions(
    spark: SparkSession,
    base_paths: Sequence[str],
    partitions: Iterable[str],
    schema: str,
) -> DataFrame:
    """Read ORC partitions such as ``slot_date=20250101``, each from the first base path that contains it.

    Columns are resolved against ``schema`` by name, so a column missing from older files is read as null.
    Partition values keep their declared type and leading zeros. Missing partitions and non-ORC files
    are skipped; if nothing remains, the result is an empty DataFrame with the full schema.
    """
    missing = list(partitions)
    result_df = create_empty_df(spark, schema)
    for base_path in base_paths:
        existing = [
            partition
            for partition in missing
            if exists(spark, f"{base_path}/{partition}")
        ]
        missing = [partition for partition in missing if partition not in existing]
        if leaf_globs := _leaf_patterns(
            spark, [f"{base_path}/{partition}" for partition in existing]
        ):
            reader = spark.read.schema(schema).options(
                basePath=base_path, pathGlobFilter=_ORC_FILE_GLOB
            )
            result_df = result_df.unionByName(reader.orc(leaf_globs))
    return result_df


def stream_lake(
    spark: SparkSession,
    base_paths: Sequence[str],
    schema: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream ORC files from the first base path that exists. The directory must be append-only."""
    base_path = next((path for path in base_paths if exists(spark, path)), None)
    if base_path is None:
        raise FileNotFoundError(f"none of {list(base_paths)} exists")
    reader = spark.readStream.schema(schema).options(
        pathGlobFilter=_ORC_FILE_GLOB, maxFilesPerTrigger=max_files_per_trigger
    )
    return reader.orc(base_path)


def _leaf_patterns(spark: SparkSession, roots: list[str]) -> list[str]:
    """Return glob patterns for the leaf partition directories under ``roots``.

    Spark's partition discovery considers every listed file, so a file above the leaf level would fail the read.
    """

    def get_partition_depth(path: str) -> int:
        subpartitions = glob_paths(spark, path + _PARTITION_GLOB)
        return 1 + get_partition_depth(subpartitions[0]) if subpartitions else 0

    glob_suffix = _PARTITION_GLOB * max(map(get_partition_depth, roots), default=0)
    return [
        root + glob_suffix for root in roots if glob_paths(spark, root + glob_suffix)
    ]
